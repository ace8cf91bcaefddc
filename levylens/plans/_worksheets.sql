-- Worksheet rows kept for project evidence (copies once, no summary sheets, totals or empty rows).
ws AS (
  SELECT file_name, sheet_name, row_no, tax_year, key_pin,
         CASE WHEN pin_list IS NULL OR trim(pin_list, E' \t\n\r') = '' THEN key_pin ELSE pin_list END AS pin_list,
         class_list, property_use, market_value
  FROM (SELECT DISTINCT * FROM valuation_sheets)
  WHERE lower(trim(sheet_name, E' \t\n\r')) <> 'summary'
    AND NOT coalesce(upper(trim(key_pin, E' \t\n\r')) = 'TOTAL PINS', false)
    AND NOT ((key_pin IS NULL OR trim(key_pin, E' \t\n\r') = '') AND (pin_list IS NULL OR trim(pin_list, E' \t\n\r') = '')
         AND (class_list IS NULL OR trim(class_list, E' \t\n\r') = '')
         AND (property_use IS NULL OR trim(property_use, E' \t\n\r') = '')
         AND (market_value IS NULL OR trim(market_value, E' \t\n\r') = ''))),
wk AS (
  SELECT *, CASE WHEN regexp_replace(key_pin, '[^0-9]', '', 'g') = '' THEN NULL
                 WHEN length(regexp_replace(key_pin, '[^0-9]', '', 'g')) < 14
                 THEN lpad(regexp_replace(key_pin, '[^0-9]', '', 'g'), 14, '0')
                 ELSE regexp_replace(key_pin, '[^0-9]', '', 'g') END AS keypin
  FROM ws),
tok AS (
  SELECT w.*, t.token_no, t.token FROM wk w,
  LATERAL (SELECT row_number() OVER () AS token_no, tk AS token
           FROM (SELECT unnest(list_filter(regexp_split_to_array(w.pin_list, '[,\s]+'), lambda x: x <> '')) AS tk)) t),
xw AS (
  SELECT DISTINCT keypin, pin, tax_year FROM (
    SELECT keypin, replace(token, '-', '') AS pin, tax_year FROM tok
    WHERE regexp_full_match(replace(token, '-', ''), '[0-9]{14}') AND regexp_full_match(keypin, '[0-9]{14}')
    UNION ALL
    SELECT keypin, keypin AS pin, tax_year FROM tok
    WHERE regexp_full_match(replace(token, '-', ''), '[0-9]{14}') AND regexp_full_match(keypin, '[0-9]{14}')))
