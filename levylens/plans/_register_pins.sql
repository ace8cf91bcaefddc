-- Distinct normalised pins named in the incentive register (its comma-separated pin lists).
reg_pins AS (
  SELECT DISTINCT CASE WHEN length(d) < 14 THEN lpad(d, 14, '0') ELSE d END AS pin
  FROM (SELECT regexp_replace(tok, '[^0-9]', '', 'g') AS d
        FROM (SELECT DISTINCT * FROM incentive_register) r,
        LATERAL (SELECT unnest(string_split(r.pin_text, ',')) AS tok))
  WHERE d <> '')
