WITH r AS (SELECT DISTINCT * FROM incentive_register),
t AS (
  SELECT control_id, class, start_year,
    CASE WHEN lower(trim(status, E' \t\n\r')) IN ('n/a', 'na', '') THEN NULL ELSE lower(trim(status, E' \t\n\r')) END AS status,
    CASE WHEN length(regexp_replace(tok, '[^0-9]', '', 'g')) < 14 THEN lpad(regexp_replace(tok, '[^0-9]', '', 'g'), 14, '0')
         ELSE regexp_replace(tok, '[^0-9]', '', 'g') END AS pin,
    regexp_replace(tok, '[^0-9]', '', 'g') AS digits
  FROM r, LATERAL (SELECT unnest(string_split(r.pin_text, ',')) AS tok)),
k AS (SELECT * FROM t WHERE digits <> '')
SELECT control_id, status, min(pin) AS key_pin,
  (list(class ORDER BY pin, class IS NULL, class))[1] AS key_class,
  count(DISTINCT pin) AS group_size,
  string_agg(DISTINCT trim(start_year, E' \t\n\r'), ', ' ORDER BY trim(start_year, E' \t\n\r'))
    FILTER (WHERE regexp_full_match(trim(start_year, E' \t\n\r'), '[0-9]{4}')) AS start_years
FROM k GROUP BY control_id, status
