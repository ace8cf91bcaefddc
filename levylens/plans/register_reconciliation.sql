WITH {project_ids},
tokens AS (
  SELECT r.control_id,
    CASE WHEN lower(trim(r.status, E' \t\n\r')) IN ('n/a', 'na', '') THEN NULL
         ELSE lower(trim(r.status, E' \t\n\r')) END AS status,
    regexp_replace(tok, '[^0-9]', '', 'g') AS d
  FROM (SELECT DISTINCT * FROM incentive_register) r, LATERAL (SELECT unnest(string_split(r.pin_text, ',')) AS tok)),
k AS (SELECT control_id, status, CASE WHEN length(d) < 14 THEN lpad(d, 14, '0') ELSE d END AS pin FROM tokens WHERE d <> ''),
group_keys AS (SELECT control_id, status, min(pin) AS key_pin FROM k GROUP BY control_id, status),
first_control AS (SELECT pin, min(control_id) AS control_id FROM k GROUP BY pin),
reg AS (
  SELECT f.pin, f.control_id, min(g.key_pin) AS register_key
  FROM first_control f
  JOIN k ON k.pin = f.pin AND k.control_id = f.control_id
  JOIN group_keys g ON g.control_id = k.control_id AND g.status IS NOT DISTINCT FROM k.status
  GROUP BY f.pin, f.control_id),
xkeys AS (SELECT pin, keypin FROM xw_best WHERE pin IN (SELECT pin FROM parcel_years))
SELECT reg.pin, reg.control_id, reg.register_key, x.keypin AS crosswalk_key,
  CASE WHEN reg.pin IN (SELECT pin FROM parcel_years) THEN 1 ELSE 0 END AS in_parcels,
  CASE WHEN reg.register_key IS NOT NULL AND x.keypin IS NOT NULL
       THEN CASE WHEN reg.register_key = x.keypin THEN 1 ELSE 0 END END AS keys_agree
FROM reg LEFT JOIN xkeys x ON x.pin = reg.pin
