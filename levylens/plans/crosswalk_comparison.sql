-- Grouping sources compared over the 2023 commercial-industrial parcels.
WITH {project_ids},
yr AS (
  SELECT DISTINCT pin, CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END AS n
  FROM parcel_years WHERE year = 2023),
u AS (SELECT pin, max(CASE WHEN n BETWEEN 600 AND 899 THEN 1 ELSE 0 END) AS incentive
      FROM yr WHERE n BETWEEN 400 AND 899 GROUP BY pin),
reg_tokens AS (
  SELECT r.control_id, regexp_replace(tok, '[^0-9]', '', 'g') AS d
  FROM (SELECT DISTINCT * FROM incentive_register) r, LATERAL (SELECT unnest(string_split(r.pin_text, ',')) AS tok)),
reg AS (
  SELECT CASE WHEN length(d) < 14 THEN lpad(d, 14, '0') ELSE d END AS pin, min(control_id) AS key
  FROM reg_tokens WHERE d <> '' GROUP BY 1),
prorations AS (
  SELECT pin, CASE WHEN regexp_replace(proration_key_pin, '[^0-9]', '', 'g') = '' THEN NULL
                   WHEN length(regexp_replace(proration_key_pin, '[^0-9]', '', 'g')) < 14
                   THEN lpad(regexp_replace(proration_key_pin, '[^0-9]', '', 'g'), 14, '0')
                   ELSE regexp_replace(proration_key_pin, '[^0-9]', '', 'g') END AS key
  FROM parcel_universe),
keys AS (
  SELECT 'worksheet' AS source, pin, keypin AS key FROM xw_best
  UNION ALL SELECT 'proration', pin, key FROM prorations
  UNION ALL SELECT 'register', pin, key FROM reg
  UNION ALL SELECT 'appeal', pin, appeal_id FROM ap_latest),
hits AS (SELECT k.source, u.pin, k.key, u.incentive FROM u JOIN keys k ON k.pin = u.pin WHERE k.key IS NOT NULL),
agg AS (
  SELECT source, count(DISTINCT pin) AS pins, count(DISTINCT key) AS projects,
         count(DISTINCT pin) FILTER (WHERE incentive = 1) AS incentive_pins
  FROM hits GROUP BY source),
names AS (SELECT * FROM (VALUES ('worksheet'), ('proration'), ('register'), ('appeal')) v(source))
SELECT n.source, coalesce(a.pins, 0) AS pins, coalesce(a.projects, 0) AS projects,
       CASE WHEN a.projects > 0 THEN a.pins / a.projects END AS mean_size,
       coalesce(a.incentive_pins, 0) AS incentive_pins
FROM names n LEFT JOIN agg a ON a.source = n.source
