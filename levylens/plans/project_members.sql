-- Incentive-class parcels of 2023 grouped by project and newest appellant.
WITH {project_ids},
sel AS (
  SELECT DISTINCT pin, class FROM parcel_years
  WHERE year = 2023 AND regexp_full_match(class, '[0-9]+') AND TRY_CAST(class AS BIGINT) > 599),
m AS (
  SELECT sel.pin, sel.class, s.keypin, a.appellant
  FROM sel LEFT JOIN singles s ON s.pin = sel.pin LEFT JOIN ap_latest a ON a.pin = sel.pin)
SELECT keypin, appellant, count(DISTINCT pin) AS pins, list_sort(list(DISTINCT pin)) AS pin_set,
       list_sort(list(DISTINCT class)) AS class_set
FROM m GROUP BY keypin, appellant
