-- All 2023 parcels of projects whose highest numeric class lies in 500-899.
WITH {project_ids},
r AS (SELECT DISTINCT pin, class FROM parcel_years WHERE year = 2023),
j AS (
  SELECT r.pin, s.keypin, r.class,
         CASE WHEN regexp_full_match(r.class, '[0-9]+') THEN TRY_CAST(r.class AS INTEGER) END AS cn
  FROM r JOIN singles s ON s.pin = r.pin),
mx AS (SELECT keypin, max(cn) AS max_class FROM j GROUP BY keypin)
SELECT j.pin, j.keypin, j.class, mx.max_class FROM j JOIN mx ON mx.keypin = j.keypin
WHERE mx.max_class BETWEEN 500 AND 899
