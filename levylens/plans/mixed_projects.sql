WITH {project_ids},
r AS (SELECT DISTINCT pin, class FROM parcel_years WHERE year = 2023),
j AS (
  SELECT i.project_id, r.pin,
         CASE WHEN regexp_full_match(r.class, '[0-9]+') AND TRY_CAST(r.class AS INTEGER) BETWEEN 600 AND 899
              THEN 1 ELSE 0 END AS inc
  FROM r JOIN pids i ON i.pin = r.pin),
g AS (
  SELECT project_id, count(DISTINCT pin) AS pins, count(DISTINCT pin) FILTER (WHERE inc = 1) AS incentive_pins
  FROM j GROUP BY project_id),
s AS (SELECT *, round_even(CAST(incentive_pins AS DOUBLE) / pins, 3) AS incentive_share FROM g)
SELECT project_id, pins, incentive_pins, incentive_share FROM s WHERE incentive_share > 0 AND incentive_share < 1
