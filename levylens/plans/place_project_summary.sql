WITH {panel}, {project_ids}, {place_rows},
g AS (
  SELECT place_name AS place, keypin, count(DISTINCT pin) AS pins,
         arg_min(appellant, pin) FILTER (WHERE appellant IS NOT NULL) AS appellant, sum(fmv) AS fmv,
         count(DISTINCT pin) FILTER (WHERE incentive = 1) AS incentive_pins,
         count(DISTINCT pin) FILTER (WHERE class = 'EX') AS exempt_pins
  FROM place_rows WHERE year = 2023 GROUP BY place_name, keypin)
SELECT *, CAST(row_number() OVER (PARTITION BY place ORDER BY incentive_pins DESC, pins DESC, keypin) AS INTEGER)
  AS rank
FROM g
