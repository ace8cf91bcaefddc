WITH {panel}, {project_ids},
firsts AS (
  SELECT s.keypin, min(p.year) FILTER (WHERE p.incentive = 1) AS first_incentive_year,
         min(p.year) FILTER (WHERE p.in_tif = 1) AS first_tif_year
  FROM panel p JOIN singles s ON s.pin = p.pin GROUP BY s.keypin)
SELECT keypin, first_incentive_year, first_tif_year,
  CASE WHEN first_incentive_year IS NULL AND first_tif_year IS NULL THEN 'Neither'
       WHEN first_incentive_year IS NULL THEN 'Only TIF'
       WHEN first_tif_year IS NULL THEN 'Only incentive'
       WHEN first_tif_year < first_incentive_year THEN 'TIF first'
       WHEN first_incentive_year < first_tif_year THEN 'Incentive first'
       ELSE 'Same year' END AS "order"
FROM firsts
