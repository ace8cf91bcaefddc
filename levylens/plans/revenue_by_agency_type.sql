WITH {panel},
lines AS (
  SELECT p.year, t.agency_num, p.final_tax_to_dist * (t.agency_rate / NULLIF(t.tax_code_rate, 0)) AS amount
  FROM panel p JOIN tax_code_rates t ON t.year = p.year AND t.tax_code_num = p.tax_code_num
  UNION ALL
  SELECT year, 'TIF' AS agency_num, final_tax_to_tif AS amount FROM panel WHERE final_tax_to_tif > 0),
typed AS (
  SELECT l.year, l.amount, CASE WHEN l.agency_num = 'TIF' THEN 'TIF' ELSE a.minor_type END AS raw_type
  FROM lines l LEFT JOIN agencies a ON a.agency_num = l.agency_num),
folded AS (
  SELECT year, amount,
    CASE WHEN raw_type IN ('GEN ASST', 'PARK', 'INFRA', 'LIBRARY') THEN 'MUNI'
         WHEN raw_type IN ('MOSQUITO', 'WATER') THEN 'MISC' ELSE raw_type END AS t
  FROM typed)
SELECT year,
  CASE WHEN t IN ('COUNTY', 'MUNI', 'SCHOOL', 'TOWNSHIP', 'SANITARY', 'FIRE', 'MISC', 'TIF') THEN t END AS agency_type,
  sum(amount) AS revenue
FROM folded GROUP BY 1, 2
