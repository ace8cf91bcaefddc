WITH py AS (SELECT DISTINCT * FROM parcel_years),
long AS (
  SELECT 'av_mailed' AS column_name, CAST(av_mailed AS DOUBLE) AS v FROM py
  UNION ALL SELECT 'av_certified', CAST(av_certified AS DOUBLE) FROM py
  UNION ALL SELECT 'av_board', CAST(av_board AS DOUBLE) FROM py
  UNION ALL SELECT 'av_clerk', CAST(av_clerk AS DOUBLE) FROM py
  UNION ALL SELECT 'tax_bill_total', tax_bill_total FROM py)
SELECT column_name, min(v) AS "min", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, avg(v) AS mean, max(v) AS "max", count(*) - count(v) AS missing
FROM long GROUP BY column_name
