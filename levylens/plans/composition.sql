WITH {panel},
r AS (
  SELECT p.*, {prop_type} AS prop_type, CASE WHEN incentive = 1 THEN 'Incentive' ELSE 'Non-Incentive' END AS status
  FROM panel p WHERE p.year = 2023 AND p.class_num BETWEEN 400 AND 899),
g AS (
  SELECT prop_type, status, CAST(count(*) AS DOUBLE) AS pins, CAST(coalesce(sum(av_clerk), 0) AS DOUBLE) AS av,
         coalesce(sum(fmv), 0) AS fmv, CAST(count(*) FILTER (WHERE in_tif = 1) AS DOUBLE) AS tif_pins,
         coalesce(sum(tax_bill_total), 0) AS revenue
  FROM r GROUP BY prop_type, status),
long AS (
  SELECT prop_type, status, 'pins' AS measure, pins AS value FROM g
  UNION ALL SELECT prop_type, status, 'av', av FROM g
  UNION ALL SELECT prop_type, status, 'fmv', fmv FROM g
  UNION ALL SELECT prop_type, status, 'tif_pins', tif_pins FROM g
  UNION ALL SELECT prop_type, status, 'revenue', revenue FROM g)
SELECT prop_type, status, measure, value,
       value / NULLIF(sum(value) OVER (PARTITION BY prop_type, measure), 0) AS share
FROM long
