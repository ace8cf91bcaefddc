WITH py AS (
  SELECT DISTINCT year, pin, class,
    CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END AS n
  FROM parcel_years),
typed AS (
  SELECT *,
    CASE WHEN n BETWEEN 401 AND 435 OR n BETWEEN 490 AND 492 OR n BETWEEN 496 AND 499 OR n BETWEEN 500 AND 535
           OR n BETWEEN 590 AND 592 OR n BETWEEN 597 AND 599 OR n BETWEEN 700 AND 799 OR n BETWEEN 800 AND 835
           OR n IN (891, 892, 897, 899) THEN 'Commercial'
         WHEN n BETWEEN 480 AND 489 OR n = 493 OR n BETWEEN 550 AND 589 OR n = 593 OR n BETWEEN 600 AND 699
           OR n BETWEEN 850 AND 890 OR n = 893 THEN 'Industrial' END AS prop_type
  FROM py)
SELECT year, pin, class, prop_type,
  CASE WHEN substr(class, 1, 1) IN ('5', '8') AND n IS NOT NULL AND prop_type = 'Commercial' THEN substr(class, 1, 1) || 'A'
       WHEN substr(class, 1, 1) IN ('5', '8') AND n IS NOT NULL AND prop_type = 'Industrial' THEN substr(class, 1, 1) || 'B'
       WHEN substr(class, 1, 1) = '7' AND n < 742 THEN '7A'
       WHEN substr(class, 1, 1) = '7' AND n >= 742 THEN '7B'
       ELSE substr(class, 1, 1) END AS class_group,
  CASE WHEN n BETWEEN 600 AND 899 THEN 1 ELSE 0 END AS incentive,
  CASE WHEN n BETWEEN 200 AND 399 THEN 1 ELSE 0 END AS residential,
  CASE WHEN n BETWEEN 200 AND 299 THEN 1 ELSE 0 END AS class2
FROM typed
