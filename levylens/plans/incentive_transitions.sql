WITH py AS (
  SELECT DISTINCT year, pin,
    CASE WHEN (CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END) BETWEEN 600 AND 899
         THEN 1 ELSE 0 END AS inc
  FROM parcel_years),
l AS (SELECT *, lag(inc) OVER (PARTITION BY pin ORDER BY year) AS prev FROM py),
per AS (SELECT pin, count(DISTINCT year) FILTER (WHERE year BETWEEN 2006 AND 2024) AS yrs, min(inc) AS lo, max(inc) AS hi
        FROM py GROUP BY pin)
SELECT year, count(*) AS pins,
  count(*) FILTER (WHERE inc = 1 AND prev = 0) AS gains,
  count(*) FILTER (WHERE inc = 0 AND prev = 1) AS losses,
  count(*) FILTER (WHERE yrs = 19 AND lo = 1) AS always,
  count(*) FILTER (WHERE hi = 0) AS never
FROM l JOIN per USING (pin) GROUP BY year
