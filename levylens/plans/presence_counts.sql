WITH py AS (
  SELECT DISTINCT year, pin, CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END AS n
  FROM parcel_years),
full_pins AS (SELECT pin FROM py WHERE year BETWEEN 2006 AND 2024 GROUP BY pin HAVING count(DISTINCT year) = 19)
SELECT year, count(DISTINCT pin) AS pins,
  count(DISTINCT CASE WHEN n BETWEEN 600 AND 899 THEN pin END) AS incentive_pins,
  count(DISTINCT substr(pin, 1, 10)) AS parcels, count(DISTINCT substr(pin, 1, 7)) AS blocks,
  count(DISTINCT CASE WHEN pin IN (SELECT pin FROM full_pins) THEN pin END) AS all_years_pins
FROM py GROUP BY year
