WITH py AS (SELECT DISTINCT year, pin, class FROM parcel_years),
per AS (SELECT pin, class, count(DISTINCT year) AS years_held, min(year) AS first_year, max(year) AS last_year
        FROM py GROUP BY pin, class)
SELECT *, CAST(row_number() OVER (PARTITION BY pin ORDER BY first_year, class NULLS FIRST) AS INTEGER) AS slot
FROM per
