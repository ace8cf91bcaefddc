WITH py AS (SELECT DISTINCT year, pin, class FROM parcel_years WHERE year BETWEEN 2011 AND 2022)
SELECT pin, max(CASE WHEN year = 2011 THEN class END) AS first_class, max(CASE WHEN year = 2022 THEN class END) AS last_class
FROM py GROUP BY pin HAVING count(DISTINCT year) = 12
