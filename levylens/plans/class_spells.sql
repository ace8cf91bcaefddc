WITH py AS (SELECT DISTINCT year, pin, class, substr(class, 1, 1) AS major_class FROM parcel_years),
marked AS (SELECT *, row_number() OVER (PARTITION BY pin ORDER BY year)
                   - row_number() OVER (PARTITION BY pin, major_class ORDER BY year) AS island FROM py),
runs AS (SELECT pin, major_class, min(year) AS first_year, max(year) AS last_year, count(*) AS years_held,
                coalesce(list_sort(list(DISTINCT class) FILTER (class IS NOT NULL)), []) AS classes
         FROM marked GROUP BY pin, major_class, island)
SELECT pin, CAST(row_number() OVER (PARTITION BY pin ORDER BY first_year) AS INTEGER) AS spell, major_class, first_year,
       last_year, years_held, classes
FROM runs
