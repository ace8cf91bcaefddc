WITH py AS (SELECT DISTINCT year, pin, class FROM parcel_years WHERE year IN (2021, 2023)),
w AS (SELECT pin, count(*) FILTER (WHERE year = 2021) AS n0, count(*) FILTER (WHERE year = 2023) AS n1,
             max(CASE WHEN year = 2021 THEN class END) AS class_y0, max(CASE WHEN year = 2023 THEN class END) AS class_y1
      FROM py GROUP BY pin)
SELECT pin, class_y0, class_y1 FROM w WHERE n0 > 0 AND n1 > 0 AND class_y0 IS DISTINCT FROM class_y1
