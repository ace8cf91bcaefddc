WITH {worksheets},
py AS (SELECT DISTINCT year, pin, class FROM parcel_years),
per AS (SELECT pin, class, min(year) AS first_year FROM py GROUP BY pin, class),
slots AS (SELECT pin, class, row_number() OVER (PARTITION BY pin ORDER BY first_year, class NULLS FIRST) AS slot
          FROM per),
hist AS (
  SELECT pin, count(*) AS n_classes, max(class) FILTER (WHERE slot = 1) AS class_1,
         max(class) FILTER (WHERE slot = 2) AS class_2, max(class) FILTER (WHERE slot = 3) AS class_3
  FROM slots GROUP BY pin),
keys AS (SELECT pin, arg_min(keypin, (-tax_year, keypin)) AS keypin FROM xw GROUP BY pin),
pins AS (SELECT pin FROM hist UNION SELECT pin FROM keys)
SELECT p.pin, k.keypin, coalesce(h.n_classes, 0) AS n_classes, h.class_1, h.class_2, h.class_3
FROM pins p LEFT JOIN hist h ON h.pin = p.pin LEFT JOIN keys k ON k.pin = p.pin
