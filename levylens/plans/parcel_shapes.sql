-- One row per land parcel (pin10) of the 2023 parcels; the shape comes from the universe row of that pin10
-- with the lowest pin among those with a shape (else the lowest pin).
WITH {project_ids},
yp AS (SELECT DISTINCT pin, class, substr(pin, 1, 10) AS pin10 FROM parcel_years WHERE year = 2023),
per AS (
  SELECT pin10, min(pin) AS low,
         coalesce(list_sort(list(DISTINCT class) FILTER (WHERE class IS NOT NULL)), CAST([] AS VARCHAR[])) AS classes
  FROM yp GROUP BY pin10),
shape AS (
  SELECT u.pin10,
         arg_min({'shape_wkt': u.shape_wkt, 'latitude': u.latitude, 'longitude': u.longitude},
                 (u.shape_wkt IS NULL, u.pin)) AS s
  FROM parcel_universe u WHERE u.pin10 IN (SELECT pin10 FROM per) GROUP BY u.pin10)
SELECT per.pin10, sg.keypin, per.classes, sh.s.latitude AS latitude, sh.s.longitude AS longitude,
       sh.s.shape_wkt AS shape_wkt
FROM per LEFT JOIN shape sh ON sh.pin10 = per.pin10 LEFT JOIN singles sg ON sg.pin = per.low
