WITH {panel},
places_ AS (
  SELECT regexp_replace(trim(lower(place), E' \t\n\r'), '\s+', ' ', 'g') AS map_name, place, count(*) AS pins,
    count(*) FILTER (incentive = 1) AS incentive_pins,
    coalesce(sum(av_clerk), 0) AS av, coalesce(sum(av_clerk) FILTER (incentive = 1), 0) AS inc
  FROM panel WHERE year = 2023 AND class_num BETWEEN 400 AND 899 AND land_use <> 'Land' AND place <> 'Unincorporated'
  GROUP BY place),
outlines AS (
  SELECT regexp_replace(trim(lower(boundary_name), E' \t\n\r'), '\s+', ' ', 'g') AS map_name, count(*) AS features,
    coalesce(list_sort(list(shape_wkt) FILTER (shape_wkt IS NOT NULL)), []) AS shapes
  FROM place_boundaries GROUP BY 1)
SELECT coalesce(o.map_name, p.map_name) AS map_name, p.place, coalesce(o.features, 0) AS features, coalesce(o.shapes, []) AS shapes,
       p.pins, p.incentive_pins, CAST(2.5 * p.inc / NULLIF(1.5 * p.inc + p.av, 0) AS DOUBLE) AS incentive_share
FROM outlines o FULL JOIN places_ p ON p.map_name = o.map_name
