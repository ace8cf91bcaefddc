WITH {panel}, {project_ids}, {place_rows}
SELECT place_name AS place, class, count(*) AS "rows", count(DISTINCT keypin) AS projects
FROM place_rows WHERE year = 2023 GROUP BY place_name, class
