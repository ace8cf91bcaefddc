WITH {panel}, {project_ids}
SELECT p.place, p.comparable_props, count(*) AS pins, count(DISTINCT i.project_id) AS projects
FROM panel p LEFT JOIN pids i ON i.pin = p.pin
WHERE p.year = 2023 AND p.class_num BETWEEN 400 AND 899
GROUP BY p.place, p.comparable_props
