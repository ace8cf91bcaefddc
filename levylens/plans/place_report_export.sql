-- One row per municipality written: its slug and the row counts of its class and project tables for 2023.
WITH {panel}, {project_ids}, {place_rows},
yr AS (SELECT * FROM place_rows WHERE year = 2023),
class_counts AS (SELECT place_name, count(*) AS class_rows FROM (SELECT DISTINCT place_name, class FROM yr) GROUP BY 1),
project_counts AS (
  SELECT place_name, count(*) AS project_rows FROM (SELECT DISTINCT place_name, keypin FROM yr) GROUP BY 1)
SELECT c.place_name AS place,
  regexp_replace(regexp_replace(lower(c.place_name), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug,
  c.class_rows, p.project_rows
FROM class_counts c JOIN project_counts p ON p.place_name = c.place_name
