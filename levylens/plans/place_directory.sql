WITH {panel}, {project_ids}, {place_rows}
SELECT place_name AS place,
  regexp_replace(regexp_replace(lower(place_name), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug,
  count(DISTINCT pin) AS pins, count(DISTINCT keypin) AS projects,
  count(DISTINCT CASE WHEN trim(township_place, E' \t\n\r') <> '' THEN township_place END) AS overlaps
FROM place_rows GROUP BY place_name
