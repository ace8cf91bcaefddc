WITH {panel}, {project_ids}, {place_rows},
yr AS (SELECT * FROM place_rows WHERE year = 2023),
per_project AS (SELECT place_name, keypin, count(DISTINCT pin) AS n FROM yr GROUP BY place_name, keypin),
key_rows AS (SELECT keypin, count(*) AS sheet_rows FROM wk WHERE keypin IS NOT NULL GROUP BY keypin),
proj AS (
  SELECT pp.place_name, count(*) AS projects, count(*) FILTER (WHERE pp.n >= 2) AS multi_projects,
         coalesce(sum(kr.sheet_rows), 0) AS worksheet_rows, count(kr.keypin) AS worksheet_keys
  FROM per_project pp LEFT JOIN key_rows kr ON kr.keypin = pp.keypin GROUP BY pp.place_name),
place_base AS (
  SELECT place_name, count(DISTINCT pin) AS pins,
         coalesce(list_sort(list(DISTINCT township_place)
                  FILTER (WHERE township_place IS NOT NULL AND trim(township_place, E' \t\n\r') <> '')),
                  CAST([] AS VARCHAR[])) AS overlaps
  FROM yr GROUP BY place_name)
SELECT b.place_name AS place, b.pins, p.projects, p.multi_projects, p.worksheet_rows, p.worksheet_keys, b.overlaps
FROM place_base b JOIN proj p ON p.place_name = b.place_name
