-- Same-owner parcels within 100 metres by the haversine formula, every pair compared and every link walked
-- (fine for test-sized tables), with the projects that appeals, deeds and worksheets make of them.
WITH RECURSIVE {worksheets},
nodes AS (
  SELECT pin AS node FROM parcel_years UNION SELECT pin FROM appeal_filings UNION SELECT pin FROM deed_transfers
  UNION SELECT keypin FROM xw UNION SELECT pin FROM xw),
star AS (
  SELECT a.pin AS src, min(a.pin) OVER (PARTITION BY a.appeal_id) AS dst FROM appeal_filings a
  UNION SELECT d.pin, min(d.pin) OVER (PARTITION BY d.sale_document_num) FROM deed_transfers d
  UNION SELECT pin, keypin FROM xw),
edges AS (SELECT src, dst FROM star WHERE src <> dst UNION SELECT dst, src FROM star WHERE src <> dst),
walk(node, label) AS (
  SELECT node, node FROM nodes WHERE node IS NOT NULL
  UNION
  SELECT e.dst, w.label FROM walk w JOIN edges e ON e.src = w.node),
labels AS (SELECT node, min(label) AS project_pin FROM walk GROUP BY node),
owners AS (
  SELECT pin, latitude, longitude, coalesce(NULLIF(regexp_replace(trim(regexp_replace(lower(mailing_name), '[.,]', '', 'g'), E' \t\n\r'), '\s+', ' ', 'g'), ''), 'unknown') AS owner
  FROM parcel_universe),
near AS (
  SELECT a.pin AS src, b.pin AS dst FROM owners a JOIN owners b ON a.owner = b.owner AND a.pin <> b.pin
  WHERE a.owner <> 'unknown' AND 2 * 6371000 * asin(least(1, sqrt(power(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 100),
reach(node, label) AS (
  SELECT pin, pin FROM parcel_universe
  UNION
  SELECT n.dst, r.label FROM reach r JOIN near n ON n.src = r.node),
grouped AS (SELECT node AS pin, min(label) AS project_pin FROM reach GROUP BY node),
sizes AS (
  SELECT g.project_pin, count(*) AS project_size, count(DISTINCT coalesce(l.project_pin, g.pin)) AS known_projects
  FROM grouped g LEFT JOIN labels l ON l.node = g.pin GROUP BY g.project_pin)
SELECT pin, project_pin, project_size, known_projects FROM grouped JOIN sizes USING (project_pin)
