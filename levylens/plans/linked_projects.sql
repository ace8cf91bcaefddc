-- Components of parcels linked by shared appeal ids, deed documents and worksheet keys, found by walking
-- every edge from every node (fine for test-sized tables); each node takes the lowest pin it reaches.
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
labels AS (SELECT node, min(label) AS project_pin FROM walk GROUP BY node)
SELECT node AS pin, project_pin, count(*) OVER (PARTITION BY project_pin) AS component_size FROM labels
