WITH {worksheets},
shared AS (
  SELECT DISTINCT 'appeal' AS kind, appeal_id AS id, pin FROM appeal_filings WHERE pin IS NOT NULL
  UNION ALL SELECT DISTINCT 'deed', sale_document_num, pin FROM deed_transfers WHERE pin IS NOT NULL),
reach AS (SELECT kind, id, count(*) AS n FROM shared GROUP BY kind, id),
keys AS (SELECT DISTINCT keypin, pin FROM xw),
links AS (
  SELECT a.pin AS pin_a, b.pin AS pin_b, a.kind, r.n
  FROM shared a JOIN shared b ON b.kind = a.kind AND b.id = a.id AND a.pin < b.pin JOIN reach r ON r.kind = a.kind AND r.id = a.id
  UNION ALL
  SELECT least(k.pin, k.keypin), greatest(k.pin, k.keypin), 'worksheet', (SELECT count(*) FROM keys x WHERE x.keypin = k.keypin)
  FROM keys k WHERE k.pin <> k.keypin)
SELECT pin_a, pin_b, count(*) FILTER (kind = 'appeal') AS appeal_ids, count(*) FILTER (kind = 'deed') AS deed_ids,
       count(*) FILTER (kind = 'worksheet') AS worksheet_ids, min(n) AS rarest_reach, max(n) AS widest_reach
FROM links GROUP BY pin_a, pin_b
