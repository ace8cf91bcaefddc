-- Coverage of the 2023 commercial-industrial parcels by appellant, deed and buyer evidence.
WITH {project_ids},
deeds AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END AS n
  FROM deed_transfers),
deed_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pin ORDER BY year DESC, sale_document_num DESC,
                                                   sale_buyer_name DESC NULLS FIRST) AS rn
  FROM deeds WHERE n BETWEEN 400 AND 899),
sales AS (SELECT pin, sale_document_num, sale_buyer_name FROM deed_ranked WHERE rn = 1),
yr AS (
  SELECT DISTINCT pin, CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END AS n
  FROM parcel_years WHERE year = 2023),
u AS (
  SELECT pin, CASE WHEN max(CASE WHEN n BETWEEN 600 AND 899 THEN 1 ELSE 0 END) = 1 THEN 'Incentive'
                   ELSE 'Non-Incentive' END AS status
  FROM yr WHERE n BETWEEN 400 AND 899 GROUP BY pin),
cov AS (
  SELECT 'appellant' AS source, u.status, u.pin, a.appeal_id AS k FROM u JOIN ap_latest a ON a.pin = u.pin
  WHERE a.appellant IS NOT NULL
  UNION ALL SELECT 'deed', u.status, u.pin, s.sale_document_num FROM u JOIN sales s ON s.pin = u.pin
  UNION ALL SELECT 'buyer', u.status, u.pin, s.sale_buyer_name FROM u JOIN sales s ON s.pin = u.pin
  WHERE s.sale_buyer_name IS NOT NULL),
agg AS (SELECT source, status, count(DISTINCT pin) AS covered, count(DISTINCT k) AS projects FROM cov GROUP BY 1, 2),
tot AS (SELECT status, count(*) AS total FROM u GROUP BY status),
grid AS (SELECT s.source, t.status, t.total FROM tot t, (VALUES ('appellant'), ('deed'), ('buyer')) s(source))
SELECT g.source, g.status, coalesce(a.covered, 0) AS covered, g.total,
       coalesce(a.covered, 0) / g.total AS coverage, coalesce(a.projects, 0) AS projects
FROM grid g LEFT JOIN agg a ON a.source = g.source AND a.status = g.status
