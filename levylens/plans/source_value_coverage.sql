WITH {panel}, {project_ids},
deeds AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END AS n
  FROM deed_transfers),
deed_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pin ORDER BY year DESC, sale_document_num DESC,
                                                   sale_buyer_name DESC NULLS FIRST) AS rn
  FROM deeds WHERE n BETWEEN 400 AND 899),
sales AS (SELECT pin, sale_document_num, sale_buyer_name FROM deed_ranked WHERE rn = 1),
typed AS (
  SELECT *, CASE WHEN incentive = 1 THEN 'Incentive' ELSE 'Non-Incentive' END AS status, {prop_type} AS prop_type
  FROM panel WHERE year = 2023),
m AS (
  SELECT t.pin, t.prop_type, t.status, v.measure, v.x
  FROM typed t, LATERAL (VALUES ('pins', 1.0::DOUBLE), ('av', av_clerk::DOUBLE), ('fmv', fmv), ('tif_pins', in_tif::DOUBLE),
                                ('revenue', final_tax_to_dist)) v(measure, x)
  WHERE t.prop_type IS NOT NULL),
src AS (
  SELECT 'appellant' AS source, pin FROM ap_latest WHERE appellant IS NOT NULL
  UNION ALL SELECT 'deed', pin FROM sales UNION ALL SELECT 'buyer', pin FROM sales WHERE sale_buyer_name IS NOT NULL),
totals AS (SELECT prop_type, status, measure, coalesce(sum(x), 0) AS total FROM m GROUP BY ALL),
covered AS (SELECT s.source, m.prop_type, m.status, m.measure, sum(m.x) AS covered FROM m JOIN src s ON s.pin = m.pin GROUP BY ALL)
SELECT n.source, t.prop_type, t.status, t.measure, coalesce(c.covered, 0) AS covered, t.total,
       coalesce(c.covered, 0) / NULLIF(t.total, 0) AS coverage
FROM totals t CROSS JOIN (VALUES ('appellant'), ('deed'), ('buyer')) n(source)
LEFT JOIN covered c ON c.source = n.source AND c.prop_type = t.prop_type AND c.status = t.status AND c.measure = t.measure
