-- Shape checks in order: missing, not a parseable POLYGON/MULTIPOLYGON, a ring not closed, a ring with fewer
-- than four points, a ring of (near) zero area (shoelace formula relative to the ring's first point).
WITH t AS (
  SELECT pin, shape_wkt, upper(regexp_replace(shape_wkt, '^\s+|\s+$', '', 'g')) AS txt FROM parcel_universe),
r AS (
  SELECT *,
    regexp_full_match(txt, '^POLYGON\s*\(\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*\)$')
      OR regexp_full_match(txt, '^MULTIPOLYGON\s*\(\s*\(\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*\)(\s*,\s*\(\s*\([^()]*\)(\s*,\s*\([^()]*\))*\s*\))*\s*\)$')
      AS structured,
    list_transform(regexp_extract_all(txt, '\(([^()]*)\)', 1),
                   lambda rg: list_transform(regexp_split_to_array(trim(rg), '\s*,\s*'),
                                        lambda pt: regexp_split_to_array(trim(pt), '\s+'))) AS pts
  FROM t),
c AS (
  SELECT *,
    coalesce(structured, false) AND len(pts) > 0
      AND coalesce(list_bool_and(list_transform(pts, lambda ring: coalesce(list_bool_and(list_transform(ring,
            lambda p: len(p) BETWEEN 2 AND 4 AND coalesce(list_bool_and(list_transform(p,
                   lambda tk: regexp_full_match(tk, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?'))), true))), true))),
          true) AS parsed
  FROM r),
xy AS (
  SELECT *, CASE WHEN parsed THEN list_transform(pts, lambda ring: list_transform(ring,
                   lambda p: {'x': CAST(p[1] AS DOUBLE), 'y': CAST(p[2] AS DOUBLE)})) END AS rings
  FROM c)
SELECT pin,
  CASE WHEN reason IS NULL THEN 1 ELSE 0 END AS valid, reason
FROM (
  SELECT pin,
    CASE WHEN shape_wkt IS NULL THEN 'null'
         WHEN NOT parsed THEN 'unparseable'
         WHEN NOT list_bool_and(list_transform(rings, lambda rg: rg[1].x = rg[-1].x AND rg[1].y = rg[-1].y)) THEN 'unclosed'
         WHEN NOT list_bool_and(list_transform(rings, lambda rg: len(rg) >= 4)) THEN 'too_few_points'
         WHEN NOT list_bool_and(list_transform(rings, lambda rg: abs(list_sum(list_transform(range(1, len(rg)),
                lambda i: (rg[i].x - rg[1].x) * (rg[i + 1].y - rg[1].y) - (rg[i + 1].x - rg[1].x) * (rg[i].y - rg[1].y)))) / 2
                > 1e-15)) THEN 'zero_area'
    END AS reason
  FROM xy)
