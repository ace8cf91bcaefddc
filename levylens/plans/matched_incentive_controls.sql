-- Every candidate of the municipality is compared with every treated parcel (fine for test-sized tables).
WITH {panel}, {cohort},
rows_ AS (
  SELECT p.year, p.pin, p.incentive, p.fmv, p.av_clerk, p.av_mailed - p.av_clerk AS cut, pl.clean_name AS place, pl.township_triad AS triad
  FROM panel p LEFT JOIN places pl ON pl.year = p.year AND pl.tax_code_num = p.tax_code_num
  WHERE p.pin IN (SELECT pin FROM cohort)),
steps AS (SELECT *, lag(incentive) OVER w AS was, lag(year) OVER w AS m FROM rows_ WINDOW w AS (PARTITION BY pin ORDER BY year)),
gains AS (SELECT * FROM steps WHERE incentive = 1 AND was = 0 QUALIFY row_number() OVER (PARTITION BY pin ORDER BY year) = 1),
treated AS (
  SELECT g.pin, g.year AS g, g.m, b.place, b.cut, b.av_clerk, b.fmv,
         (SELECT min(ty.year) FROM tax_years ty WHERE ty.reassessed_triad = g.triad AND ty.year > g.year) AS r
  FROM gains g JOIN rows_ b ON b.pin = g.pin AND b.year = g.m),
never AS (SELECT * FROM rows_ WHERE pin NOT IN (SELECT pin FROM rows_ WHERE incentive = 1)),
matched AS (
  SELECT t.pin, c.pin AS control, abs(c.cut - t.cut) AS gap, c.fmv AS old FROM treated t JOIN never c ON c.year = t.m AND c.place = t.place
  WHERE c.cut IS NOT NULL AND t.cut IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.pin ORDER BY abs(c.cut - t.cut), abs(c.av_clerk - t.av_clerk), c.pin) = 1),
grown AS (
  SELECT t.*, x.control, x.gap, CASE WHEN t.fmv > 0 AND a.fmv > 0 THEN a.fmv / t.fmv - 1 END AS tg,
         CASE WHEN x.old > 0 AND b.fmv > 0 THEN b.fmv / x.old - 1 END AS cg
  FROM treated t LEFT JOIN matched x ON x.pin = t.pin
  LEFT JOIN rows_ a ON a.pin = t.pin AND a.year = t.r LEFT JOIN rows_ b ON b.pin = x.control AND b.year = t.r)
SELECT pin, g AS gain_year, m AS match_year, place, control AS control_pin, gap AS cut_gap, r AS reassessment_year,
       tg AS treated_growth, cg AS control_growth, tg - cg AS effect FROM grown
