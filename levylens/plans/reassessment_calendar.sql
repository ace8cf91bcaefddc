WITH {panel},
cal AS (
  SELECT p.year, p.pin, pl.township_triad AS triad,
         CASE WHEN ty.reassessed_triad = pl.township_triad THEN 1 ELSE 0 END AS reassessed
  FROM panel p
  LEFT JOIN places pl ON pl.year = p.year AND pl.tax_code_num = p.tax_code_num
  LEFT JOIN tax_years ty ON ty.year = p.year)
SELECT c.year, c.pin, c.triad, c.reassessed,
  (SELECT min(t.year) FROM tax_years t WHERE t.reassessed_triad = c.triad AND t.year >= c.year) AS next_reassessment,
  c.year - (SELECT max(t.year) FROM tax_years t WHERE t.reassessed_triad = c.triad AND t.year <= c.year)
    AS reassess_lag
FROM cal c
