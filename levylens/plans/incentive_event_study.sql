WITH {panel}, {cohort},
rows_ AS (
  SELECT p.year, p.pin, p.incentive, p.fmv, pl.township_triad AS triad FROM panel p
  LEFT JOIN places pl ON pl.year = p.year AND pl.tax_code_num = p.tax_code_num
  WHERE p.pin IN (SELECT pin FROM cohort)),
grown AS (SELECT a.*, a.fmv / b.fmv - 1 AS growth FROM rows_ a JOIN rows_ b ON b.pin = a.pin AND b.year = a.year - 1
          WHERE a.fmv > 0 AND b.fmv > 0),
gains AS (SELECT a.pin, a.year, a.triad FROM rows_ a
          WHERE a.incentive = 1 AND (SELECT arg_max(b.incentive, b.year) FROM rows_ b WHERE b.pin = a.pin AND b.year < a.year) = 0),
events AS (SELECT pin, min(year) AS g, arg_min(triad, year) AS t FROM gains WHERE triad IS NOT NULL GROUP BY pin
           HAVING min(year) = (SELECT min(year) FROM gains x WHERE x.pin = gains.pin)),
timed AS (SELECT *, (SELECT min(year) FROM tax_years ty WHERE ty.reassessed_triad = t AND ty.year > g) AS r FROM events),
control AS (SELECT triad, year, avg(growth) AS growth FROM grown
            WHERE pin NOT IN (SELECT pin FROM rows_ WHERE incentive = 1) GROUP BY triad, year)
SELECT g.year - e.r AS "offset", count(*) AS pins, avg(g.growth) AS treated_growth, avg(c.growth) AS control_growth,
       avg(g.growth) - avg(c.growth) AS effect
FROM timed e JOIN grown g ON g.pin = e.pin JOIN control c ON c.triad = e.t AND c.year = g.year
WHERE e.r IS NOT NULL GROUP BY g.year - e.r
