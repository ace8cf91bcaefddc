WITH {panel},
g AS (SELECT CASE WHEN incentive = 1 THEN 'Incentive' ELSE 'Non-Incentive' END AS grp, year,
             coalesce(sum(fmv), 0) AS fmv, count(*) AS pins
      FROM panel WHERE class_num BETWEEN 400 AND 899 GROUP BY 1, 2),
f AS (SELECT grp, arg_min(fmv, year) AS f_fmv, arg_min(pins, year) AS f_pins FROM g GROUP BY grp)
SELECT grp, year, fmv, pins, fmv / NULLIF(f_fmv, 0) AS fmv_index, pins / NULLIF(f_pins, 0) AS pins_index
FROM g JOIN f USING (grp)
