WITH {panel},
agg AS (
  SELECT place, coalesce(sum(fmv), 0) AS incentive_fmv, count(*) AS incentive_pins
  FROM panel WHERE year = 2023 AND place <> 'Unincorporated' AND incentive = 1 GROUP BY place)
SELECT CAST(row_number() OVER (ORDER BY incentive_fmv DESC, place) AS INTEGER) AS rank, place, incentive_fmv,
       incentive_pins
FROM agg WHERE incentive_pins > 0
ORDER BY rank LIMIT 10
