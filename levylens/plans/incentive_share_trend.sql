WITH {panel}
SELECT year, land_use, count(*) AS pins, count(*) FILTER (WHERE incentive = 1) AS incentive_pins, sum(fmv) AS fmv,
  coalesce(sum(fmv) FILTER (WHERE incentive = 1), 0) AS incentive_fmv,
  count(*) FILTER (WHERE incentive = 1) / count(*) AS pin_share,
  coalesce(sum(fmv) FILTER (WHERE incentive = 1), 0) / NULLIF(sum(fmv), 0) AS fmv_share
FROM panel WHERE land_use IS NOT NULL AND land_use NOT IN ('Exempt', 'Residential')
GROUP BY year, land_use
