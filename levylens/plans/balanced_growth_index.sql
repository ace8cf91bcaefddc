WITH {panel}, {cohort},
span AS (SELECT * FROM panel WHERE year BETWEEN 2011 AND 2022 AND pin IN (SELECT pin FROM cohort)),
full_ AS (
  SELECT pin,
    CASE WHEN min(incentive) = 1 THEN 'Always' WHEN max(incentive) = 0 THEN 'Never' ELSE 'Changes' END AS inc,
    CASE WHEN count(*) FILTER (land_use = 'Commercial') = 12 THEN 'Always Commercial'
         WHEN count(*) FILTER (land_use = 'Industrial') = 12 THEN 'Always Industrial'
         ELSE 'Changes Land Use At Some Point' END AS use
  FROM span GROUP BY pin HAVING count(DISTINCT year) = 12),
labelled AS (
  SELECT 'current' AS "grouping", coalesce(s.land_use, 'Other') AS land_use,
         CASE WHEN s.incentive = 1 THEN 'Incentive' ELSE 'Non-Incentive' END AS incentive, s.year, s.fmv FROM span s JOIN full_ USING (pin)
  UNION ALL SELECT 'history', use, inc, s.year, s.fmv FROM span s JOIN full_ USING (pin)
  UNION ALL SELECT 'history', use, 'All', s.year, s.fmv FROM span s JOIN full_ USING (pin)
  UNION ALL SELECT 'history', 'All', inc, s.year, s.fmv FROM span s JOIN full_ USING (pin)),
sums AS (SELECT "grouping", land_use, incentive, year, count(*) AS pins, sum(fmv) AS fmv FROM labelled GROUP BY ALL)
SELECT *, pins / first_value(pins) OVER w AS pins_index, fmv / NULLIF(first_value(fmv) OVER w, 0) AS fmv_index
FROM sums WINDOW w AS (PARTITION BY "grouping", land_use, incentive ORDER BY year)
