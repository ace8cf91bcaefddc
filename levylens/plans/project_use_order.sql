WITH {panel}, {cohort}, {project_ids},
used AS (
  SELECT s.keypin, p.year, CASE WHEN p.land_use IN ('Commercial', 'Industrial') THEN p.land_use ELSE 'Other' END AS use
  FROM panel p JOIN singles s ON s.pin = p.pin WHERE p.pin IN (SELECT pin FROM cohort)),
firsts AS (
  SELECT keypin, min(year) FILTER (use = 'Commercial') AS first_commercial_year,
    min(year) FILTER (use = 'Industrial') AS first_industrial_year, min(year) FILTER (use = 'Other') AS first_other_year
  FROM used GROUP BY keypin)
SELECT *, CAST(coalesce(first_commercial_year < first_industrial_year, false) AS INTEGER) AS became_industrial,
       CAST(coalesce(first_commercial_year < first_other_year, false) AS INTEGER) AS became_other
FROM firsts
