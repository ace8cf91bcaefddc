WITH {panel}, {project_ids},
parcels AS (
  SELECT p.place, p.land_use, CASE WHEN incentive = 1 THEN 'Incentive' ELSE 'Non-Incentive' END AS status, p.av_clerk, i.project_id
  FROM panel p JOIN pids i ON i.pin = p.pin
  WHERE p.year = 2023 AND p.class_num BETWEEN 400 AND 899 AND p.land_use <> 'Land'),
sums AS (
  SELECT place, coalesce(land_use, 'All') AS land_use, coalesce(status, 'All') AS status, count(*) AS pins,
    count(*) FILTER (status_ = 'Incentive') AS incentive_pins, count(DISTINCT project_id) AS projects,
    CAST(coalesce(sum(av_clerk), 0) AS BIGINT) AS av,
    CAST(coalesce(sum(av_clerk) FILTER (status_ = 'Incentive'), 0) AS BIGINT) AS incentive_av
  FROM (SELECT *, status AS status_ FROM parcels)
  GROUP BY GROUPING SETS ((place, land_use, status), (place, land_use), (place, status), (place)))
SELECT *, CAST(1.5 * incentive_av + av AS DOUBLE) AS adjusted_av,
       2.5 * incentive_av / NULLIF(CAST(1.5 * incentive_av + av AS DOUBLE), 0) AS incentive_share
FROM sums
