WITH {panel}, {project_ids},
g AS (
  SELECT p.land_use, count(*) AS pins, count(DISTINCT i.project_id) AS projects,
         coalesce(sum(p.av_clerk), 0) AS av, coalesce(sum(p.av_clerk) FILTER (WHERE p.incentive = 1), 0) AS incentive_av
  FROM panel p LEFT JOIN pids i ON i.pin = p.pin
  WHERE p.year = 2023 AND p.class_num BETWEEN 400 AND 899
  GROUP BY p.land_use)
SELECT land_use, pins, projects, av, incentive_av,
  CAST(2.5 * incentive_av + (av - incentive_av) AS DOUBLE) AS adjusted_av,
  2.5 * incentive_av / NULLIF(2.5 * incentive_av + (av - incentive_av), 0) AS incentive_share
FROM g
