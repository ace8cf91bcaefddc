WITH {panel}, {project_ids},
g AS (
  SELECT i.project_id, coalesce(sum(p.av_clerk) FILTER (WHERE p.incentive = 1), 0) AS incentive_av,
         coalesce(sum(p.av_clerk) FILTER (WHERE p.incentive = 0), 0) AS other_av
  FROM panel p LEFT JOIN pids i ON i.pin = p.pin
  WHERE p.year = 2023 GROUP BY i.project_id)
SELECT project_id, incentive_av, other_av, CAST(2.5 * incentive_av AS DOUBLE) AS av_at_full_loa,
  CAST(2.5 * incentive_av + other_av AS DOUBLE) AS adjusted_av,
  2.5 * incentive_av / NULLIF(2.5 * incentive_av + other_av, 0) AS incentive_share
FROM g WHERE incentive_av > 0
