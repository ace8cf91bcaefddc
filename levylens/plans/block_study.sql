-- Project sizes over the 2023 parcels of every block (block prefixes '0000000' to '9999999').
WITH {project_ids},
p AS (SELECT DISTINCT pin FROM parcel_years WHERE year = 2023 AND substr(pin, 1, 7) BETWEEN '0000000' AND '9999999'),
sizes AS (SELECT s.keypin, count(*) AS size FROM p LEFT JOIN singles s ON s.pin = p.pin GROUP BY s.keypin)
SELECT coalesce(sum(size), 0) AS pins, count(*) AS projects, avg(size) AS mean_size,
       quantile_cont(size, 0.5) AS median_size, count(*) FILTER (WHERE size >= 2) AS multi_projects,
       avg(size) FILTER (WHERE size >= 2) AS multi_mean_size,
       quantile_cont(size, 0.5) FILTER (WHERE size >= 2) AS multi_median_size
FROM sizes
