WITH {panel}
SELECT year, land_use, 0 AS is_total, sum(fmv) AS fmv, sum(av_clerk) AS av, count(*) AS pins FROM panel GROUP BY year, land_use
UNION ALL
SELECT year, NULL, 1, sum(fmv), sum(av_clerk), count(*) FROM panel GROUP BY year
