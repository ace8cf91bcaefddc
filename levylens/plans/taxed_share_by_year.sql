WITH {panel}
SELECT year, sum(fmv) AS fmv, sum(taxed_fmv) AS taxed_fmv,
       sum(taxed_fmv) / NULLIF(sum(fmv), 0) AS taxed_share, 1 - sum(taxed_fmv) / NULLIF(sum(fmv), 0) AS untaxed_share
FROM panel GROUP BY year
