WITH {panel},
pairs AS (
  SELECT n.year, n.place, CASE WHEN n.class2 = 1 THEN 'Home' ELSE 'Other' END AS payer, n.tax_bill_total - o.tax_bill_total AS change,
    (o.av_clerk * o.e - o.exe_total_adj) * o.r AS b0, (n.av_clerk * o.e - o.exe_total_adj) * o.r AS b1,
    (n.av_clerk * n.e - o.exe_total_adj) * o.r AS b2, (n.av_clerk * n.e - n.exe_total_adj) * o.r AS b3,
    (n.av_clerk * n.e - n.exe_total_adj) * n.r AS b4
  FROM panel n JOIN panel o ON o.pin = n.pin AND o.year = n.year - 1)
SELECT year, place, payer, count(*) AS pins, sum(change) AS change, sum(b1 - b0) AS value_effect, sum(b2 - b1) AS equalizer_effect,
       sum(b3 - b2) AS exemption_effect, sum(b4 - b3) AS rate_effect, sum(change - (b4 - b0)) AS other_effect
FROM pairs WHERE change IS NOT NULL AND b0 IS NOT NULL AND b4 IS NOT NULL GROUP BY year, place, payer
