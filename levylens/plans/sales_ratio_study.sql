WITH {panel},
deeds AS (
  SELECT sale_document_num, min(pin) AS pin, max(sale_price) AS price, max(year) AS year FROM deed_transfers
  GROUP BY sale_document_num HAVING count(DISTINCT pin) = 1 AND bool_and(num_parcels_sale = 1)),
sales AS (SELECT d.year, coalesce(p.land_use, 'Other') AS land_use, p.fmv, d.price, p.fmv / d.price AS ratio
          FROM deeds d JOIN panel p ON p.pin = d.pin AND p.year = d.year WHERE d.price > 0 AND p.fmv > 0),
rated AS (SELECT *, median(ratio) OVER (PARTITION BY year, land_use) AS median_ratio FROM sales)
SELECT year, land_use, count(*) AS sales, max(median_ratio) AS median_ratio, 100 * avg(abs(ratio - median_ratio) / median_ratio) AS cod,
       avg(ratio) / (sum(fmv) / sum(price)) AS prd
FROM rated GROUP BY year, land_use
