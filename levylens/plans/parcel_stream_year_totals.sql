-- Final per-year totals once every row has arrived, over distinct rows.
WITH d AS (SELECT DISTINCT * FROM parcel_years)
SELECT year, count(*) AS pins, sum(av_clerk) AS av_clerk_total, sum(tax_bill_total) AS bill_total,
       count(*) FILTER (WHERE tax_bill_total = 0) AS zero_bills
FROM d GROUP BY year
