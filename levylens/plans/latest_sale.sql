WITH s AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END AS n
  FROM deed_transfers),
k AS (SELECT * FROM s WHERE n BETWEEN 400 AND 899),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pin ORDER BY year DESC, sale_document_num DESC,
                                                   sale_buyer_name DESC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY pin) AS sales,
         avg(CASE WHEN n BETWEEN 600 AND 899 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY pin) AS incentive_share
  FROM k)
SELECT pin, year, sale_document_num, sale_buyer_name, sales, incentive_share FROM ranked WHERE rn = 1
