WITH a AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END AS n
  FROM appeal_filings),
newest AS (
  SELECT pin, appellant FROM (
    SELECT pin, appellant, row_number() OVER (PARTITION BY pin ORDER BY tax_year DESC, appeal_id DESC,
                                              class DESC NULLS LAST, appellant DESC NULLS FIRST) AS rn
    FROM a) WHERE rn = 1)
SELECT nw.appellant, a.tax_year, count(*) AS appeals, count(*) FILTER (WHERE a.n BETWEEN 600 AND 899) AS incentive_appeals
FROM a JOIN newest nw USING (pin)
WHERE NOT coalesce(a.n BETWEEN 200 AND 299, false)
GROUP BY nw.appellant, a.tax_year HAVING count(*) > 1
