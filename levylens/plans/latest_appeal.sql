WITH a AS (SELECT DISTINCT * FROM appeal_filings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pin ORDER BY tax_year DESC, appeal_id DESC, class DESC NULLS LAST,
                                                   appellant DESC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY pin) AS appeal_count
  FROM a),
lists AS (
  SELECT pin, string_agg(DISTINCT CAST(tax_year AS VARCHAR), ', ' ORDER BY CAST(tax_year AS VARCHAR)) AS years,
         string_agg(DISTINCT class, ', ' ORDER BY class) AS classes
  FROM a GROUP BY pin)
SELECT r.pin, r.appellant, r.appeal_id, r.class, r.appeal_count, l.years, l.classes,
       r.appeal_id || ' - ' || coalesce(r.appellant, 'NA') AS label
FROM ranked r JOIN lists l USING (pin) WHERE rn = 1
