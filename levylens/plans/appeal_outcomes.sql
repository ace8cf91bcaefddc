WITH {panel},
named AS (SELECT DISTINCT regexp_replace(trim(lower(coalesce(appellant, '')), E' \t\n\r'), '\s+', ' ', 'g') AS appellant, pin, tax_year
          FROM appeal_filings),
cases AS (
  SELECT coalesce(NULLIF(n.appellant, ''), 'unknown') AS appellant, n.tax_year, p.av_mailed, p.av_mailed - p.av_clerk AS cut, p.e, p.tax_code_rate
  FROM named n LEFT JOIN panel p ON p.pin = n.pin AND p.year = n.tax_year)
SELECT appellant, tax_year, count(*) AS cases, count(cut) AS valued, count(*) FILTER (cut > 0) AS reduced,
  CAST(coalesce(sum(av_mailed) FILTER (cut IS NOT NULL), 0) AS BIGINT) AS av_mailed, CAST(coalesce(sum(cut), 0) AS BIGINT) AS av_cut,
  sum(cut) / NULLIF(sum(av_mailed) FILTER (cut IS NOT NULL), 0) AS cut_share, coalesce(sum(cut * e * tax_code_rate / 100), 0) AS tax_cut
FROM cases GROUP BY appellant, tax_year
