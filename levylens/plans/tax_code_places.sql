WITH codes AS (
  SELECT r.year, r.tax_code_num, max(r.tax_code_rate) AS tax_code_rate,
         min(CASE WHEN a.minor_type = 'MUNI' OR r.agency_num = '020060000' THEN r.agency_num END) AS municipal_agency,
         count(DISTINCT r.agency_num) AS agency_count
  FROM tax_code_rates r LEFT JOIN agencies a ON a.agency_num = r.agency_num
  GROUP BY r.year, r.tax_code_num)
SELECT c.year, c.tax_code_num, c.tax_code_rate, c.municipal_agency, m.clean_name, m.triad, m.township_name,
       c.agency_count
FROM codes c LEFT JOIN agencies m ON m.agency_num = c.municipal_agency
