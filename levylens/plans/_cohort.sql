-- Pins ever in class 400-899 inside a municipal tax code (one with a MUNI agency or the city's agency).
muni_codes AS (
  SELECT DISTINCT r.year, r.tax_code_num FROM tax_code_rates r LEFT JOIN agencies a ON a.agency_num = r.agency_num
  WHERE a.minor_type = 'MUNI' OR r.agency_num = '020060000'),
cohort AS (
  SELECT DISTINCT p.pin FROM panel p JOIN muni_codes m ON m.year = p.year AND m.tax_code_num = p.tax_code_num
  WHERE p.class_num BETWEEN 400 AND 899)
