-- Rows of the commercial-industrial cohort (pins ever in class 400-899 inside a municipal tax code)
-- with a non-blank municipality as place, its township, project key and newest appellant.
{cohort},
place_rows AS (
  SELECT p.*, p.clean_name AS place_name, pl.township_place, s.keypin, a.appellant
  FROM panel p JOIN cohort c ON c.pin = p.pin
  LEFT JOIN places pl ON pl.year = p.year AND pl.tax_code_num = p.tax_code_num
  LEFT JOIN singles s ON s.pin = p.pin LEFT JOIN ap_latest a ON a.pin = p.pin
  WHERE p.clean_name IS NOT NULL AND trim(p.clean_name, E' \t\n\r') <> '')
