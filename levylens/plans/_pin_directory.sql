-- One entry per distinct (pin, project, municipality, township, appellant, slug) of the cohort's 2023 rows.
{cohort},
pin_dir AS (
  SELECT DISTINCT p.pin, substr(p.pin, 1, 10) AS pin10, s.keypin, p.clean_name AS municipality,
    pl.township_place AS township, a.appellant,
    regexp_replace(regexp_replace(lower(p.clean_name), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug
  FROM panel p JOIN cohort c ON c.pin = p.pin
  LEFT JOIN places pl ON pl.year = p.year AND pl.tax_code_num = p.tax_code_num
  LEFT JOIN singles s ON s.pin = p.pin LEFT JOIN ap_latest a ON a.pin = p.pin
  WHERE p.year = 2023)
