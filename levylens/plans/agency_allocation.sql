WITH {panel}
SELECT p.year, p.pin, t.agency_num, p.final_tax_to_dist * (t.agency_rate / NULLIF(t.tax_code_rate, 0)) AS amount
FROM panel p JOIN tax_code_rates t ON t.year = p.year AND t.tax_code_num = p.tax_code_num
UNION ALL
SELECT year, pin, 'TIF' AS agency_num, final_tax_to_tif AS amount FROM panel WHERE final_tax_to_tif > 0
