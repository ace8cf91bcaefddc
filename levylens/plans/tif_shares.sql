WITH py AS (SELECT DISTINCT year, pin, tax_code_num FROM parcel_years)
SELECT p.year, p.pin, p.tax_code_num,
  CASE WHEN ps.pin IS NOT NULL OR cs.tax_code_num IS NOT NULL THEN 1 ELSE 0 END AS in_tif,
  CASE WHEN ps.pin IS NOT NULL THEN coalesce(ps.pin_distribution_pct, 0) / 100
       WHEN cs.tax_code_num IS NOT NULL THEN coalesce(cs.tax_code_distribution_pct, 0) / 100 ELSE 0 END AS tif_share,
  CASE WHEN ps.pin IS NOT NULL THEN coalesce(ps.is_transit_tif, 0) ELSE 0 END AS is_transit_tif
FROM py p
LEFT JOIN tif_pin_shares ps ON p.year >= 2024 AND ps.year = p.year AND ps.pin = p.pin AND ps.tax_code_num = p.tax_code_num
LEFT JOIN tif_code_shares cs ON cs.year = p.year AND cs.tax_code_num = p.tax_code_num
