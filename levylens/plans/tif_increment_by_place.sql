WITH {panel},
c AS (
  SELECT s.year, coalesce(p.clean_name, 'Unincorporated') AS place, count(*) AS tif_codes,
    sum(tax_code_frozen_eav) AS code_frozen_eav, sum(greatest(tax_code_eav - tax_code_frozen_eav, 0)) AS code_increment_eav,
    coalesce(sum(tax_code_revenue), 0) AS code_revenue
  FROM tif_code_shares s LEFT JOIN places p ON p.year = s.year AND p.tax_code_num = s.tax_code_num GROUP BY 1, 2),
q AS (
  SELECT s.year, coalesce(p.clean_name, 'Unincorporated') AS place, count(DISTINCT s.pin) AS tif_pins,
    sum(pin_frozen_eav) AS pin_frozen_eav, sum(greatest(pin_increment_eav, 0)) AS pin_increment_eav,
    coalesce(sum(pin_revenue), 0) AS pin_revenue
  FROM tif_pin_shares s LEFT JOIN places p ON p.year = s.year AND p.tax_code_num = s.tax_code_num GROUP BY 1, 2)
SELECT coalesce(c.year, q.year) AS year, coalesce(c.place, q.place) AS place, coalesce(tif_codes, 0) AS tif_codes, code_frozen_eav,
       code_increment_eav, code_revenue, coalesce(tif_pins, 0) AS tif_pins, pin_frozen_eav, pin_increment_eav, pin_revenue
FROM c FULL JOIN q ON q.year = c.year AND q.place = c.place
