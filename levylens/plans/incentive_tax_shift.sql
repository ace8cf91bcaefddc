WITH {panel},
parcels AS (
  SELECT pin, tax_code_num, place, taxed_eav, taxed_eav + incentive_gap AS full_eav,
    CASE WHEN incentive = 1 THEN 'Incentive' WHEN class2 = 1 THEN 'Home' ELSE 'Other' END AS payer
  FROM panel WHERE year = 2023 AND taxed_eav IS NOT NULL AND incentive_gap IS NOT NULL),
served AS (SELECT p.*, r.agency_num, r.agency_rate FROM parcels p JOIN tax_code_rates r
           ON r.year = 2023 AND r.tax_code_num = p.tax_code_num AND r.agency_rate IS NOT NULL),
new_rates AS (SELECT agency_num, coalesce(sum(taxed_eav * agency_rate / 100) / NULLIF(sum(full_eav), 0), 0) AS new_rate FROM served GROUP BY agency_num),
taxes AS (SELECT pin, sum(taxed_eav * agency_rate / 100) AS tax_now, sum(full_eav * new_rate) AS tax_new
          FROM served JOIN new_rates USING (agency_num) GROUP BY pin)
SELECT place, payer, count(*) AS pins, coalesce(sum(tax_now), 0) AS tax_now, coalesce(sum(tax_new), 0) AS tax_new,
       coalesce(sum(tax_new), 0) - coalesce(sum(tax_now), 0) AS shift
FROM parcels LEFT JOIN taxes USING (pin) GROUP BY place, payer
