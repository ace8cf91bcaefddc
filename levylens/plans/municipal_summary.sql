WITH {panel}
SELECT place, count(*) AS pins, coalesce(sum(fmv), 0) AS fmv, count(*) FILTER (WHERE incentive = 1) AS incentive_pins,
       coalesce(sum(fmv) FILTER (WHERE incentive = 1), 0) AS incentive_fmv,
       coalesce(sum(final_tax_to_dist), 0) AS levy, min(tax_code_rate) AS rate_min, max(tax_code_rate) AS rate_max,
       max(tax_code_rate) - min(tax_code_rate) AS rate_range,
       100 * coalesce(sum(final_tax_to_dist), 0) / NULLIF(coalesce(sum(fmv), 0), 0) AS effective_rate
FROM panel WHERE year = 2023 AND place <> 'Unincorporated'
GROUP BY place
