WITH {panel}, {cohort}
SELECT p.year, p.pin, p.class, p.tax_code_num, p.clean_name, p.incentive, p.in_tif, p.tif_share, p.av_clerk, p.loa,
       p.fmv, p.exe_total_adj, p.taxed_eav, p.increment_eav, p.final_tax_to_dist, p.final_tax_to_tif,
       p.untaxable_value_eav
FROM panel p WHERE p.pin IN (SELECT pin FROM cohort)
