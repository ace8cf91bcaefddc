WITH {panel}
SELECT year, pin, eq_av, exe_total_adj, tax_amt_post_exe, taxed_eav, increment_eav, final_tax_to_dist,
       final_tax_to_tif, incentive_gap, untaxable_value_eav, zero_bill
FROM panel
