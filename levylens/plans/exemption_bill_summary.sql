-- For the parcels named in the incentive register, in 2023.
WITH {panel}, {register_pins},
m AS (SELECT * FROM panel WHERE year = 2023 AND pin IN (SELECT pin FROM reg_pins))
SELECT count(DISTINCT pin) AS pins, sum(av_clerk) AS av_total, sum(av_clerk * e) AS eav_total,
  sum(eq_av * r) AS tax_pre_exe, sum(tax_amt_post_exe) AS tax_post_exe,
  sum(eq_av * r) - sum(tax_amt_post_exe) AS exemption_gap
FROM m
