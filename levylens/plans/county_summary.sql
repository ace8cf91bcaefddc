WITH {panel}, {project_ids},
cs AS (SELECT p.*, i.project_id FROM panel p LEFT JOIN pids i ON i.pin = p.pin WHERE p.year = 2023)
SELECT count(*) AS pins,
  coalesce(sum(fmv), 0) AS fmv,
  count(*) FILTER (WHERE incentive = 1) AS incentive_pins,
  coalesce(sum(fmv) FILTER (WHERE incentive = 1), 0) AS incentive_fmv,
  count(*) FILTER (WHERE in_tif = 1) AS tif_pins,
  coalesce(sum(final_tax_to_dist), 0) AS levy,
  count(*) FILTER (WHERE tax_bill_total = 0) AS zero_bills,
  avg(tax_bill_total) FILTER (WHERE class2 = 1) AS class2_mean_bill,
  avg(eq_av * r) FILTER (WHERE class2 = 1) AS class2_mean_bill_pre_exe,
  count(DISTINCT project_id) AS projects,
  coalesce(sum(fmv) FILTER (WHERE incentive = 1), 0) / NULLIF(coalesce(sum(fmv), 0), 0) AS incentive_fmv_share
FROM cs
