-- Distinct parcel-years with rate, place, TIF share, level of assessment and every value measure.
py AS (SELECT DISTINCT * FROM parcel_years),
codes AS (
  SELECT r.year, r.tax_code_num, max(r.tax_code_rate) AS tax_code_rate,
         min(CASE WHEN a.minor_type = 'MUNI' OR r.agency_num = '020060000' THEN r.agency_num END) AS municipal_agency,
         min(CASE WHEN a.minor_type = 'TOWNSHIP' THEN r.agency_num END) AS township_agency,
         count(DISTINCT r.agency_num) AS agency_count
  FROM tax_code_rates r LEFT JOIN agencies a ON a.agency_num = r.agency_num
  GROUP BY r.year, r.tax_code_num),
places AS (
  SELECT c.*, m.clean_name, m.triad, m.township_name, t.triad AS township_triad, t.township_name AS township_place
  FROM codes c
  LEFT JOIN agencies m ON m.agency_num = c.municipal_agency
  LEFT JOIN agencies t ON t.agency_num = c.township_agency),
tif AS (
  SELECT p.year, p.pin,
    CASE WHEN ps.pin IS NOT NULL THEN coalesce(ps.pin_distribution_pct, 0) / 100
         WHEN cs.tax_code_num IS NOT NULL THEN coalesce(cs.tax_code_distribution_pct, 0) / 100
         ELSE 0 END AS tif_share,
    CASE WHEN ps.pin IS NOT NULL OR cs.tax_code_num IS NOT NULL THEN 1 ELSE 0 END AS in_tif
  FROM py p
  LEFT JOIN tif_pin_shares ps
    ON p.year >= 2024 AND ps.year = p.year AND ps.pin = p.pin AND ps.tax_code_num = p.tax_code_num
  LEFT JOIN tif_code_shares cs ON cs.year = p.year AND cs.tax_code_num = p.tax_code_num),
base AS (
  SELECT p.*,
    CASE WHEN regexp_full_match(p.class, '[0-9]+') THEN TRY_CAST(p.class AS INTEGER) END AS class_num,
    t.tif_share, t.in_tif, ty.eq_factor AS e, pl.tax_code_rate, pl.tax_code_rate / 100 AS r,
    pl.clean_name, coalesce(pl.clean_name, 'Unincorporated') AS place,
    NULLIF(cl.loa, 0) AS loa, cl.land_use, cl.comparable_props,
    CAST(p.exe_homeowner + p.exe_senior + p.exe_freeze + p.exe_longtime_homeowner + p.exe_disabled
         + p.exe_vet_returning + p.exe_vet_dis_lt50 + p.exe_vet_dis_50_69 + p.exe_vet_dis_ge70 + p.exe_abate
         AS DOUBLE) AS raw_exe
  FROM py p
  JOIN tif t ON t.year = p.year AND t.pin = p.pin
  LEFT JOIN tax_years ty ON ty.year = p.year
  LEFT JOIN places pl ON pl.year = p.year AND pl.tax_code_num = p.tax_code_num
  LEFT JOIN (SELECT DISTINCT year, class_code, loa, land_use, comparable_props FROM class_levels) cl
    ON cl.year = p.year AND cl.class_code = p.class),
d1 AS (
  SELECT *, av_clerk * e AS eq_av,
    CASE WHEN class_num BETWEEN 600 AND 899 THEN 1 ELSE 0 END AS incentive,
    CASE WHEN class_num BETWEEN 200 AND 299 THEN 1 ELSE 0 END AS class2
  FROM base),
d2 AS (
  SELECT *, CASE WHEN raw_exe IS NULL OR eq_av IS NULL THEN NULL ELSE least(raw_exe, eq_av) END AS exe_old
  FROM d1),
d3 AS (
  SELECT *,
    raw_exe + CASE WHEN (eq_av - exe_old > 1000 AND tax_bill_total = 0 AND class2 = 1) THEN eq_av - exe_old
                   WHEN NOT (eq_av - exe_old > 1000 AND tax_bill_total = 0 AND class2 = 1) THEN 0 END AS exe_total_adj,
    tax_bill_total / NULLIF(r, 0) AS total_taxed
  FROM d2),
d4 AS (
  SELECT *,
    CASE WHEN eq_av * r - exe_total_adj * r IS NULL THEN NULL
         ELSE greatest(eq_av * r - exe_total_adj * r, 0) END AS tax_amt_post_exe,
    eq_av * r AS tax_amt_pre_exe,
    total_taxed * (1 - tif_share) AS taxed_eav,
    total_taxed * tif_share AS increment_eav,
    CASE WHEN tax_bill_total IS NULL THEN NULL WHEN tax_bill_total = 0 THEN 1 ELSE 0 END AS zero_bill
  FROM d3),
d5 AS (
  SELECT *, taxed_eav * r AS final_tax_to_dist, increment_eav * r AS final_tax_to_tif,
    CASE WHEN incentive = 1 THEN taxed_eav / loa * 0.25 - taxed_eav ELSE 0 END AS incentive_gap
  FROM d4),
panel AS (
  SELECT *,
    CASE WHEN class_num = 239 THEN eq_av - taxed_eav ELSE exe_total_adj + increment_eav + incentive_gap END
      AS untaxable_value_eav,
    coalesce(av_clerk / loa, 0) AS fmv,
    taxed_eav / NULLIF(e, 0) AS taxed_av,
    taxed_eav / NULLIF(e, 0) / loa AS taxed_fmv
  FROM d5)
