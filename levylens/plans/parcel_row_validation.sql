WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY pin, year, class, tax_code_num, tax_bill_total, av_mailed, av_certified, av_board, av_clerk,
      exe_homeowner, exe_senior, exe_freeze, exe_longtime_homeowner, exe_disabled, exe_vet_returning,
      exe_vet_dis_lt50, exe_vet_dis_50_69, exe_vet_dis_ge70, exe_abate) AS copy_no
  FROM parcel_years),
classes AS (SELECT DISTINCT year, class_code FROM class_levels),
codes AS (SELECT DISTINCT year, tax_code_num FROM tax_code_rates)
SELECT r.pin, r.year, r.class,
  CASE WHEN NOT coalesce(regexp_full_match(r.pin, '[0-9]{14}'), false) THEN 'bad_pin'
       WHEN NOT coalesce(r.year BETWEEN 2006 AND 2024, false) THEN 'bad_year'
       WHEN NOT EXISTS (SELECT 1 FROM classes c WHERE c.year = r.year AND c.class_code = r.class) THEN 'unknown_class'
       WHEN r.tax_code_num IS NULL
         OR NOT EXISTS (SELECT 1 FROM codes k WHERE k.year = r.year AND k.tax_code_num = r.tax_code_num)
         THEN 'missing_tax_code'
       WHEN coalesce(r.av_mailed < 0 OR r.av_certified < 0 OR r.av_board < 0 OR r.av_clerk < 0 OR r.exe_homeowner < 0
              OR r.exe_senior < 0 OR r.exe_freeze < 0 OR r.exe_longtime_homeowner < 0 OR r.exe_disabled < 0
              OR r.exe_vet_returning < 0 OR r.exe_vet_dis_lt50 < 0 OR r.exe_vet_dis_50_69 < 0
              OR r.exe_vet_dis_ge70 < 0 OR r.exe_abate < 0, false) THEN 'negative_value'
       WHEN r.av_clerk IS NULL OR r.tax_bill_total IS NULL THEN 'missing_value'
       WHEN r.copy_no > 1 THEN 'duplicate' END AS reason
FROM r
