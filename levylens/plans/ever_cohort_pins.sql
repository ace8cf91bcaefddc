WITH py AS (
  SELECT DISTINCT year, pin, tax_code_num,
    CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END AS n
  FROM parcel_years),
muni AS (
  SELECT DISTINCT r.year, r.tax_code_num FROM tax_code_rates r LEFT JOIN agencies a ON a.agency_num = r.agency_num
  WHERE a.minor_type = 'MUNI' OR r.agency_num = '020060000'),
q AS (SELECT p.*, (p.n BETWEEN 400 AND 899 AND m.year IS NOT NULL) AS ok
      FROM py p LEFT JOIN muni m ON m.year = p.year AND m.tax_code_num = p.tax_code_num)
SELECT pin, min(year) FILTER (WHERE ok) AS first_year, max(year) FILTER (WHERE ok) AS last_year,
       count(DISTINCT year) FILTER (WHERE ok) AS qualifying_years, count(*) AS panel_rows
FROM q GROUP BY pin HAVING count(*) FILTER (WHERE ok) > 0
