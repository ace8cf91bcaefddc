WITH py AS (SELECT DISTINCT year, pin, CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END BETWEEN 600 AND 899 AS inc
            FROM parcel_years),
years AS (SELECT DISTINCT year FROM py),
spans AS (SELECT a.year AS first_year, b.year AS last_year FROM years a JOIN years b ON a.year <= b.year),
held AS (SELECT s.*, p.pin, count(DISTINCT p.year) AS n, max(coalesce(p.inc, false)) AS inc
         FROM spans s JOIN py p ON p.year BETWEEN s.first_year AND s.last_year GROUP BY s.first_year, s.last_year, p.pin)
SELECT first_year, last_year, count(*) AS any_pins, count(*) FILTER (n = last_year - first_year + 1) AS all_pins,
       count(*) FILTER (inc) AS incentive_pins, count(DISTINCT substr(pin, 1, 10)) AS parcels, count(DISTINCT substr(pin, 1, 7)) AS blocks
FROM held GROUP BY first_year, last_year
