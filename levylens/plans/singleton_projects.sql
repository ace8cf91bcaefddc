WITH {worksheets},
best AS (SELECT pin, arg_min(keypin, (-tax_year, keypin)) AS keypin FROM xw GROUP BY pin),
p AS (SELECT DISTINCT pin FROM parcel_years),
s AS (SELECT p.pin, coalesce(b.keypin, p.pin) AS keypin, CASE WHEN b.keypin IS NULL THEN 1 ELSE 0 END AS needs_keypin
      FROM p LEFT JOIN best b USING (pin))
SELECT pin, keypin, needs_keypin, count(*) OVER (PARTITION BY keypin) AS pins_per_keypin FROM s
