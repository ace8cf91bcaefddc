WITH {panel},
typed AS (SELECT *, NULL AS prop_type FROM panel),
{sums_place},
adjusted AS (SELECT place, CASE scenario WHEN 'noInc' THEN 'incentives' WHEN 'noExe' THEN 'exemptions' WHEN 'noAbate' THEN 'abatements'
                                         WHEN 'noTIFs' THEN 'increment' END AS relief, L / NULLIF(base, 0) * (base - B) AS adjusted FROM bases),
naive AS (
  SELECT place, v.relief, coalesce(sum(v.x * tax_code_rate / 100), 0) AS naive, avg(tax_code_rate) AS mean_rate
  FROM panel, LATERAL (VALUES ('incentives', incentive_gap), ('exemptions', exe_total_adj - exe_abate), ('abatements', exe_abate),
                              ('increment', increment_eav)) v(relief, x)
  WHERE year = 2023 GROUP BY place, v.relief)
SELECT n.place, n.relief, n.naive, a.adjusted, n.naive - a.adjusted AS overstated, n.mean_rate
FROM naive n JOIN adjusted a ON a.place = n.place AND a.relief = n.relief
