WITH {panel},
typed AS (SELECT p.* REPLACE (l.township_place AS place), NULL AS prop_type FROM panel p
          JOIN places l ON l.year = p.year AND l.tax_code_num = p.tax_code_num WHERE trim(l.township_place, E' \t\n\r') <> ''),
{sums_place}
SELECT place, scenario, L AS levy, base,
       round_even(round(100 * L / NULLIF(base, 0), 9), 2) AS rate,
       round_even(round(100 * L / NULLIF(B, 0) - 100 * L / NULLIF(base, 0), 9), 2) AS change
FROM bases
