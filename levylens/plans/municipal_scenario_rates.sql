WITH {panel},
typed AS (SELECT *, NULL AS prop_type FROM panel),
{sums_place}
SELECT place, scenario, L AS levy, base,
       round_even(round(100 * L / NULLIF(base, 0), 9), 2) AS rate,
       round_even(round(100 * L / NULLIF(B, 0) - 100 * L / NULLIF(base, 0), 9), 2) AS change
FROM bases
