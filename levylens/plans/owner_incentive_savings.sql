WITH {panel},
named AS (
  SELECT coalesce(NULLIF(regexp_replace(trim(regexp_replace(lower(u.mailing_name), '[.,]', '', 'g'), E' \t\n\r'), '\s+', ' ', 'g'), ''), 'unknown')
           AS owner, p.fmv, p.incentive_gap * p.tax_code_rate / 100 AS saving
  FROM panel p LEFT JOIN parcel_universe u ON u.pin = p.pin WHERE p.year = 2023 AND p.incentive = 1),
sums AS (SELECT owner, count(*) AS pins, coalesce(sum(fmv), 0) AS fmv, coalesce(sum(saving), 0) AS saving FROM named GROUP BY owner)
SELECT row_number() OVER w AS rank, owner, pins, fmv, saving, saving / NULLIF(sum(saving) OVER (), 0) AS share,
       sum(saving) OVER w / NULLIF(sum(saving) OVER (), 0) AS cumulative_share
FROM sums WINDOW w AS (ORDER BY saving DESC, owner)
