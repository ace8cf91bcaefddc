WITH u AS (
  SELECT pin, proration_rate,
    CASE WHEN length(regexp_replace(proration_key_pin, '[^0-9]', '', 'g')) < 14
         THEN lpad(regexp_replace(proration_key_pin, '[^0-9]', '', 'g'), 14, '0')
         ELSE regexp_replace(proration_key_pin, '[^0-9]', '', 'g') END AS proration_key,
    CASE WHEN regexp_full_match(class, '[0-9]+') THEN TRY_CAST(class AS INTEGER) END AS n
  FROM parcel_universe
  WHERE (class IS NULL OR class <> 'EX') AND proration_key_pin IS NOT NULL)
SELECT proration_key, count(DISTINCT pin) AS pins,
       count(DISTINCT CASE WHEN n BETWEEN 600 AND 899 THEN pin END) AS incentive_pins, sum(proration_rate) AS rate_total
FROM u GROUP BY proration_key HAVING count(DISTINCT pin) >= 2
