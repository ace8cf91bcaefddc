WITH {worksheets},
ranges AS (
  SELECT w.keypin, w.tax_year, replace(w.t[i], '-', '') AS pin, lpad(w.t[i + 2], 3, '0') AS num
  FROM (SELECT *, list_filter(regexp_split_to_array(pin_list, '[,\s]+'), lambda x: x <> '') AS t FROM wk) w,
  LATERAL (SELECT unnest(range(1, len(w.t) - 1)) AS i)
  WHERE regexp_full_match(w.keypin, '[0-9]{14}') AND regexp_full_match(replace(w.t[i], '-', ''), '[0-9]{14}')
    AND upper(w.t[i + 1]) = 'THRU' AND regexp_full_match(w.t[i + 2], '[0-9]{1,3}'))
SELECT DISTINCT r.keypin, u.pin, r.tax_year,
  CAST(NOT EXISTS (SELECT 1 FROM xw WHERE xw.keypin = r.keypin AND xw.pin = u.pin AND xw.tax_year = r.tax_year) AS INTEGER) AS is_new
FROM ranges r JOIN parcel_universe u ON substr(u.pin, 1, 7) = substr(r.pin, 1, 7)
WHERE CASE WHEN num >= substr(r.pin, 8, 3) THEN u.pin >= r.pin AND substr(u.pin, 8, 3) <= num
           ELSE substr(u.pin, 8, 3) >= num AND u.pin <= r.pin END
