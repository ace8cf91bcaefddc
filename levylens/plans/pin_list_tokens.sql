WITH {worksheets},
lists AS (SELECT w.*, list_filter(regexp_split_to_array(w.pin_list, '[,\s]+'), lambda x: x <> '') AS toks FROM wk w),
numbered AS (
  SELECT l.*, i AS token_no, l.toks[i] AS token
  FROM lists l, LATERAL (SELECT unnest(range(1, len(l.toks) + 1)) AS i))
SELECT file_name, sheet_name, row_no, tax_year, keypin, CAST(token_no AS INTEGER) AS token_no, token,
  CASE WHEN regexp_full_match(replace(token, '-', ''), '[0-9]{14}') THEN replace(token, '-', '') END AS pin,
  CASE WHEN regexp_full_match(replace(token, '-', ''), '[0-9]{14}') THEN 0 ELSE 1 END AS check_me,
  CASE WHEN contains(lower(pin_list), 'thru') THEN 1 ELSE 0 END AS has_range
FROM numbered
