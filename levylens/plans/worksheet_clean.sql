WITH {worksheets}
SELECT file_name, sheet_name, row_no, tax_year, key_pin, pin_list, class_list,
  CASE WHEN regexp_full_match(regexp_replace(market_value, '[$,\s]', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
       THEN CAST(regexp_replace(market_value, '[$,\s]', '', 'g') AS DOUBLE) END AS market_value_num
FROM ws
