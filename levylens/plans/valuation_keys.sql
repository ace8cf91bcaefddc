WITH {worksheets}
SELECT DISTINCT keypin, replace(replace(substr(class_list, 1, 4), '-', ''), ',', '') AS first_class, tax_year
FROM wk WHERE keypin IS NOT NULL
