WITH {worksheets}
SELECT keypin, pin, tax_year FROM xw
