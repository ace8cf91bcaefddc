-- With the incentive register's grants as rules: each grant's parcels, labelled by its control id,
-- rules numbered in control-id order; a parcel takes its earliest rule.
WITH tokens AS (
  SELECT r.control_id, regexp_replace(tok, '[^0-9]', '', 'g') AS d
  FROM (SELECT DISTINCT * FROM incentive_register) r, LATERAL (SELECT unnest(string_split(r.pin_text, ',')) AS tok)),
rule_pins AS (
  SELECT DISTINCT control_id, CASE WHEN length(d) < 14 THEN lpad(d, 14, '0') ELSE d END AS pin FROM tokens WHERE d <> ''),
rules AS (SELECT control_id, row_number() OVER (ORDER BY control_id) AS rule_no
          FROM (SELECT DISTINCT control_id FROM rule_pins)),
hits AS (
  SELECT p.pin, r.control_id AS label, n.rule_no
  FROM (SELECT DISTINCT pin FROM parcel_years) p
  JOIN rule_pins r ON r.pin = p.pin JOIN rules n ON n.control_id = r.control_id)
SELECT pin, arg_min(label, rule_no) AS label, CAST(min(rule_no) AS INTEGER) AS rule_no FROM hits GROUP BY pin
