-- Directory entries containing 'law' in any searchable column (case ignored), first page of 25.
WITH {panel}, {project_ids}, {pin_directory},
hits AS (
  SELECT DISTINCT pin, keypin, municipality, township, appellant FROM pin_dir
  WHERE coalesce(contains(lower(pin), 'law'), false) OR coalesce(contains(lower(keypin), 'law'), false)
     OR coalesce(contains(lower(municipality), 'law'), false) OR coalesce(contains(lower(township), 'law'), false)
     OR coalesce(contains(lower(appellant), 'law'), false))
SELECT * FROM hits
ORDER BY pin NULLS LAST, keypin NULLS LAST, municipality NULLS LAST, township NULLS LAST, appellant NULLS LAST
LIMIT 25
