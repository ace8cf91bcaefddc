WITH {panel}
SELECT pin,
  CASE WHEN bool_and(incentive = 1) THEN 'Always' WHEN bool_or(incentive = 1) THEN 'Changes' ELSE 'Never' END
    AS incent_change,
  CASE WHEN bool_and(in_tif = 1) THEN 'Always' WHEN bool_or(in_tif = 1) THEN 'Changes' ELSE 'Never' END AS tif_change,
  CASE WHEN bool_and(coalesce(land_use = 'Commercial', false)) THEN 'Always Commercial'
       WHEN bool_and(coalesce(land_use = 'Industrial', false)) THEN 'Always Industrial'
       ELSE 'Changes Land Use At Some Point' END AS landuse_change
FROM panel GROUP BY pin
