-- Every stored row, in all years, of the parcels named in the incentive register.
WITH {register_pins}
SELECT DISTINCT * FROM parcel_years WHERE pin IN (SELECT pin FROM reg_pins)
