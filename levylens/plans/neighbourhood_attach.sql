SELECT pin, nbhd_code, latitude, longitude FROM parcel_universe WHERE pin IN (SELECT pin FROM parcel_years)
