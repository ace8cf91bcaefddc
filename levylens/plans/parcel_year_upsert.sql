-- After every batch is merged on (pin, year), and any batch replayed, the stored table is the distinct rows.
SELECT DISTINCT * FROM parcel_years
