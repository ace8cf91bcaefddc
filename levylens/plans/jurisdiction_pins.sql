WITH ag AS (SELECT agency_num FROM agencies
            WHERE minor_type IN ('MUNI', 'TOWNSHIP') AND contains(lower(agency_name), lower('TOWN OF'))),
codes AS (SELECT DISTINCT tax_code_num FROM tax_code_rates WHERE agency_num IN (SELECT agency_num FROM ag))
SELECT DISTINCT pin FROM parcel_years WHERE tax_code_num IN (SELECT tax_code_num FROM codes)
