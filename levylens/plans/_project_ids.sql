-- Per distinct pin of parcel_years: its newest appeal (ap_latest), its crosswalk key or itself (singles),
-- and its project id: the newest appeal's id, else its crosswalk key, else the pin (pids).
{worksheets},
ap_ranked AS (
  SELECT pin, appeal_id, appellant,
         row_number() OVER (PARTITION BY pin ORDER BY tax_year DESC, appeal_id DESC, class DESC NULLS LAST,
                                                     appellant DESC NULLS FIRST) AS ap_rn
  FROM (SELECT DISTINCT * FROM appeal_filings)),
ap_latest AS (SELECT pin, appeal_id, appellant FROM ap_ranked WHERE ap_rn = 1),
xw_best AS (SELECT pin, arg_min(keypin, (-tax_year, keypin)) AS keypin FROM xw GROUP BY pin),
singles AS (
  SELECT p.pin, coalesce(b.keypin, p.pin) AS keypin
  FROM (SELECT DISTINCT pin FROM parcel_years) p LEFT JOIN xw_best b ON b.pin = p.pin),
pids AS (
  SELECT p.pin, coalesce(a.appeal_id, b.keypin, p.pin) AS project_id,
         CASE WHEN a.appeal_id IS NOT NULL THEN 'appeal' WHEN b.keypin IS NOT NULL THEN 'keypin' ELSE 'pin' END
           AS source
  FROM (SELECT DISTINCT pin FROM parcel_years) p
  LEFT JOIN ap_latest a ON a.pin = p.pin
  LEFT JOIN xw_best b ON b.pin = p.pin)
