-- Levy, current base and the parts added by each relief removal, per group.
sums AS (
  SELECT {group_cols}
    coalesce(sum(final_tax_to_dist), 0) AS L,
    coalesce(sum(taxed_eav), 0) AS B,
    coalesce(sum(CASE WHEN incentive = 1 THEN taxed_eav / loa * 0.25 ELSE taxed_eav END), 0) AS noinc,
    coalesce(sum(exe_total_adj - exe_abate), 0) AS ex,
    coalesce(sum(exe_abate), 0) AS ab,
    coalesce(sum(increment_eav), 0) AS inc,
    coalesce(sum(CASE WHEN incentive = 1 THEN taxed_eav END), 0) AS inc_taxed,
    coalesce(sum(CASE WHEN incentive = 1 AND prop_type = 'Commercial' THEN taxed_eav / loa * 0.25 - taxed_eav END), 0) AS com_added,
    coalesce(sum(CASE WHEN incentive = 1 AND prop_type = 'Industrial' THEN taxed_eav / loa * 0.25 - taxed_eav END), 0) AS ind_added,
    coalesce(sum(CASE WHEN incentive = 1 AND prop_type = 'Commercial' THEN taxed_eav / loa * 0.25 ELSE taxed_eav END), 0) AS nocom,
    coalesce(sum(CASE WHEN incentive = 1 AND prop_type = 'Industrial' THEN taxed_eav / loa * 0.25 ELSE taxed_eav END), 0) AS noind,
    coalesce(sum(CASE WHEN incentive = 1 AND substr(class, 1, 1) = '6' THEN taxed_eav / loa * 0.25 ELSE taxed_eav END), 0) AS noc6,
    coalesce(sum(CASE WHEN incentive = 1 AND substr(class, 1, 1) = '7' THEN taxed_eav / loa * 0.25 ELSE taxed_eav END), 0) AS noc7,
    coalesce(sum(CASE WHEN incentive = 1 AND substr(class, 1, 1) = '8' THEN taxed_eav / loa * 0.25 ELSE taxed_eav END), 0) AS noc8
  FROM typed WHERE {where}
  {group_by}),
bases AS (
  SELECT {group_cols} L, B, s.scenario, s.base, noinc, com_added, ind_added FROM sums,
  LATERAL (VALUES ('current', B), ('noInc', noinc), ('noExe', B + ex), ('noAbate', B + ab), ('noTIFs', B + inc),
                  ('neither', noinc + ex), ('vacant', B - inc_taxed), ('lowest', noinc + ex + ab + inc)
                  {county_rows}) s(scenario, base))
