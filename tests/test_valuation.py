"""Hand-computed decomposition and scenario cases: equalizer 3, rate 10%, LoA 0.10."""

import math

from pyspark.sql import functions as F

from levylens.operators import fiscal as fo
from levylens.operators import panel as pa

from .helpers import bundle, parcel_row


def _tables(spark, parcels, tif_pct=40.0, year=2023):
    return bundle(
        spark,
        parcel_years=parcels,
        tax_code_rates=[{"year": year, "tax_code_num": "10001", "agency_num": "030000000", "agency_rate": 10.0,
                         "tax_code_rate": 10.0}],
        agencies=[{"agency_num": "030000000", "agency_name": "VILLAGE OF TESTVILLE", "minor_type": "MUNI",
                   "clean_name": "Testville", "triad": "North", "township_name": "Town"}],
        class_levels=[{"year": year, "class_code": c, "major_class": c[0], "land_use": "Commercial",
                       "incent_prop": "x", "loa": 0.10} for c in ("663", "203", "239")],
        tax_years=[{"year": year, "eq_factor": 3.0, "reassessed_triad": "North"}],
        tif_code_shares=[{"year": year, "tax_code_num": "10001", "tax_code_eav": 1.0, "tax_code_frozen_eav": 0.5,
                          "tax_code_distribution_pct": tif_pct}] if tif_pct is not None else [],
    )


def test_value_decomposition_cases(spark):
    incentive = parcel_row("01000000000001", 2023, "663", bill=27000.0, av=100000, exe=30000)
    t = _tables(spark, [incentive])
    row = pa.measured_panel(t, year=2023).first()
    assert math.isclose(row.exe_total_adj, 30000)
    assert math.isclose(row.tax_amt_post_exe, 27000)
    assert math.isclose(row.final_tax_to_tif, 10800)
    assert math.isclose(row.final_tax_to_dist, 16200)
    assert math.isclose(row.taxed_eav, 162000)
    assert math.isclose(row.fmv, 1000000)
    assert math.isclose(row.untaxable_value_eav, 381000)
    assert math.isclose(row.untaxable_value_fmv, 1270000)

    others = [
        parcel_row("01000000000002", 2023, "203", bill=0.0, av=10000, exe=10000),
        parcel_row("01000000000003", 2023, "203", bill=0.0, av=1000, exe=10000),
        parcel_row("01000000000004", 2023, "239", bill=1000.0, av=10000),
    ]
    got = {r.pin: r for r in pa.measured_panel(_tables(spark, others, tif_pct=None), year=2023).collect()}
    home = got["01000000000002"]
    assert (home.exe_total_adj, home.tax_amt_post_exe, home.taxed_eav, home.untaxable_value_eav) == (30000, 0, 0, 30000)
    capped = got["01000000000003"]
    assert (capped.exe_total_adj, capped.untaxable_value_eav, capped.fmv) == (10000, 10000, 10000)
    c239 = got["01000000000004"]
    assert math.isclose(c239.tax_amt_post_exe, 3000) and math.isclose(c239.taxed_eav, 10000)
    assert math.isclose(c239.untaxable_value_eav, 20000) and math.isclose(c239.final_tax_to_dist, 1000)


def test_scenario_rates_single_parcel(spark):
    parcel = parcel_row("01000000000001", 2023, "663", bill=27000.0, av=100000, abate=30000)
    panel = pa.measured_panel(_tables(spark, [parcel]), year=2023)
    rates = {r.scenario: r for r in fo.municipal_scenario_rates(panel).collect()}
    assert rates["current"].rate == 10 and rates["noExe"].rate == 10
    assert rates["noInc"].rate == 4 and rates["neither"].rate == 4
    assert rates["noAbate"].rate == 8.44  # 8.4375 rounded half-even
    assert rates["noTIFs"].rate == 6
    assert rates["lowest"].rate == 2.98
    assert rates["vacant"].rate is None
    forgone = fo.forgone_revenue(panel).first()
    assert math.isclose(forgone.forgone_inc, 9720)
    county = {r.scenario: r for r in fo.county_scenario_rates(panel).collect()}
    assert math.isclose(county["noAbate"].rate, 8.4375)
    assert math.isclose(county["lowest"].rate, 16200 * 100 / 543000)


def test_levy_conservation(spark):
    parcel = parcel_row("01000000000001", 2023, "663", bill=27000.0, av=100000, exe=30000)
    panel = pa.measured_panel(_tables(spark, [parcel]), year=2023)
    row = panel.select((F.col("final_tax_to_tif") + F.col("final_tax_to_dist")).alias("s"), "tax_bill_total").first()
    assert math.isclose(row.s, row.tax_bill_total)
    lines = fo.agency_allocation(panel, _tables(spark, [parcel]).tax_code_rates)
    assert math.isclose(lines.agg(F.sum("amount")).first()[0], 27000)


def test_tif_share_regimes(spark):
    t = bundle(
        spark,
        parcel_years=[parcel_row("01000000000001", 2023, "517", code="10001"),
                      parcel_row("01000000000001", 2024, "517", code="10001"),
                      parcel_row("01000000000002", 2024, "517", code="10002"),
                      parcel_row("01000000000003", 2024, "517", code=None)],
        tif_code_shares=[{"year": 2023, "tax_code_num": "10001", "tax_code_eav": 1.0, "tax_code_frozen_eav": 1.0,
                          "tax_code_distribution_pct": 40.0},
                         {"year": 2024, "tax_code_num": "10001", "tax_code_eav": 1.0, "tax_code_frozen_eav": 1.0,
                          "tax_code_distribution_pct": 40.0}],
        tif_pin_shares=[{"pin": "01000000000001", "year": 2024, "tax_code_num": "10001", "is_transit_tif": 1,
                         "pin_eav": 1.0, "pin_frozen_eav": 1.0, "pin_increment_eav": 0.0,
                         "pin_distribution_pct": 25.0}],
    )
    got = {(r.pin, r.year): r for r in pa.tif_shares(t.parcel_years, t.tif_code_shares, t.tif_pin_shares).collect()}
    assert got[("01000000000001", 2023)].tif_share == 0.40
    assert got[("01000000000001", 2024)].tif_share == 0.25 and got[("01000000000001", 2024)].is_transit_tif == 1
    assert got[("01000000000002", 2024)].tif_share == 0.0 and got[("01000000000002", 2024)].in_tif == 0
    assert got[("01000000000003", 2024)].in_tif == 0


def test_duplicate_parcel_rows_count_once(spark):
    row = parcel_row("01000000000001", 2023, "663", bill=27000.0, av=100000, exe=30000)
    panel = pa.measured_panel(_tables(spark, [row, dict(row), dict(row)]), year=2023)
    assert panel.count() == 1
