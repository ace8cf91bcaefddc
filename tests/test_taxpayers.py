"""Bill changes, owner savings, shifted tax and sales ratios on a few hand-computed rows."""

import pytest

from levylens.operators import taxpayers as tp

from .helpers import frame


def test_bill_change_is_split_step_by_step(spark):
    rows = [("a", 2020, 100, 2.0, 50.0, 0.1, 15.0), ("a", 2021, 150, 3.0, 100.0, 0.2, 80.0), ("a", 2023, 1, 1.0, 0.0, 1.0, 1.0),
            ("b", 2020, 100, 2.0, None, 0.1, 15.0), ("b", 2021, 100, 2.0, 0.0, 0.1, 15.0)]
    panel = spark.createDataFrame(rows, "pin string, year int, av_clerk long, e double, exe_total_adj double, r double, tax_bill_total double")
    (row,) = tp.bill_change_drivers(panel.selectExpr("*", "'p' as place", "1 as class2")).collect()
    # Modelled bills: 15, 25 (value), 40 (equalizer), 35 (exemptions), 70 (rate); the bill rose by 65.
    assert tuple(row) == (2021, "p", "Home", 1, 65.0, pytest.approx(10.0), pytest.approx(15.0), pytest.approx(-5.0), pytest.approx(35.0),
                          pytest.approx(10.0))


def test_owners_are_ranked_with_cumulative_shares(spark):
    panel = spark.createDataFrame([("a", 1, 10.0, 100.0), ("b", 1, None, 200.0), ("c", 1, 5.0, 100.0), ("d", 1, 5.0, None), ("e", 0, 5.0, 999.0)],
                                  "pin string, incentive int, fmv double, incentive_gap double").selectExpr("*", "10.0D as tax_code_rate")
    universe = frame(spark, "parcel_universe", [{"pin": "a", "mailing_name": "ACME,  L.L.C. "}, {"pin": "b", "mailing_name": "acme llc"},
                                                {"pin": "c", "mailing_name": " . "}])
    got = sorted(tuple(r) for r in tp.owner_incentive_savings(panel, universe).collect())
    assert got == [(1, "acme llc", 2, 10.0, 30.0, 0.75, 0.75), (2, "unknown", 2, 10.0, 10.0, 0.25, 1.0)]


def test_full_assessment_moves_tax_to_incentive_parcels(spark):
    panel = spark.createDataFrame([("1", 1, 0, 100.0, 150.0), ("1", 0, 1, 250.0, 0.0), ("2", 0, 0, 100.0, 0.0), ("2", 0, 0, None, 0.0)],
                                  "tax_code_num string, incentive int, class2 int, taxed_eav double, incentive_gap double").selectExpr(
        "*", "2023 as year", "'p' as place")
    rates = frame(spark, "tax_code_rates", [{"year": 2023, "tax_code_num": c, "agency_num": a, "agency_rate": r}
                                            for c, a, r in (("1", "x", 10.0), ("2", "x", 10.0), ("1", "y", 5.0), ("2", "z", None))])
    got = {r.payer: r for r in tp.incentive_tax_shift(panel, rates).collect()}
    x, y = 45.0 / 600, 17.5 / 500
    assert got["Incentive"].tax_now == pytest.approx(15.0) and got["Incentive"].tax_new == pytest.approx(250 * (x + y))
    assert got["Other"].pins == 1 and got["Other"].tax_new == pytest.approx(100 * x)
    assert sum(r["shift"] for r in got.values()) == pytest.approx(0.0, abs=1e-9)


def test_only_deeds_of_one_parcel_give_ratios(spark):
    deeds = [("1", "a", 1, 100.0), ("1", "a", 1, None), ("2", "b", 1, 200.0), ("3", "a", 2, 1.0), ("4", "a", 1, 9.0), ("4", "b", 1, 9.0), ("5", "c", 1, 0.0)]
    panel = spark.createDataFrame([("a", 2020, 80.0, None), ("b", 2020, 240.0, None), ("c", 2020, 5.0, "Land")],
                                  "pin string, year int, fmv double, land_use string")
    (row,) = tp.sales_ratio_study(panel, frame(spark, "deed_transfers", [
        {"sale_document_num": d, "pin": p, "year": 2020, "num_parcels_sale": n, "sale_price": price} for d, p, n, price in deeds])).collect()
    assert tuple(row) == (2020, "Other", 2, pytest.approx(1.0), pytest.approx(20.0), pytest.approx(1.0 / (320 / 300)))
