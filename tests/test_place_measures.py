"""Measures per place and appellant on a few hand-computed rows."""

import pytest

from levylens.operators import coverage as co
from levylens.operators import fiscal as fo

from .helpers import frame


def test_mixed_project_counts_once_in_the_total(spark):
    rows = [("p", "a", 517, "Commercial", 0, 100), ("p", "b", 663, "Industrial", 1, 50), ("p", "c", 663, "Industrial", 1, None),
            ("p", "d", 590, "Commercial", 0, 0), ("p", "e", 500, "Land", 0, 9), ("p", "f", 500, None, 0, 9), ("q", "g", 299, "Commercial", 0, 9)]
    panel = spark.createDataFrame(rows, "place string, pin string, class_num int, land_use string, incentive int, av_clerk long")
    ids = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "Y")], "pin string, project_id string")
    got = {(r.land_use, r.status): (r.pins, r.incentive_pins, r.projects, r.av, r.incentive_av, r.adjusted_av, r.incentive_share)
           for r in co.place_incentive_breakdown(panel, ids).collect()}
    assert got["All", "All"] == (4, 2, 3, 150, 50, 225.0, pytest.approx(125 / 225))
    assert got["All", "Incentive"] == (2, 2, 2, 50, 50, 125.0, 1.0)
    assert got["All", "Non-Incentive"][2] == got["Commercial", "All"][2] == got["Industrial", "All"][2] == 2
    assert got["Commercial", "Non-Incentive"] == (2, 0, 2, 100, 0, 100.0, 0.0) and len(got) == 7


def test_appellants_with_other_spelling_are_one(spark):
    filings = [("  Big \t Firm", "a"), ("big firm", "a"), ("BIG FIRM", "b"), ("big firm", "c"), (None, "a"), (" ", "b"), ("Big-Firm", "a")]
    appeals = frame(spark, "appeal_filings", [{"appellant": n, "pin": p, "tax_year": 2020, "appeal_id": str(i)} for i, (n, p) in enumerate(filings)])
    parcels = spark.createDataFrame([("a", 2020, 100, 80, 3.0, 10.0), ("b", 2020, 100, 110, 3.0, None), ("c", 2020, None, 5, 3.0, 1.0)],
                                    "pin string, tax_year int, av_mailed long, av_clerk long, e double, tax_code_rate double")
    got = {r.appellant: tuple(r)[2:] for r in fo.appeal_outcomes(appeals, parcels).collect()}
    assert got["big firm"] == (3, 2, 1, 200, 10, 0.05, pytest.approx(6.0))
    assert got["unknown"] == (2, 2, 1, 200, 10, 0.05, pytest.approx(6.0)) and got["big-firm"][:3] == (1, 1, 1)


def test_increment_regimes_stay_apart(spark):
    codes = frame(spark, "tif_code_shares", [
        {"year": 2023, "tax_code_num": "1", "tax_code_eav": 150.0, "tax_code_frozen_eav": 100.0, "tax_code_revenue": 7.0},
        {"year": 2023, "tax_code_num": "2", "tax_code_eav": 50.0, "tax_code_frozen_eav": 100.0}]).selectExpr("*", "'p' as place")
    pins = frame(spark, "tif_pin_shares", [
        {"pin": "a", "year": 2024, "tax_code_num": c, "pin_frozen_eav": 10.0, "pin_increment_eav": i} for c, i in (("1", 5.0), ("2", -3.0))]).selectExpr(
        "*", "'p' as place")
    got = sorted(tuple(r) for r in fo.tif_increment_by_place(codes, pins).collect())
    assert got == [(2023, "p", 2, 200.0, 50.0, 7.0, 0, None, None, None), (2024, "p", 0, None, None, None, 1, 20.0, 5.0, 0.0)]


def test_outlines_and_places_meet_on_loose_names(spark):
    breakdown = spark.createDataFrame([("Oak  Hill", "All", "All", 5, 2, 0.5), ("Elm", "All", "All", 1, 0, 0.0), ("Elm", "Land", "All", 1, 0, 0.0),
                                       ("Unincorporated", "All", "All", 9, 0, 0.0)],
                                      "place string, land_use string, status string, pins long, incentive_pins long, incentive_share double")
    outlines = frame(spark, "place_boundaries", [{"boundary_name": " OAK HILL ", "feature_no": i, "shape_wkt": w} for i, w in enumerate("ba")]
                     + [{"boundary_name": "ASH", "feature_no": 1}])
    got = {r.map_name: tuple(r)[1:] for r in co.place_map_metrics(breakdown, outlines).collect()}
    assert got == {"oak hill": ("Oak  Hill", 2, ["a", "b"], 5, 2, 0.5), "elm": ("Elm", 0, [], 1, 0, 0.0), "ash": (None, 1, [], None, None, None)}
