import math

import numpy as np
from pyspark.sql import functions as F

from levylens.operators import longitudinal as lo
from levylens.operators.common import exact_quantiles, rank_within
from levylens.operators import panel as pa

from .helpers import frame, parcel_row


def test_class_history_overlapping_spells(spark):
    rows = [parcel_row("01000000000001", y, c) for y, c in ((2020, "593"), (2021, "663"), (2022, "593"))]
    got = {r["class"]: r for r in lo.class_history(frame(spark, "parcel_years", rows)).collect()}
    assert (got["593"].years_held, got["593"].first_year, got["593"].last_year, got["593"].slot) == (2, 2020, 2022, 1)
    assert (got["663"].years_held, got["663"].slot) == (1, 2)


def test_presence_follows_from_year_patterns(spark):
    held = {"01000000010001": {2010: "663", 2011: "517"}, "01000000010002": {2011: "700"}, "01000000020000": {2010: None, 2013: "EX"}}
    rows = [parcel_row(p, y, c) for p, own in held.items() for y, c in own.items()]
    masks = lo.presence_masks(frame(spark, "parcel_years", rows + rows[:2]))
    assert sorted(tuple(r) for r in lo.presence_counts(masks).collect()) == [
        (2010, 2, 1, 2, 1, 0), (2011, 2, 1, 1, 1, 0), (2013, 1, 0, 1, 1, 0)]
    spans = {(r.first_year, r.last_year): tuple(r)[2:] for r in lo.panel_span_counts(masks).collect()}
    assert spans[2010, 2011] == (3, 1, 2, 2, 1) and spans[2010, 2013] == (3, 0, 2, 2, 1) and spans[2011, 2013] == (3, 0, 1, 2, 1)
    assert len(spans) == 6 and lo.panel_span_counts(masks.limit(0)).count() == 0


def test_incentive_transitions_gain_then_loss_across_gap(spark):
    rows = [parcel_row("01000000000001", y, c) for y, c in ((2010, "517"), (2011, "663"), (2013, "663"), (2014, "517"))]
    got = {r.year: r for r in lo.incentive_transitions(frame(spark, "parcel_years", rows)).collect()}
    assert got[2011].gains == 1 and got[2014].losses == 1
    assert got[2010].gains == 0 and got[2013].gains == 0 and got[2013].losses == 0


def test_use_order_needs_an_earlier_commercial_year(spark):
    rows = [("a", 2012, "Industrial"), ("b", 2009, "Commercial"), ("b", 2015, None), ("c", 2010, "Commercial"), ("c", 2011, "Commercial"),
            ("d", 2010, "Industrial")]
    panel = spark.createDataFrame(rows, "pin string, year int, land_use string")
    keys = spark.createDataFrame([("a", "K"), ("b", "K"), ("c", "L"), ("d", "L")], "pin string, keypin string")
    got = {tuple(r) for r in lo.project_use_order(panel, keys).collect()}
    assert got == {("K", 2009, 2012, 2015, 1, 1), ("L", 2010, 2010, None, 0, 0)}


def test_event_order_takes_earliest_member_year(spark):
    panel = spark.createDataFrame([
        ("01000000000001", 2020, 1, 1), ("01000000000002", 2015, 1, 0), ("01000000000002", 2016, 0, 1)],
        "pin string, year int, in_tif int, incentive int")
    singles = spark.createDataFrame([("01000000000001", "K"), ("01000000000002", "K")], "pin string, keypin string")
    row = lo.event_order(panel, singles).first()
    assert row.first_tif_year == 2015 and row.first_incentive_year == 2016 and row.order == "TIF first"


def test_project_land_use_needs_more_than_80_percent_land(spark):
    rows = [("0100000000000" + str(i), 2020, "Land", None) for i in range(4)] + [("01000000000009", 2020, "Exempt", None)]
    panel = spark.createDataFrame(rows, "pin string, year int, land_use string, prop_type string").withColumns({
        "fmv": F.lit(1.0), "exe_abate": F.lit(0).cast("long"), "av_mailed": F.lit(1).cast("long"),
        "av_clerk": F.lit(1).cast("long"), "in_tif": F.lit(0), "incentive": F.lit(0)})
    singles = panel.select("pin", F.lit("K").alias("keypin"))
    assert lo.project_year_panel(panel, singles).first().land_use == "Other"


def test_winsorize_example(spark):
    df = spark.createDataFrame([(i, 2020, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])],
                               "keypin int, year int, fmv_index double")
    out = lo.winsorize(df, "fmv_index", ["year"], 0.25, 0.75, "w").orderBy("keypin").collect()
    assert [r.w for r in out] == [1.75, 2.0, 3.0, 4.75, None]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = rng.normal(size=500).round(3)
    groups = rng.integers(0, 4, size=500)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double").repartition(7)
    got = {r.g: r for r in exact_quantiles(df, "v", [0.01, 0.5, 0.995], by=["g"]).collect()}
    for g in range(4):
        expect = np.quantile(vals[groups == g], [0.01, 0.5, 0.995])
        assert np.allclose([got[g].q0, got[g].q1, got[g].q2], expect)


def test_rank_within_matches_window(spark):
    rows = [("a", 3, "k1"), ("a", 3, "k0"), ("a", 5, "k2"), ("b", 1, "k3"), (None, 2, "k4")]
    df = spark.createDataFrame(rows, "place string, n int, keypin string")
    got = {r.keypin: r["rank"] for r in rank_within(df, ["place"], [F.desc("n"), F.asc("keypin")]).collect()}
    assert got == {"k2": 1, "k0": 2, "k1": 3, "k3": 1, "k4": 1}


def test_reassessment_calendar(spark):
    panel = spark.createDataFrame([("p", 2018, "North"), ("p", 2019, "North"), ("p", 2021, "North"),
                                   ("q", 2021, None)], "pin string, year int, township_triad string")
    tax_years = spark.createDataFrame([(2018, 1.0, "City"), (2019, 1.0, "North"), (2020, 1.0, "South"),
                                       (2021, 1.0, "City")], "year int, eq_factor double, reassessed_triad string")
    got = {(r.pin, r.year): r for r in lo.reassessment_calendar(panel, tax_years).collect()}
    assert (got[("p", 2018)].reassessed, got[("p", 2018)].next_reassessment, got[("p", 2018)].reassess_lag) == (0, 2019, None)
    assert (got[("p", 2019)].reassessed, got[("p", 2019)].reassess_lag) == (1, 0)
    assert (got[("p", 2021)].reassess_lag, got[("p", 2021)].next_reassessment) == (2, None)
    assert got[("q", 2021)].reassessed == 0


def test_class_groups_on_panel(spark):
    rows = [parcel_row("01000000000001", 2020, "517"), parcel_row("01000000000001", 2020, "517")]
    out = pa.class_groups(frame(spark, "parcel_years", rows)).collect()
    assert len(out) == 1 and out[0].class_group == "5A" and out[0].prop_type == "Commercial"
    assert math.isclose(out[0].incentive, 0)
