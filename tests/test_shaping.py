"""Table-shaping helpers checked on small hand-made frames, including NULL keys and repeats."""

import math

from pyspark.sql import functions as F

from levylens.functions import format_measure, recode
from levylens.operators import coverage as co
from levylens.operators import reports as ro
from levylens.operators import shaping as sh


def test_exclude_places_keeps_null_keys(spark):
    df = spark.createDataFrame(
        [("Hinsdale", "010"), ("Chicago", "030440000"), ("Chicago", "020"), (None, "020"), ("Evanston", None)],
        "place string, agency string")
    out = sh.exclude_places(df, "place", "agency").collect()
    assert sorted((r.place or "", r.agency or "") for r in out) == [("", "020"), ("Chicago", "020"), ("Evanston", "")]


def test_sentinel_to_null(spark):
    df = spark.createDataFrame([(" NA", 0.1), ("n/a", 0.0), ("x", None), ("N/A ", 0.25)], "label string, loa double")
    out = sh.sentinel_to_null(df, ["label"], zero_as_null=["loa"]).collect()
    assert [r.label for r in out] == [None, None, "x", None]
    assert [r.loa for r in out] == [0.1, None, None, 0.25]


def test_clean_names_unique_and_junk_dropped(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5, 6, 7)], ["Key PIN", "key-pin", "", "...4", "Class (2023)", "2023", "_c7"])
    assert sh.clean_names(df).columns == ["key_pin", "key_pin_2", "class_2023", "2023"]


def test_frequency_omits_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1), ("b", None)], "x string, y int")
    one = {r.x: r.n for r in sh.frequency(df, "x").collect()}
    assert one == {"a": 3, "b": 1}
    two = {(r.x, r.y): r.n for r in sh.frequency(df, "x", "y").collect()}
    assert two == {("a", 1): 2, ("a", 2): 1}
    wide = {r.x: (r["1"], r["2"]) for r in sh.frequency(df, "x", "y", wide=True, b_values=[1, 2]).collect()}
    assert wide == {"a": (2, 1)}


def test_multi_grain_matches_separate_groupings(spark):
    rows = [("C", "Inc", 10.0), ("C", "Non", 5.0), ("I", "Inc", 2.0), ("I", "Inc", 3.0), (None, "Non", 1.0)]
    df = spark.createDataFrame(rows, "use string, status string, fmv double")
    out = sh.multi_grain(df, [["use"], ["status"], []], [F.sum("fmv").alias("fmv")]).collect()
    got = {(r.grain, r.use, r.status): r.fmv for r in out}
    assert got[("all", None, None)] == 21.0
    assert got[("use", "C", None)] == 15.0
    assert got[("use", "I", None)] == 5.0
    # A NULL value of a grain column is its own group, told apart by the grain label.
    assert got[("use", None, None)] == 1.0
    assert got[("status", None, "Inc")] == 15.0
    assert got[("status", None, "Non")] == 6.0
    assert len(got) == 6


def test_share_of_group_and_null_key(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 2.0), (None, 2.0), ("z", 0.0)], "g string, v double")
    out = sorted(((r.g or ""), r.v, r.share) for r in sh.share_of_group(df, "v", ["g"]).collect())
    assert out == [("", 2.0, 0.5), ("", 2.0, 0.5), ("a", 1.0, 0.25), ("a", 3.0, 0.75), ("z", 0.0, None)]


def test_previous_observed_and_change_index(spark):
    rows = [("p", 2006, "A"), ("p", 2008, "A"), ("p", 2009, "B"), ("p", 2010, None), ("p", 2011, None),
            ("p", 2012, "A"), ("q", 2010, "B")]
    df = spark.createDataFrame(rows, "pin string, year int, cls string")
    out = sh.change_index(sh.previous_observed(df, "cls", ["pin"], "year"), "cls", ["pin"], "year")
    got = {(r.pin, r.year): (r.prev_cls, r.change_no) for r in out.collect()}
    assert got[("p", 2006)] == (None, 1)
    assert got[("p", 2008)] == ("A", 1)
    assert got[("p", 2009)] == ("A", 2)
    assert got[("p", 2010)] == ("B", 3)
    assert got[("p", 2011)] == (None, 3)
    assert got[("p", 2012)] == (None, 4)
    assert got[("q", 2010)] == (None, 1)


def test_profile_levels_counts_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "x string")
    got = {(r.column, r.level): r.n for r in sh.profile_levels(df, ["x"]).collect()}
    assert got == {("x", "a"): 2, ("x", None): 1}


def test_recode_and_levels(spark):
    df = spark.createDataFrame([("PARK",), ("WATER",), ("COOK",), ("OTHER",), (None,)], "t string")
    out = df.select(recode("t", {"PARK": "MUNI", "WATER": "MISC"}, ["MUNI", "MISC", "COOK"]).alias("r"))
    assert [r.r for r in out.collect()] == ["MUNI", "MISC", "COOK", None, None]


def test_format_measure(spark):
    df = spark.createDataFrame([(1.234e9, 1234.4, 0.12345), (-2.5e8, 0.0, 1.0), (None, None, None)],
                               "m double, c double, p double")
    out = df.select(format_measure("m", "dollars_b").alias("m"), format_measure("c", "count").alias("c"),
                    format_measure("p", "percent").alias("p")).collect()
    assert (out[0].m, out[0].c, out[0].p) == ("$1.2B", "1,234", "12.35%")
    # Halves round to even, as in R: -0.25 billion reads -$0.2B.
    assert (out[1].m, out[1].c, out[1].p) == ("-$0.2B", "0", "100.00%")
    assert (out[2].m, out[2].c, out[2].p) == (None, None, None)


def test_choropleth_table_full_join(spark):
    metric = spark.createDataFrame([("Chicago", 0.1), ("Mount Prospect", 0.2), ("Nowhere", 0.3)],
                                   "place string, pct double")
    shapes = spark.createDataFrame([("Chicago", "{}"), ("Mt. Prospect", "{}"), ("Lonely", "{}")],
                                   "name string, geometry string")
    nick = spark.createDataFrame([("Mount Prospect", "Mt. Prospect")], "place string, shape_name string")
    got = {(r.place, r.shape_name): r.pct for r in ro.choropleth_table(metric, shapes, nicknames=nick).collect()}
    assert got == {("Chicago", "Chicago"): 0.1, ("Mount Prospect", "Mt. Prospect"): 0.2,
                   ("Nowhere", "Nowhere"): 0.3, (None, "Lonely"): None}


def test_incentive_share_is_zero_without_incentive_parcels(spark):
    rows = [(2023, "Industrial", 1, 100.0), (2023, "Industrial", 0, 300.0), (2023, "Commercial", 0, 50.0), (2023, "Land", 0, 0.0),
            (2023, "Exempt", 1, 9.0), (2023, None, 1, 9.0)]
    panel = spark.createDataFrame(rows, "year int, land_use string, incentive int, fmv double")
    got = {r.land_use: (r.incentive_fmv, r.pin_share, r.fmv_share) for r in co.incentive_share_trend(panel).collect()}
    assert got == {"Industrial": (100.0, 0.5, 0.25), "Commercial": (0.0, 0.0, 0.0), "Land": (0.0, 0.0, None)}
