"""Nearest values, matched controls and parcels close to each other, against plain searches."""

import random
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from levylens.operators import matching as ma
from levylens.operators import proximity as pr

from .helpers import frame


@pytest.mark.parametrize("stretch", [4, 4096])
def test_nearest_values_match_a_full_search(spark, stretch):
    rng = random.Random(3)
    known = [(rng.choice("ab"), rng.choice([0, rng.randint(-60, 60), None])) for _ in range(50)]
    wanted = [(rng.choice("abc"), rng.choice([None, *range(-90, 90)])) for _ in range(150)]
    got = ma.nearest_values(*(spark.createDataFrame(r, "g string, v long") for r in (wanted, known)), ["g"], "v", stretch).collect()
    want = set()
    for g, v in wanted:
        others = {x for h, x in known if h == g and x is not None}
        if v is not None and others:
            want |= {(g, v, x) for x in others if abs(x - v) == min(abs(y - v) for y in others)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_control_is_the_closest_of_the_place(spark):
    def parcel(pin, place, cut, av, values, gain=None):
        return [(pin, 2010 + i, int(gain is not None and 2010 + i >= gain), v, place, "North", av + cut, av) for i, v in enumerate(values)]

    rows = [*parcel("t", "Here", 10, 50, [100.0, 0.0, 300.0], 2011), *parcel("lone", "There", 10, 50, [100.0, 1.0, 50.0], 2011),
            *parcel("a", "Here", 13, 50, [1.0, 1.0, 1.0]), *parcel("b", "Here", 8, 90, [1.0, 1.0, 1.0]),
            *parcel("c", "Here", 12, 40, [10.0, 1.0, 20.0]), *parcel("d", "Here", 12, 60, [1.0, 1.0, 1.0]), *parcel("e", "Else", 10, 50, [1.0, 1.0, 1.0])]
    panel = spark.createDataFrame(rows, "pin string, year int, incentive int, fmv double, clean_name string, township_triad string, av_mailed long, av_clerk long")
    years = frame(spark, "tax_years", [{"year": y, "reassessed_triad": "North"} for y in (2009, 2012, 2015)])
    got = {r.pin: tuple(r)[1:] for r in ma.matched_incentive_controls(panel, years).collect()}
    assert got == {"t": (2011, 2010, "Here", "c", 2, 2012, 2.0, 1.0, 1.0), "lone": (2011, 2010, "There", None, None, 2012, -0.5, None, None)}


def metres(a, b):
    (p, q), (r, s) = ([radians(x) for x in y] for y in (a, b))
    return 2 * 6_371_000 * asin(sqrt(sin((r - p) / 2) ** 2 + cos(p) * cos(r) * sin((s - q) / 2) ** 2))


def test_neighbouring_parcels_of_one_owner_are_chained(spark):
    rng = random.Random(8)
    rows = [(f"{i:03d}", rng.choice(["ACME, L.L.C.", "Acme  LLC", "Other", None, " . "]), 41.5 + rng.random() / 150, -88 + rng.random() / 150) for i in range(260)]
    rows += [("900", "Other", None, -88.0), ("901", "Acme llc", *rows[0][2:]), ("902", "Other", 41.5, None)]
    names = {"ACME, L.L.C.": 1, "Acme  LLC": 1, "Acme llc": 1, "Other": 2}
    group = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and names.get(a[1]) and names.get(a[1]) == names.get(b[1]) and None not in a + b and metres(a[2:], b[2:]) <= 60:
                old, new = sorted((group[a[0]], group[b[0]]), reverse=True)
                group = {p: new if g == old else g for p, g in group.items()}
    universe = spark.createDataFrame(rows, "pin string, mailing_name string, latitude double, longitude double")
    linked = spark.createDataFrame([(r[0], "000") for r in rows[:200]], "pin string, project_pin string")
    got = {r.pin: r for r in pr.proximity_projects(universe, linked, 60).collect()}
    assert {p: r.project_pin for p, r in got.items()} == group and 20 < len(set(group.values())) < 240
    for r in got.values():
        members = [p for p, g in group.items() if g == r.project_pin]
        assert r.project_size == len(members) and r.known_projects == len({"000" if p < "200" else p for p in members})


def test_places_are_copied_to_few_blocks(spark):
    side = 100 / sqrt(3)
    at = spark.range(10_000).select((F.col("id") * 0.7 - 3000).alias("x"))
    copies = at.select("x", pr.touched(F.col("x"), pr.BLOCK * side, 100).alias("i")).groupBy("x").agg(F.collect_list("i").alias("i")).collect()
    assert len(copies) == 10_000 and sum(len(r.i) for r in copies) < 1.5 * len(copies)
    assert all({(r.x - 99.9) // (pr.BLOCK * side), (r.x + 99.9) // (pr.BLOCK * side)} <= set(r.i) for r in copies)
