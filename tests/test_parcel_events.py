"""Spells, event study and balanced growth on a few hand-computed parcels."""

import itertools
import random
from collections import defaultdict

import pytest

from levylens.operators import events as ev
from levylens.operators import linking as li
from levylens.operators import longitudinal as lo

from .helpers import frame, parcel_row


def test_spells_return_and_bridge_missing_years(spark):
    history = {"a": [(2018, "593"), (2019, "663"), (2021, "670"), (2022, "517")], "b": [(2010, None), (2012, None), (2013, "EX"), (2014, None)]}
    rows = [parcel_row(p, y, c) for p, own in history.items() for y, c in own]
    got = sorted(tuple(r) for r in lo.class_spells(frame(spark, "parcel_years", rows + rows[:3])).collect())
    assert got == [("a", 1, "5", 2018, 2018, 1, ["593"]), ("a", 2, "6", 2019, 2021, 2, ["663", "670"]), ("a", 3, "5", 2022, 2022, 1, ["517"]),
                   ("b", 1, None, 2010, 2012, 2, []), ("b", 2, "E", 2013, 2013, 1, ["EX"]), ("b", 3, None, 2014, 2014, 1, [])]


def test_event_study_compares_with_controls_of_the_triad(spark):
    def parcel(pin, triad, first, values, incentive_from=None):
        return [(first + i, pin, int(incentive_from is not None and first + i >= incentive_from), float(v), triad) for i, v in enumerate(values)]

    rows = [*parcel("treated", "North", 2010, [100, 110, 121, 242, 0, 50], 2011),  # reassessed in 2013
            *parcel("alone", "South", 2010, [100, 200, 400], 2011),  # no controls in its triad
            *parcel("late", "North", 2013, [100, 100, 100], 2015),  # no reassessment after 2015
            *parcel("always", "North", 2010, [1, 9, 99], 2000),
            *parcel("control 1", "North", 2010, [100, 100, 120, 150]), *parcel("control 2", "North", 2011, [10, 10, 20])]
    panel = spark.createDataFrame(rows, "year int, pin string, incentive int, fmv double, township_triad string")
    years = frame(spark, "tax_years", [{"year": y, "reassessed_triad": t} for y, t in ((2010, "North"), (2012, "South"), (2013, "North"))])
    got = {r.offset: r for r in ev.incentive_event_study(panel, years).collect()}
    assert {k: r.pins for k, r in got.items()} == {-2: 1, -1: 1, 0: 1}
    assert [got[k].treated_growth for k in (-2, -1, 0)] == pytest.approx([0.1, 0.1, 1.0])
    assert [got[k].control_growth for k in (-2, -1, 0)] == pytest.approx([0.0, 0.1, (0.25 + 1.0) / 2])
    assert got[0].effect == pytest.approx(1 - 0.625)


def test_balanced_growth_keeps_complete_histories(spark):
    rows = [("full", 2010, "Commercial", 0, 10.0), ("full", 2011, "Commercial", 1, 30.0), ("full", 2012, "Industrial", 1, 99.0),
            ("other", 2010, None, 0, 0.0), ("other", 2011, None, 0, 5.0), ("gap", 2010, "Commercial", 0, 7.0), ("gap", 2012, "Commercial", 0, 7.0)]
    panel = spark.createDataFrame(rows, "pin string, year int, land_use string, incentive int, fmv double").selectExpr("*", "0 as in_tif")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in lo.balanced_growth_index(panel, 2010, 2011).collect()}
    changes = "Changes Land Use At Some Point"
    assert got["history", "Always Commercial", "Changes", 2011] == (1, 30.0, 1.0, 3.0)
    assert got["history", changes, "Never", 2011] == (1, 5.0, 1.0, None)
    assert got["history", "Always Commercial", "All", 2010] == (1, 10.0, 1.0, 1.0)
    assert got["current", "Commercial", "Non-Incentive", 2010] == (1, 10.0, 1.0, 1.0)
    assert got["current", "Commercial", "Incentive", 2011] == (1, 30.0, 1.0, 1.0) and ("current", "Other", "Non-Incentive", 2011) in got
    assert len(got) == 4 + 2 * 2 + 2 * 2 + 2 * 2


@pytest.mark.parametrize("tile", [3, 1000])
def test_pairs_of_a_large_id_meet_once(spark, tile):
    rng = random.Random(1)
    rows = [(rng.choice(["common", "rare", "x", None]), rng.choice([None, *(f"{i:03d}" for i in range(40))])) for _ in range(300)]
    want, members = [], defaultdict(set)
    for i, p in rows:
        if i and p:
            members[i].add(p)
    for i, own in members.items():
        want += [(a, b, i, len(own)) for a, b in itertools.combinations(sorted(own), 2)]
    got = [tuple(r) for r in li.pairs_by_id(spark.createDataFrame(rows, "id string, pin string"), tile).collect()]
    assert sorted(got) == sorted(want)


def test_linking_scores_count_ids_of_each_kind(spark):
    appeals = frame(spark, "appeal_filings", [{"pin": p, "appeal_id": i, "tax_year": 2020} for i, p in (("1", "a"), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "c"))])
    deeds = frame(spark, "deed_transfers", [{"pin": p, "sale_document_num": "d", "year": 2020} for p in "ab"])
    links = spark.createDataFrame([("a", "b", 1), ("a", "a", 1), ("b", "a", 2), ("b", "b", 2), ("a", "b", 2)], "keypin string, pin string, tax_year int")
    got = {(r.pin_a, r.pin_b): tuple(r)[2:] for r in li.project_linking_scores(appeals, deeds, links).collect()}
    assert got == {("a", "b"): (2, 1, 2, 2, 3), ("a", "c"): (1, 0, 0, 3, 3), ("b", "c"): (1, 0, 0, 3, 3)}
