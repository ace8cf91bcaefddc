"""Ranges in worksheets and ordered range rules, by hand and against a plain search."""

import random

from levylens.operators import projects as po
from levylens.operators import ranges as ra

from .helpers import frame


def test_members_of_worksheet_ranges(spark):
    key = "01-02-300-004-0000"
    lists = [f"{key} THRU 006", f"{key},, thru  3", "01-02-300-005-0000 THRU 1234", "THRU 006", "lost THRU 006", f"{key} to 009", None]
    rows = [{"file_name": "f", "sheet_name": "s", "row_no": i, "tax_year": 2021 + i, "key_pin": key, "pin_list": x} for i, x in enumerate(lists)]
    rows.append({**rows[0], "key_pin": "9" * 15})
    units = ["0020000", "0030000", "0031001", "0040000", "0041002", "0050000", "0061009", "0070000"]
    universe = [{"pin": "0102300" + u} for u in units] + [{"pin": "01023010050000"}]
    sheets = frame(spark, "valuation_sheets", rows)
    got = {(r.pin[7:], r.tax_year, r.is_new) for r in ra.worksheet_range_members(
        sheets, frame(spark, "parcel_universe", universe), po.project_crosswalk(sheets)).collect()}
    assert got == {("0040000", 2021, 0), ("0041002", 2021, 1), ("0050000", 2021, 1), ("0061009", 2021, 1),
                   ("0030000", 2022, 1), ("0031001", 2022, 1), ("0040000", 2022, 0)}


def test_first_matching_rule_equals_a_plain_search(spark):
    rng = random.Random(4)
    pins = sorted({f"{rng.randrange(3000):014d}" for _ in range(400)} | {"A-1", "zz", " x"})
    bounds = [*pins, "", "0", "~", *(f"{rng.randrange(3000):014d}" for _ in range(50))]
    rules = [(f"rule {i}", tuple(rng.sample(bounds, 2)) if i % 4 else rng.sample(pins, 3)) for i in range(60)]
    rules.insert(30, ("narrow", (pins[10], pins[11])))
    want = {}
    for no, (label, spec) in enumerate(rules, 1):
        for pin in pins:
            if pin not in want and (min(spec) <= pin <= max(spec) if isinstance(spec, tuple) else pin in spec):
                want[pin] = (label, no)
    parcels = spark.createDataFrame([(p,) for p in pins * 2], "pin string")
    got = po.project_overrides(parcels, po.override_rules_frame(spark, rules)).collect()
    assert {r.pin: (r.label, r.rule_no) for r in got} == want and len(got) == len(want)
