"""Row checks on arrival: reasons per row, copies spread over several partitions, and a brute-force count."""

import os
from collections import Counter

import pandas as pd

from levylens.operators.validation import validate_parcel_rows
from levylens.sources.schemas import AV_COLUMNS, EXEMPTION_COLUMNS, SCHEMAS

from .helpers import frame, parcel_row


def _dims(spark):
    classes = frame(spark, "class_levels", [
        {"year": 2023, "class_code": "590", "major_class": "5", "land_use": "Commercial", "incent_prop": "Non-Incentive",
         "loa": 0.25}])
    codes = frame(spark, "tax_code_rates", [
        {"year": 2023, "tax_code_num": "10001", "agency_num": "1", "agency_rate": 1.0, "tax_code_rate": 5.0}])
    return classes, codes


def test_copies_across_partitions_keep_one_first_copy(spark):
    good = parcel_row("01010010010000", 2023, "590", bill=100.0, av=10)
    bad_pin = parcel_row("0101", 2023, "590", bill=100.0, av=10)
    unknown = parcel_row("01010010020000", 2023, "999", bill=100.0, av=10)
    rows = [good] * 10 + [bad_pin] * 3 + [unknown, dict(good, pin="01010010030000")]
    df = frame(spark, "parcel_years", rows).repartition(4)
    classes, codes = _dims(spark)
    got = Counter((r.pin, r.reason) for r in validate_parcel_rows(df, classes, codes).collect())
    assert got == Counter({("01010010010000", None): 1, ("01010010010000", "duplicate"): 9,
                           ("0101", "bad_pin"): 3, ("01010010020000", "unknown_class"): 1,
                           ("01010010030000", None): 1})


def _brute_force(data_dir):
    py = pd.read_parquet(os.path.join(data_dir, "parcel_years.parquet"))
    cl = pd.read_parquet(os.path.join(data_dir, "class_levels.parquet"))
    tc = pd.read_parquet(os.path.join(data_dir, "tax_code_rates.parquet"))
    classes = set(zip(cl["year"], cl["class_code"]))
    codes = set(zip(tc["year"], tc["tax_code_num"]))
    seen, out = set(), Counter()
    names = [f.name for f in SCHEMAS["parcel_years"].fields]
    for r in py[names].to_dict("records"):
        key = tuple(None if pd.isna(r[c]) else r[c] for c in names)
        pin = r["pin"]
        if not (isinstance(pin, str) and len(pin) == 14 and pin.isdigit()):
            reason = "bad_pin"
        elif pd.isna(r["year"]) or not 2006 <= r["year"] <= 2024:
            reason = "bad_year"
        elif (r["year"], r["class"]) not in classes:
            reason = "unknown_class"
        elif r["tax_code_num"] is None or (r["year"], r["tax_code_num"]) not in codes:
            reason = "missing_tax_code"
        elif any(not pd.isna(r[c]) and r[c] < 0 for c in (*AV_COLUMNS, *EXEMPTION_COLUMNS)):
            reason = "negative_value"
        elif pd.isna(r["av_clerk"]) or pd.isna(r["tax_bill_total"]):
            reason = "missing_value"
        elif key in seen:
            reason = "duplicate"
        else:
            reason = None
        seen.add(key)
        out[reason] += 1
    return out


def test_reason_counts_match_brute_force(spark, data_root):
    from levylens.sources.tables import Tables

    data_dir = os.path.join(data_root, "odd")
    t = Tables(spark, data_dir)
    got = Counter(r.reason for r in validate_parcel_rows(t.parcel_years, t.class_levels, t.tax_code_rates).collect())
    assert got == _brute_force(data_dir)
