"""Project resolution cases with small made-up rows, including odd ones."""

from pyspark.sql import functions as F

from levylens.operators import projects as po

from .helpers import frame, parcel_row


def _sheet(spark, rows):
    base = {"file_name": "f.xlsx", "sheet_name": "Office", "tax_year": 2022, "class_list": "5-17",
            "property_use": "Office", "market_value": "$1,000"}
    return frame(spark, "valuation_sheets", [{**base, "row_no": i, **r} for i, r in enumerate(rows, 1)])


def test_pin_list_tokens_and_crosswalk(spark):
    sheets = _sheet(spark, [
        {"key_pin": "01-02-300-004-0000", "pin_list": "01-02-300-004-0000,, 01-02-300-005-0000"},
        {"key_pin": "01-02-300-006-0000", "pin_list": "01-02-300-006-0000 THRU 009"},
        {"key_pin": "01-02-300-007-0000", "pin_list": None},
        {"key_pin": " total pins ", "pin_list": "x"},
        {"key_pin": None, "pin_list": " ", "class_list": None, "property_use": "", "market_value": None},
        {"key_pin": "01-02-300-004-0000", "pin_list": "01-02-300-004-0000,, 01-02-300-005-0000"},
        {"key_pin": "01-02-300-008-0000", "pin_list": "x", "sheet_name": " SUMMARY "},
    ])
    tok = po.pin_list_tokens(sheets).orderBy("row_no", "token_no").collect()
    first = [t for t in tok if t.row_no == 1]
    assert [t.pin for t in first] == ["01023000040000", "01023000050000"]
    thru = [t for t in tok if t.row_no == 2]
    assert [t.check_me for t in thru] == [0, 1, 1] and all(t.has_range == 1 for t in thru)
    assert [t.pin for t in tok if t.row_no == 3] == ["01023000070000"]
    assert {t.row_no for t in tok} == {1, 2, 3, 6}
    xw = {(r.keypin, r.pin) for r in po.project_crosswalk(sheets).collect()}
    assert ("01023000040000", "01023000050000") in xw and ("01023000040000", "01023000040000") in xw
    assert ("01023000060000", "01023000060000") in xw
    counts = {r.reason: r["count"] for r in po.worksheet_drop_counts(sheets).collect()}
    assert counts == {"total": 1, "empty": 1, "summary": 1}
    clean = po.worksheet_clean(sheets).where(F.col("row_no") == 1).first()
    assert clean.market_value_num == 1000.0


def test_latest_appeal_keeps_newest_row_even_with_null_appellant(spark):
    rows = [
        {"pin": "01000000000001", "tax_year": 2020, "class": "517", "appeal_id": "A1", "appellant": "Firm A"},
        {"pin": "01000000000001", "tax_year": 2022, "class": "517", "appeal_id": "A2", "appellant": None},
        {"pin": "01000000000001", "tax_year": 2022, "class": "517", "appeal_id": "A2", "appellant": None},
    ]
    got = po.latest_appeal(frame(spark, "appeal_filings", rows)).first()
    assert got.appellant is None and got.appeal_id == "A2" and got.appeal_count == 2
    assert got.years == "2020, 2022" and got.label == "A2 - NA"


def test_project_id_precedence(spark):
    parcels = frame(spark, "parcel_years", [parcel_row(p, 2023, "517") for p in
                                            ("01000000000001", "01000000000002", "01000000000003")])
    appeals = spark.createDataFrame([("01000000000001", "AP1")], "pin string, appeal_id string")
    xwalk = spark.createDataFrame([("01000000000009", "01000000000001", 2022),
                                   ("01000000000009", "01000000000002", 2022)],
                                  "keypin string, pin string, tax_year int")
    singles = po.singleton_projects(parcels, xwalk)
    got = {r.pin: (r.project_id, r.source) for r in po.project_id_resolution(parcels, appeals, po.crosswalk_keys(xwalk)).collect()}
    assert got == {"01000000000001": ("AP1", "appeal"), "01000000000002": ("01000000000009", "keypin"),
                   "01000000000003": ("01000000000003", "pin")}
    sizes = {r.pin: r.pins_per_keypin for r in singles.collect()}
    assert sizes["01000000000001"] == 2 and sizes["01000000000003"] == 1


def test_overrides_first_rule_wins_and_ranges_ordered(spark):
    pins = ["01000000000001", "01000000000005", "01000000000009", "02000000000000"]
    parcels = frame(spark, "parcel_years", [parcel_row(p, 2023, "517") for p in pins])
    rules = po.override_rules_frame(spark, [
        ("A", ["01000000000005"]),
        ("B", ("01000000000009", "01000000000001")),
    ])
    got = {r.pin: (r.label, r.rule_no) for r in po.project_overrides(parcels, rules).collect()}
    assert got == {"01000000000001": ("B", 2), "01000000000005": ("A", 1), "01000000000009": ("B", 2)}


def test_register_keys(spark):
    rows = [
        {"control_id": "C1", "pin_text": "01-00-000-000-0002, 01-00-000-000-0001", "class": "7A",
         "status": " Active ", "start_year": "2015"},
        {"control_id": "C1", "pin_text": "01-00-000-000-0003", "class": "8", "status": "active", "start_year": "n/a"},
        {"control_id": "C1", "pin_text": "01-00-000-000-0004", "class": "6B", "status": "N/A", "start_year": "NA"},
    ]
    got = {r.status: r for r in po.register_keys(frame(spark, "incentive_register", rows)).collect()}
    assert got["active"].key_pin == "01000000000001" and got["active"].group_size == 3
    assert got["active"].key_class == "7A" and got["active"].start_years == "2015"
    assert got[None].key_pin == "01000000000004" and got[None].start_years is None


def test_overlapping_range_rules_across_areas(spark):
    pins = ["01000000000001", "01999999999999", "02000000000005", "03000000000000", "04000000000000"]
    parcels = frame(spark, "parcel_years", [parcel_row(p, 2023, "517") for p in pins])
    rules = po.override_rules_frame(spark, [("A", ("01000000000001", "02000000000009")),
                                            ("B", ("02000000000000", "03500000000000"))])
    got = {r.pin: (r.label, r.rule_no) for r in po.project_overrides(parcels, rules).collect()}
    assert got == {"01000000000001": ("A", 1), "01999999999999": ("A", 1),
                   "02000000000005": ("A", 1), "03000000000000": ("B", 2)}
