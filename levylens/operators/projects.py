"""Project resolution: worksheets, crosswalks, appeals, sales, registers and linking.

A project is a group of parcels forming one development. Evidence comes from
the assessor's valuation worksheets (a key parcel and a free-text parcel list),
appeal filings (one appeal id shared by the parcels of a filing), deeds and a
hand-kept incentive register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RULES
from ..functions import (between_range, class_num, concat_na, first_class, is_blank, normalize_pin,
                         sorted_joined, trim_ws)
from .common import latest_by, nulls_first_desc, unpack

# ---------------------------------------------------------------- worksheets

WORKSHEET_VALUE_COLUMNS = ("key_pin", "pin_list", "class_list", "property_use", "market_value")


def _worksheet_drop_reason(df: DataFrame):
    is_summary = F.lower(trim_ws("sheet_name")) == "summary"
    is_total = F.upper(trim_ws("key_pin")) == "TOTAL PINS"
    empty = None
    for c in WORKSHEET_VALUE_COLUMNS:
        cond = is_blank(c)
        empty = cond if empty is None else (empty & cond)
    return (F.when(is_summary, F.lit("summary"))
            .when(F.coalesce(is_total, F.lit(False)), F.lit("total"))
            .when(empty, F.lit("empty")))


def worksheet_rows(valuation_sheets: DataFrame) -> DataFrame:
    """Worksheet rows kept for project evidence, with the parcel list defaulted to the key.

    Exact duplicate rows count once; Summary sheets, TOTAL PINS lines and rows
    with no content are dropped.
    """
    df = valuation_sheets.distinct().withColumn("_drop", _worksheet_drop_reason(valuation_sheets))
    df = df.where(F.col("_drop").isNull()).drop("_drop")
    return df.withColumn("pin_list", F.when(is_blank("pin_list"), F.col("key_pin")).otherwise(F.col("pin_list")))


def worksheet_drop_counts(valuation_sheets: DataFrame) -> DataFrame:
    """Counts of distinct worksheet rows dropped as summary, total or empty."""
    df = valuation_sheets.distinct().withColumn("reason", _worksheet_drop_reason(valuation_sheets))
    return df.where(F.col("reason").isNotNull()).groupBy("reason").count()


def market_value_number(c) -> F.Column:
    cleaned = F.regexp_replace(F.col(c), r"[$,\s]", "")
    return F.when(cleaned.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), cleaned.try_cast("double"))


def worksheet_clean(valuation_sheets: DataFrame) -> DataFrame:
    return worksheet_rows(valuation_sheets).select(
        "file_name", "sheet_name", "row_no", "tax_year", "key_pin", "pin_list", "class_list",
        market_value_number("market_value").alias("market_value_num"))


def valuation_keys(valuation_sheets: DataFrame) -> DataFrame:
    """Distinct (keypin, first_class, tax_year) of worksheet rows."""
    df = worksheet_rows(valuation_sheets).select(
        normalize_pin("key_pin").alias("keypin"), first_class("class_list").alias("first_class"), "tax_year")
    return df.where(F.col("keypin").isNotNull()).distinct()


def pin_list_tokens(valuation_sheets: DataFrame) -> DataFrame:
    """One row per token of each worksheet parcel list, in list order.

    Tokens are split on runs of commas and white space. A token is a valid pin
    when, without dashes, it is exactly 14 digits; anything else (range words,
    shortened end points, lost digits) is flagged for review. Ranges written
    'X THRU 009' are flagged, not expanded: only their end points are listed.
    """
    df = worksheet_rows(valuation_sheets)
    tokens = F.filter(F.split(F.col("pin_list"), r"[,\s]+"), lambda x: x != "")
    df = df.select("file_name", "sheet_name", "row_no", "tax_year",
                   normalize_pin("key_pin").alias("keypin"),
                   F.lower(F.col("pin_list")).contains("thru").cast("int").alias("has_range"),
                   F.posexplode(tokens).alias("_pos", "token"))
    dashless = F.regexp_replace(F.col("token"), "-", "")
    return df.select(
        "file_name", "sheet_name", "row_no", "tax_year", "keypin", "has_range",
        (F.col("_pos") + 1).cast("int").alias("token_no"), "token",
        F.when(dashless.rlike("^[0-9]{14}$"), dashless).alias("pin"),
    ).withColumn("check_me", F.col("pin").isNull().cast("int")).select(
        "file_name", "sheet_name", "row_no", "tax_year", "keypin", "token_no", "token", "pin",
        "check_me", F.coalesce(F.col("has_range"), F.lit(0)).alias("has_range"))


def project_crosswalk(valuation_sheets: DataFrame) -> DataFrame:
    """Distinct (keypin, pin, tax_year) links, each key also its own member."""
    tok = pin_list_tokens(valuation_sheets).where(
        F.col("pin").isNotNull() & F.col("keypin").rlike("^[0-9]{14}$"))
    members = tok.select("keypin", "pin", "tax_year")
    selves = tok.select("keypin", F.col("keypin").alias("pin"), "tax_year")
    return members.unionByName(selves).distinct()


def crosswalk_keys(xwalk: DataFrame) -> DataFrame:
    """Per member pin: the key of its newest crosswalk year, then the lowest key."""
    return xwalk.groupBy("pin").agg(
        F.min_by("keypin", F.struct(-F.col("tax_year"), F.col("keypin"))).alias("keypin"))


def with_keypin(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add each row's project key; parcels without one in ``keys`` are their own project.

    Only the small crosswalk is joined, so the parcel table isn't read again.
    """
    return rows.join(keys.select("pin", "keypin"), "pin", "left").withColumn("keypin", F.coalesce("keypin", "pin"))


def shared_project_ids(appeals: DataFrame, keys: DataFrame) -> DataFrame:
    """``pin`` and ``project_id`` of parcels with an appeal, else with a crosswalk key."""
    return appeals.select("pin", "appeal_id").join(keys.select("pin", "keypin"), "pin", "full").select(
        "pin", F.coalesce("appeal_id", "keypin").alias("project_id"))


def with_project_id(rows: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Add each row's project id; parcels without one in ``project_ids`` are their own project."""
    return rows.join(project_ids.select("pin", "project_id"), "pin", "left").withColumn(
        "project_id", F.coalesce("project_id", "pin"))


def singleton_projects(parcel_years: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Every parcel's project key; parcels outside the crosswalk are their own project."""
    pins = parcel_years.select("pin").distinct()
    best = crosswalk_keys(xwalk)
    df = pins.join(best, "pin", "left").select(
        "pin", F.coalesce("keypin", "pin").alias("keypin"),
        F.col("keypin").isNull().cast("int").alias("needs_keypin"))
    sizes = df.groupBy("keypin").agg(F.count(F.lit(1)).alias("pins_per_keypin"))
    return df.join(sizes, "keypin").select("pin", "keypin", "needs_keypin", "pins_per_keypin")


# ------------------------------------------------------------------ appeals

def latest_appeal(appeal_filings: DataFrame) -> DataFrame:
    """Per pin: newest appeal's appellant, id and class, counts and year/class lists."""
    df = appeal_filings.distinct()
    order = [F.col("tax_year"), F.col("appeal_id"), F.col("class"), nulls_first_desc("appellant")]
    agg = df.groupBy("pin").agg(
        *latest_by(["pin"], order, ["appellant", "appeal_id", "class"]),
        F.count(F.lit(1)).alias("appeal_count"),
        F.array_sort(F.collect_set("tax_year")).alias("_years"),
        F.collect_set("class").alias("_classes"),
    )
    out = unpack(agg)
    return out.select(
        "pin", "appellant", "appeal_id", "class", "appeal_count",
        F.array_join(F.transform("_years", lambda y: y.cast("string")), ", ").alias("years"),
        sorted_joined("_classes").alias("classes"),
        concat_na("appeal_id", "appellant").alias("label"))


def latest_sale(deed_transfers: DataFrame) -> DataFrame:
    """For classes 400-899: newest deed per pin, buyer, sale count and incentive share.

    Newest is the greatest year, then document number; rows of one deed that
    differ only in the buyer's spelling are settled by a null buyer first, then
    the greatest text, so the pick never depends on row order.
    """
    lo, hi = RULES.cohort_range
    ilo, ihi = RULES.incentive_range
    df = deed_transfers.distinct().withColumn("class_num", class_num("class"))
    df = df.where(between_range("class_num", lo, hi))
    agg = df.groupBy("pin").agg(
        *latest_by(["pin"], [F.col("year"), F.col("sale_document_num"), nulls_first_desc("sale_buyer_name")],
                   ["sale_document_num", "sale_buyer_name", "year"]),
        F.count(F.lit(1)).alias("sales"),
        F.avg(between_range("class_num", ilo, ihi).cast("double")).alias("incentive_share"))
    return unpack(agg).select("pin", "year", "sale_document_num", "sale_buyer_name", "sales",
                              "incentive_share")


def proration_groups(parcel_universe: DataFrame) -> DataFrame:
    """Multi-parcel proration groups with size, incentive count and summed proration rate."""
    ilo, ihi = RULES.incentive_range
    df = parcel_universe.where(
        (F.col("class").isNull() | (F.col("class") != "EX")) & F.col("proration_key_pin").isNotNull())
    digits = F.regexp_replace(F.col("proration_key_pin"), "[^0-9]", "")
    key = F.when(F.length(digits) < 14, F.lpad(digits, 14, "0")).otherwise(digits)
    df = df.withColumn("proration_key", key).withColumn("class_num", class_num("class"))
    out = df.groupBy("proration_key").agg(
        F.count_distinct("pin").alias("pins"),
        F.count_distinct(F.when(between_range("class_num", ilo, ihi), F.col("pin"))).alias("incentive_pins"),
        F.sum("proration_rate").alias("rate_total"))
    return out.where(F.col("pins") >= 2)


def project_id_resolution(parcel_years: DataFrame, appeals: DataFrame, keys: DataFrame) -> DataFrame:
    """Project id by precedence: newest appeal id, else crosswalk key, else the pin itself."""
    pins = parcel_years.select("pin").distinct()
    ap = appeals.select("pin", "appeal_id")
    df = pins.join(ap, "pin", "left").join(keys.select("pin", "keypin"), "pin", "left")
    return df.select(
        "pin",
        F.coalesce("appeal_id", "keypin", "pin").alias("project_id"),
        F.when(F.col("appeal_id").isNotNull(), F.lit("appeal"))
         .when(F.col("keypin").isNotNull(), F.lit("keypin"))
         .otherwise(F.lit("pin")).alias("source"))


# ---------------------------------------------------------------- overrides

def override_rules_frame(spark, rules) -> DataFrame:
    """Rules as rows (rule_no, label, lo, hi): a pin list gives one row per pin.

    Each rule is ``(label, [pins])`` or ``(label, (lo, hi))``; ranges given high
    to low are put in order.
    """
    rows = []
    for i, (label, spec) in enumerate(rules, start=1):
        if isinstance(spec, tuple) and len(spec) == 2:
            lo, hi = sorted(spec)
            rows.append((i, label, lo, hi))
        else:
            rows.extend((i, label, p, p) for p in spec)
    return spark.createDataFrame(rows, "rule_no int, label string, lo string, hi string")


def project_overrides(parcel_years: DataFrame, rules: DataFrame) -> DataFrame:
    """Pins matched by a rule, labelled by the earliest matching rule.

    Listed pins join by equality, ranges by ``ranges.first_range_rule``. The
    earliest rule wins through one grouped ``min_by``.
    """
    from .ranges import first_range_rule

    pins = parcel_years.select("pin").distinct()
    hits = pins.join(rules.where("lo = hi").select("rule_no", "label", F.col("lo").alias("pin")), "pin")
    ranges = rules.where("lo != hi")
    if not ranges.isEmpty():
        hits = hits.unionByName(first_range_rule(pins, ranges).select("pin", "rule_no", "label"))
    return hits.groupBy("pin").agg(F.min_by(F.struct("label", "rule_no"), F.col("rule_no")).alias("_r")) \
        .select("pin", "_r.label", "_r.rule_no")


# ----------------------------------------------------------------- register

def register_pins(incentive_register: DataFrame) -> DataFrame:
    """Register rows exploded to one row per normalised pin, with cleaned status."""
    df = incentive_register.distinct()
    tokens = F.explode(F.split(F.col("pin_text"), ","))
    df = df.select("control_id", "class", "status", "start_year", tokens.alias("_tok"))
    df = df.withColumn("pin", normalize_pin("_tok")).where(F.col("pin").isNotNull())
    st = F.lower(trim_ws("status"))
    return df.withColumn("status", F.when(~st.isin("n/a", "na", ""), st)).drop("_tok")


def register_keys(incentive_register: DataFrame) -> DataFrame:
    """Per (control id, status): lowest pin as key, its class, group size and start years."""
    df = register_pins(incentive_register)
    year_ok = trim_ws("start_year").rlike("^[0-9]{4}$")
    agg = df.groupBy("control_id", "status").agg(
        F.min("pin").alias("key_pin"),
        F.min_by("class", F.struct(F.col("pin"), F.col("class").isNull(), F.col("class"))).alias("key_class"),
        F.count_distinct("pin").alias("group_size"),
        F.collect_set(F.when(year_ok, trim_ws("start_year"))).alias("_years"))
    return agg.select("control_id", "status", "key_pin", "key_class", "group_size",
                      sorted_joined("_years").alias("start_years"))


# ------------------------------------------------------------- project views

def year_pins(parcel_years: DataFrame, year: int, min_class: int | None = None) -> DataFrame:
    """Distinct (pin, class) of one year, optionally with class_num above a floor."""
    df = parcel_years.where(F.col("year") == year).select("pin", "class").distinct()
    df = df.withColumn("class_num", class_num("class"))
    if min_class is not None:
        df = df.where(F.col("class_num") > min_class)
    return df


def project_members(parcel_years: DataFrame, year: int, keys: DataFrame, appeals: DataFrame) -> DataFrame:
    """Incentive-class pins of a year grouped by project key and newest appellant."""
    df = year_pins(parcel_years, year, min_class=599)
    df = with_keypin(df, keys).join(appeals.select("pin", "appellant"), "pin", "left")
    return df.groupBy("keypin", "appellant").agg(
        F.count_distinct("pin").alias("pins"),
        F.array_sort(F.collect_set("pin")).alias("pin_set"),
        F.array_sort(F.collect_set("class")).alias("class_set"))


def qualifying_projects(parcel_years: DataFrame, year: int, keys: DataFrame,
                        lo: int = 500, hi: int = 899) -> DataFrame:
    """All (pin, class) rows of projects whose highest class in the year lies in [lo, hi]."""
    df = with_keypin(year_pins(parcel_years, year), keys)
    top = df.groupBy("keypin").agg(F.max("class_num").alias("max_class"))
    out = df.join(top.where(F.col("max_class").between(lo, hi)), "keypin")
    return out.select("pin", "keypin", "class", "max_class")


def appellant_year_matrix(appeal_filings: DataFrame, appeals: DataFrame) -> DataFrame:
    """Appeals per (newest appellant, tax year), without class 200-299, for repeat appellants."""
    lo, hi = RULES.class2_range
    ilo, ihi = RULES.incentive_range
    df = appeal_filings.distinct().withColumn("class_num", class_num("class"))
    df = df.where(~F.coalesce(between_range("class_num", lo, hi), F.lit(False)))
    df = df.drop("appellant").join(appeals.select("pin", "appellant"), "pin", "left")
    out = df.groupBy("appellant", "tax_year").agg(
        F.count(F.lit(1)).alias("appeals"),
        F.count_if(between_range("class_num", ilo, ihi)).alias("incentive_appeals"))
    return out.where(F.col("appeals") > 1)
