"""Jobs resolving parcels into projects from worksheets, appeals, deeds and registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RULES
from ..operators import coverage as co
from ..operators import linking as li
from ..operators import projects as po
from ..operators import proximity as pr
from ..operators import ranges as ra
from .shared import appeals, crosswalk, keys, project_ids, singles, tables

Y = RULES.default_year


def worksheet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.worksheet_clean(tables(spark, data_dir).valuation_sheets)


def worksheet_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of worksheet rows dropped as summary, total or empty lines."""
    return po.worksheet_drop_counts(tables(spark, data_dir).valuation_sheets)


def valuation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.valuation_keys(tables(spark, data_dir).valuation_sheets)


def pin_list_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.pin_list_tokens(tables(spark, data_dir).valuation_sheets)


def write_token_review(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write tokens flagged for review (malformed pins, range words) to a review table."""
    flagged = po.pin_list_tokens(tables(spark, data_dir).valuation_sheets).where(F.col("check_me") == 1)
    flagged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def project_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosswalk(tables(spark, data_dir))


def worksheet_range_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels that worksheets name only as part of a range."""
    t = tables(spark, data_dir)
    return ra.worksheet_range_members(t.valuation_sheets, t.parcel_universe, crosswalk(t))


def project_linking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return li.project_linking_scores(t.appeal_filings, t.deed_transfers, crosswalk(t))


def singleton_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return singles(tables(spark, data_dir))


def latest_appeal(spark: SparkSession, data_dir: str) -> DataFrame:
    return appeals(tables(spark, data_dir))


def latest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.latest_sale(tables(spark, data_dir).deed_transfers)


def proration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.proration_groups(tables(spark, data_dir).parcel_universe)


def project_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return po.project_id_resolution(t.parcel_years, appeals(t), keys(t))


def register_override_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override rules from the incentive register: each grant's parcels labelled by its control id.

    Rules are ordered by control id, so a parcel named by several grants takes
    the earliest one.
    """
    pins = po.register_pins(tables(spark, data_dir).incentive_register).select("control_id", "pin").distinct()
    ids = pins.select("control_id").distinct()
    from ..operators.common import rank_within
    numbered = rank_within(ids, [], [F.col("control_id")], "rule_no")
    return pins.join(numbered, "control_id").select(
        "rule_no", F.col("control_id").alias("label"), F.col("pin").alias("lo"), F.col("pin").alias("hi"))


def project_overrides(spark: SparkSession, data_dir: str, rules=None) -> DataFrame:
    """Force project labels by ordered rules; ``rules`` is a list of (label, pins or (lo, hi)) or a frame.

    Without rules, the incentive register's grants are used.
    """
    t = tables(spark, data_dir)
    if rules is None:
        frame = register_override_rules(spark, data_dir)
    elif isinstance(rules, DataFrame):
        frame = rules
    else:
        frame = po.override_rules_frame(spark, rules)
    return po.project_overrides(t.parcel_years, frame)


def register_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.register_keys(tables(spark, data_dir).incentive_register)


def project_members(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    return po.project_members(t.parcel_years, year, keys(t), appeals(t))


def qualifying_projects(spark: SparkSession, data_dir: str, year: int = Y, lo: int = 500, hi: int = 899) -> DataFrame:
    t = tables(spark, data_dir)
    return po.qualifying_projects(t.parcel_years, year, keys(t), lo, hi)


def appellant_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return po.appellant_year_matrix(t.appeal_filings, appeals(t))


def linked_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of shared appeals, deeds and worksheet keys."""
    t = tables(spark, data_dir)
    return li.linked_projects(t.parcel_years, t.appeal_filings, t.deed_transfers, crosswalk(t))


def proximity_projects(spark: SparkSession, data_dir: str, distance: float = 100.0) -> DataFrame:
    """Neighbouring parcels of one owner as projects."""
    return pr.proximity_projects(tables(spark, data_dir).parcel_universe, linked_projects(spark, data_dir), distance)


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return co.register_reconciliation(po.register_pins(t.incentive_register), po.register_keys(t.incentive_register),
                                      singles(t), t.parcel_years)


def crosswalk_comparison(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    lo, hi = RULES.cohort_range
    ilo, ihi = RULES.incentive_range
    yp = po.year_pins(t.parcel_years, year)
    universe = (yp.where(F.col("class_num").between(lo, hi))
                .groupBy("pin").agg(F.max(F.col("class_num").between(ilo, ihi).cast("int")).alias("incentive")))
    s = singles(t)
    keys = {
        "worksheet": s.where(F.col("needs_keypin") == 0).select("pin", F.col("keypin").alias("key")),
        "proration": co.proration_keys(t.parcel_universe),
        "register": po.register_pins(t.incentive_register).groupBy("pin").agg(F.min("control_id").alias("key")),
        "appeal": appeals(t).select("pin", F.col("appeal_id").alias("key")),
    }
    return co.crosswalk_comparison(universe, keys)


DEFAULT_BLOCK_RANGES = (("0000000", "9999999"),)


def block_study(spark: SparkSession, data_dir: str, year: int = Y, ranges=DEFAULT_BLOCK_RANGES) -> DataFrame:
    """Project-size summary within block ranges (default: every block)."""
    t = tables(spark, data_dir)
    return co.block_study(t.parcel_years.where(F.col("year") == year), keys(t), ranges)


def mixed_projects(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    return co.mixed_projects(po.year_pins(t.parcel_years, year), project_ids(t))
