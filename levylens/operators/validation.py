"""Arrival checks for parcel rows: pass good rows, quarantine bad ones with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import RULES
from ..sources.schemas import AV_COLUMNS, EXEMPTION_COLUMNS
from .common import bounded_broadcast

REASONS = ("bad_pin", "bad_year", "unknown_class", "missing_tax_code", "negative_value", "missing_value",
           "duplicate")


def validate_parcel_rows(parcel_years: DataFrame, class_levels: DataFrame, tax_code_rates: DataFrame) -> DataFrame:
    """Every input row (copies included) with ``reason``: the first failing check, or NULL.

    Copies are counted by grouping on all columns and the input partition, so
    even a group of copies holding a large share of the table is split across
    tasks, and re-expanding a count never produces more rows than one input
    partition held. The copy in the lowest input partition is the first copy;
    that choice is a window over the partial counts, which hold at most one row
    per input partition for each group. The first copy keeps its own check
    result and every later copy is marked ``duplicate``.
    """
    cols = parcel_years.columns
    grouped = (parcel_years.withColumn("_pid", F.spark_partition_id())
               .groupBy(*cols, "_pid").agg(F.count(F.lit(1)).alias("_copies")))
    grouped = grouped.withColumn("_first", F.col("_pid") == F.min("_pid").over(Window.partitionBy(*cols)))
    # The class dictionary is a reference table.
    classes = bounded_broadcast(class_levels.select("year", F.col("class_code").alias("class"),
                                              F.lit(1).alias("_class_ok")).dropDuplicates(["year", "class"]))
    codes = bounded_broadcast(tax_code_rates.select("year", "tax_code_num", F.lit(1).alias("_code_ok"))
                              .dropDuplicates(["year", "tax_code_num"]))
    df = grouped.join(classes, ["year", "class"], "left").join(codes, ["year", "tax_code_num"], "left")
    negative = None
    for c in (*AV_COLUMNS, *EXEMPTION_COLUMNS):
        cond = F.coalesce(F.col(c) < 0, F.lit(False))
        negative = cond if negative is None else (negative | cond)
    problem = (F.when(~F.coalesce(F.col("pin").rlike("^[0-9]{14}$"), F.lit(False)), F.lit("bad_pin"))
               .when(~F.coalesce(F.col("year").between(RULES.first_year, RULES.last_year), F.lit(False)),
                     F.lit("bad_year"))
               .when(F.col("_class_ok").isNull(), F.lit("unknown_class"))
               .when(F.col("_code_ok").isNull(), F.lit("missing_tax_code"))
               .when(negative, F.lit("negative_value"))
               .when(F.col("av_clerk").isNull() | F.col("tax_bill_total").isNull(), F.lit("missing_value")))
    df = df.withColumn("_problem", problem)
    copies = df.select(*cols, "_problem", "_first",
                       F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_k"))
    later = ~F.col("_first") | (F.col("_k") > 1)
    reason = F.when(F.col("_problem").isNotNull(), F.col("_problem")).when(later, F.lit("duplicate"))
    return copies.select(*cols, reason.alias("reason"))


def validation_counts(checked: DataFrame) -> DataFrame:
    return checked.groupBy(F.coalesce("reason", F.lit("accepted")).alias("reason")).count()
