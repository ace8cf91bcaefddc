"""Jobs profiling and validating the parcel table, and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import panel as pa
from ..operators import profile as pr
from ..operators import validation as va
from ..operators.common import distinct_parcels
from .shared import tables


def parcel_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return pr.parcel_value_profile(distinct_parcels(t.parcel_years, list(pr.PROFILE_COLUMNS)))


def approx_fmv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    df = pa.attach_levels(distinct_parcels(t.parcel_years, ["class", "av_clerk"]), t.class_levels)
    df = df.withColumn("fmv", F.try_divide(F.col("av_clerk").cast("double"), F.col("loa")))
    return pr.approx_quantiles_by(df, "fmv", "year")


def approx_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    codes = pa.tax_code_dim(t.tax_code_rates, t.agencies).select("year", "tax_code_num", "clean_name")
    rows = pa.attach_codes(t.parcel_years.select("year", "pin", "tax_code_num"), codes)
    return pr.approx_place_counts(rows.select("year", "pin", "place"), t.appeal_filings)


def parcel_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return va.validate_parcel_rows(t.parcel_years, t.class_levels, t.tax_code_rates).select(
        "pin", "year", "class", "reason")


def write_validated_rows(spark: SparkSession, data_dir: str, accepted_path: str,
                         quarantine_path: str) -> DataFrame:
    """Split arriving rows into accepted and quarantine tables; return counts per reason."""
    t = tables(spark, data_dir)
    checked = va.validate_parcel_rows(t.parcel_years, t.class_levels, t.tax_code_rates).persist()
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").partitionBy(
        "year").parquet(accepted_path)
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    counts = va.validation_counts(checked).collect()
    checked.unpersist()
    return spark.createDataFrame(counts, "reason string, count bigint")
