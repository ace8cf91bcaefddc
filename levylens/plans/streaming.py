"""Jobs ingesting parcel rows incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import Tables
from ..streaming import totals as st
from ..streaming import upsert as up


def parcel_stream_year_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the parcel table through the de-duplicating per-year totals and return the final totals."""
    work = work_dir or scratch_path(spark, "parcel_stream_year_totals")
    source = st.as_stream_path(Tables(spark, data_dir).path("parcel_years"))
    st.run_year_totals(spark, source, f"{work}/checkpoint", f"{work}/totals")
    return st.read_year_totals(spark, f"{work}/totals")


def year_batches(parcel_years: DataFrame, landing: str):
    """Arriving batches: one per tax year, newest year first (arrival order need not follow years).

    The rows are first sorted into a folder per year under ``landing``, so a batch reads its own rows only.
    """
    parcel_years.where("year is not null").write.partitionBy("year").parquet(landing)
    landed = parcel_years.sparkSession.read.schema(parcel_years.schema).parquet(landing)
    years = [r.year for r in landed.select("year").distinct().collect()]
    return [(f"year-{y}", landed.where(F.col("year") == y)) for y in sorted(years, reverse=True)]


def parcel_year_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the parcel table into a stored panel batch by batch, then replay one batch again.

    The replay is skipped through the batch log, and re-applying a batch under a
    new id leaves the table unchanged, so the result equals the distinct rows.
    """
    path = table_path or scratch_path(spark, "parcel_year_upsert")
    batches = year_batches(Tables(spark, data_dir).parcel_years, scratch_path(spark, "parcel_year_arrivals"))
    up.upsert_batches(spark, path, batches)
    if batches:
        up.apply_batch(spark, path, batches[0][0], batches[0][1])
    return up.read_table(spark, path)
