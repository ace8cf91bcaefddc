"""Jobs for place reports, directories, shapes and the per-place report export."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RULES
from ..functions import slugify
from ..operators import panel as pa
from ..operators import projects as po
from ..operators import reports as rp
from .shared import appeals, keys, tables

Y = RULES.default_year


def _cohort(t, year: int | None) -> DataFrame:
    years = (year, year) if year is not None else None
    return pa.cohort_panel(t, years=years)


def _place_rows(spark, data_dir, year, kind):
    t = tables(spark, data_dir)
    cohort = _cohort(t, year)
    return t, cohort, rp.place_rows(cohort, kind, keys(t))


def place_class_summary(spark: SparkSession, data_dir: str, year: int = Y, kind: str = "municipality") -> DataFrame:
    return rp.place_class_summary(_place_rows(spark, data_dir, year, kind)[2])


def place_project_summary(spark: SparkSession, data_dir: str, year: int = Y, kind: str = "municipality") -> DataFrame:
    t, _, rows = _place_rows(spark, data_dir, year, kind)
    return rp.place_project_summary(rows, appeals(t))


def place_overview(spark: SparkSession, data_dir: str, year: int = Y, kind: str = "municipality") -> DataFrame:
    t, _, rows = _place_rows(spark, data_dir, year, kind)
    return rp.place_overview(rows, po.worksheet_rows(t.valuation_sheets))


def place_directory(spark: SparkSession, data_dir: str, kind: str = "municipality") -> DataFrame:
    t, cohort, rows = _place_rows(spark, data_dir, None, kind)
    return rp.place_directory(rows, kind, cohort)


def pin_directory(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    return rp.pin_directory(_cohort(t, year), keys(t), appeals(t))


def directory_search(spark: SparkSession, data_dir: str, text: str = "law", column: str | None = None,
                     offset: int = 0, limit: int = 25, year: int = Y) -> DataFrame:
    return rp.directory_search(pin_directory(spark, data_dir, year), text, column, offset, limit)


def parcel_shapes(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    yp = t.parcel_years.where(F.col("year") == year).select("pin", "class").distinct()
    return rp.parcel_shapes(yp, t.parcel_universe, keys(t))


def shape_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.shape_screen(tables(spark, data_dir).parcel_universe).select("pin", "valid", "reason")


def write_shape_quarantine(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write parcels with invalid shapes, their reason and raw text, to a quarantine table."""
    bad = rp.shape_screen(tables(spark, data_dir).parcel_universe).where(F.col("valid") == 0)
    bad.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def neighbourhood_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return rp.neighbourhood_attach(t.parcel_years, t.parcel_universe)


def export_place_reports(spark: SparkSession, data_dir: str, out_root: str, year: int = Y,
                         kind: str = "municipality") -> tuple[DataFrame, str]:
    """Write every place's class, project and overview tables in one pass.

    Each run writes a new version ``<out_root>/run=<id>/slug=<slug>/table=<name>``
    and appends the run id to ``<out_root>/_runs``; readers take the newest run,
    in which places no longer present have no folder. Nothing is deleted.
    Returns (one row per place with its table row counts, run folder).
    """
    t, _, rows = _place_rows(spark, data_dir, year, kind)
    rows = rows.persist()
    classes = rp.place_class_summary(rows)
    projects = rp.place_project_summary(rows, appeals(t))
    overview = rp.place_overview(rows, po.worksheet_rows(t.valuation_sheets))

    slugs = rp.unique_slugs(classes)

    def tagged(df: DataFrame, name: str) -> DataFrame:
        return df.join(slugs, "place").withColumn("table", F.lit(name))

    combined = (tagged(classes, "class_summary")
                .unionByName(tagged(projects, "project_summary"), allowMissingColumns=True)
                .unionByName(tagged(overview, "overview"), allowMissingColumns=True))
    run_id = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    run_dir = f"{out_root.rstrip('/')}/run={run_id}"
    # Rebalancing gathers a place's rows, but splits a large place over several tasks.
    combined.hint("rebalance", F.col("slug")).write.mode("errorifexists").partitionBy("slug", "table").parquet(run_dir)
    spark.createDataFrame([(run_id, kind, year)], "run_id string, kind string, year int").write.mode(
        "append").parquet(f"{out_root.rstrip('/')}/_runs")
    rows.unpersist()
    written = spark.read.schema(combined.schema).parquet(run_dir)  # stated, as without places there is no file
    summary = written.groupBy("place").agg(
        F.count_if(F.col("table") == "class_summary").alias("class_rows"),
        F.count_if(F.col("table") == "project_summary").alias("project_rows"))
    return summary.select("place", slugify("place").alias("slug"), "class_rows", "project_rows"), run_dir


def latest_place_reports(spark: SparkSession, out_root: str) -> DataFrame:
    runs = spark.read.parquet(f"{out_root.rstrip('/')}/_runs")
    newest = runs.agg(F.max("run_id")).first()[0]
    return spark.read.parquet(f"{out_root.rstrip('/')}/run={newest}")


def place_report_export(spark: SparkSession, data_dir: str, out_root: str | None = None, year: int = Y,
                        kind: str = "municipality") -> DataFrame:
    from ..session import scratch_path
    root = out_root or scratch_path(spark, "place_reports")
    return export_place_reports(spark, data_dir, root, year, kind)[0]
