"""Restartable merge of arriving parcel rows into a stored panel keyed by (pin, year).

Stored files are never replaced. Applying a batch writes new copies of the years
that it touches to a folder of their own: the old rows of those years without a
match in the batch, plus the batch's rows (one per key). One small file in
``_commits`` then names the batch, its years and the folder, and only committed
folders are read. A stop at any point before that leaves the table as it was, and
the batch is applied again; a batch that was committed is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import SCHEMAS

KEY = ["pin", "year"]
COMMIT_SCHEMA = "batch_id string, number long, years array<int>, version string"


def commits(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per applied batch: its id, its ``number`` in order, its years and the ``version`` folder that holds them."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{table_path}/_commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def _newest_versions(log: DataFrame) -> dict[int, str]:
    """The version folder of each stored year, one entry per year."""
    newest = log.select(F.explode("years").alias("year"), "number", "version").groupBy("year").agg(
        F.max_by("version", "number").alias("version"))
    return {r.year: r.version for r in newest.collect()}


def apply_batch(spark: SparkSession, table_path: str, batch_id: str, rows: DataFrame) -> bool:
    """Merge ``rows`` into the table unless ``batch_id`` was applied already; True if applied.

    Batches are applied by one writer at a time.
    """
    log = commits(spark, table_path)
    if not log.where(F.col("batch_id") == batch_id).isEmpty():
        return False
    columns = [f.name for f in SCHEMAS["parcel_years"].fields]
    years = sorted(r.year for r in rows.select("year").distinct().collect())
    # Dealt by the whole key, so that no year lands in a single task and equal keys meet without another shuffle.
    merged = incoming = rows.select(*columns).repartition(*KEY).dropDuplicates(KEY)
    stored = {y: v for y, v in _newest_versions(log).items() if y in years}
    if stored:
        kept = _read_versions(spark, table_path, stored).join(incoming.select(*KEY), KEY, "left_anti")
        merged = kept.select(*columns).unionByName(incoming)
    version = uuid.uuid4().hex
    merged.sortWithinPartitions("year").write.partitionBy("year").parquet(f"{table_path}/data/version={version}")
    number = log.agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
    spark.createDataFrame([(batch_id, number, years, version)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{table_path}/_commits")
    return True


def upsert_batches(spark: SparkSession, table_path: str, batches) -> DataFrame:
    """Apply ``(batch_id, DataFrame)`` pairs in order and return the stored table."""
    for batch_id, rows in batches:
        apply_batch(spark, table_path, batch_id, rows)
    return read_table(spark, table_path)


def _read_versions(spark: SparkSession, table_path: str, versions: dict[int, str]) -> DataFrame:
    schema = SCHEMAS["parcel_years"]
    data = f"{table_path}/data"
    paths = [f"{data}/version={v}/year={y}" for y, v in versions.items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", data).parquet(*paths).select(*schema.names)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows; a later batch doesn't change what this DataFrame reads."""
    return _read_versions(spark, table_path, _newest_versions(commits(spark, table_path)))
