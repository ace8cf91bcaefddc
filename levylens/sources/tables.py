"""Typed access to the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


class Tables:
    """Lazily reads each table of ``data_dir`` with its declared schema.

    Tables are stored as ``<data_dir>/<name>.parquet`` (a file or a folder of
    part files, possibly partitioned). Each read is a plain DataFrame, so column
    pruning and filter pushdown reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read.schema(SCHEMAS[name])
            self._cache[name] = reader.format(self.fmt).load(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def from_frames(spark: SparkSession, **frames: DataFrame) -> "Tables":
    """Build a Tables bundle from DataFrames already in hand (tests, pipelines)."""
    bundle = Tables(spark, "")
    bundle._cache.update(frames)
    return bundle
