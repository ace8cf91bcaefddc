"""Intermediate results reused by several jobs (project keys, newest appeals)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import projects as po
from ..sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def crosswalk(t: Tables) -> DataFrame:
    return po.project_crosswalk(t.valuation_sheets)


def keys(t: Tables) -> DataFrame:
    """Project keys of the parcels that worksheets name."""
    return po.crosswalk_keys(crosswalk(t))


def singles(t: Tables) -> DataFrame:
    return po.singleton_projects(t.parcel_years, crosswalk(t))


def appeals(t: Tables) -> DataFrame:
    return po.latest_appeal(t.appeal_filings)


def project_ids(t: Tables) -> DataFrame:
    return po.shared_project_ids(appeals(t), keys(t))
