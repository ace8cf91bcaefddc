"""Jobs for rollups, counterfactual rates and revenue allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RULES
from ..operators import fiscal as fo
from ..operators import panel as pa
from ..operators import projects as po
from ..operators import taxpayers as tp
from ..operators.common import distinct_parcels
from ..session import checkpoint_root, scratch_path
from .shared import project_ids, tables

Y = RULES.default_year


def municipal_scenario_rates(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    """Rate each municipality would need for the same levy with each kind of relief removed."""
    return fo.municipal_scenario_rates(pa.measured_panel(tables(spark, data_dir), year=year))


def write_scenario_rates(spark: SparkSession, data_dir: str, out_path: str,
                         years: list[int] | None = None) -> DataFrame:
    """Write the municipal rate table for each year, partitioned by year.

    All requested years come from one scan and one aggregation; rerunning
    for some years replaces only their partitions.
    """
    t = tables(spark, data_dir)
    span = (min(years), max(years)) if years else None
    panel = pa.measured_panel(t, years=span)
    if years:
        panel = panel.where(F.col("year").isin(years))
    table = fo.scenario_rates(panel.where(F.col("place") != "Unincorporated"), ["year", "place"])
    (table.repartition("year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(out_path))
    return spark.read.parquet(out_path)


def scenario_rates_by_year(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The municipal scenario rates of every year, written as a table partitioned by year."""
    table = write_scenario_rates(spark, data_dir, out_path or scratch_path(spark, "scenario-rates"))
    return table.select("year", "place", "scenario", "levy", "base", "rate", "change")


def township_scenario_rates(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    return fo.township_scenario_rates(pa.measured_panel(tables(spark, data_dir), year=year))


def naive_forgone_revenue(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    return fo.naive_forgone_revenue(pa.measured_panel(tables(spark, data_dir), year=year))


def tif_increment_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    codes = pa.tax_code_dim(t.tax_code_rates, t.agencies).select("year", "tax_code_num", "clean_name")
    return fo.tif_increment_by_place(pa.attach_codes(t.tif_code_shares, codes), pa.attach_codes(t.tif_pin_shares, codes))


def appeal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    codes = t.tax_code_rates.groupBy("year", "tax_code_num").agg(F.max("tax_code_rate").alias("tax_code_rate"), F.lit(None).alias("clean_name"))
    parcels = pa.attach_eq(pa.attach_codes(distinct_parcels(t.parcel_years, ["tax_code_num", "av_mailed", "av_clerk"]), codes), t.tax_years)
    return fo.appeal_outcomes(t.appeal_filings, parcels.select(
        "pin", F.col("year").alias("tax_year"), "av_mailed", "av_clerk", "e", "tax_code_rate"))


def county_scenario_rates(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    return fo.county_scenario_rates(pa.measured_panel(tables(spark, data_dir), year=year))


def forgone_revenue(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    return fo.forgone_revenue(pa.measured_panel(tables(spark, data_dir), year=year))


def county_summary(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    return fo.county_summary(pa.measured_panel(t, year=year), project_ids(t))


def municipal_summary(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    return fo.municipal_summary(pa.measured_panel(tables(spark, data_dir), year=year))


def taxed_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.taxed_share_by_year(pa.measured_panel(tables(spark, data_dir), places=False))


def top_incentive_places(spark: SparkSession, data_dir: str, year: int = Y, k: int = 10) -> DataFrame:
    return fo.top_incentive_places(pa.measured_panel(tables(spark, data_dir), year=year, tif=False), k)


def agency_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return fo.agency_allocation(pa.measured_panel(t, places=False), t.tax_code_rates)


def revenue_by_agency_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    lines = fo.agency_allocation(fo.tax_code_totals(pa.measured_panel(t, places=False)), t.tax_code_rates)
    return fo.revenue_by_agency_type(lines, t.agencies)


def _pin_frame(spark: SparkSession, pins) -> DataFrame:
    """A one-column DataFrame of normalised pins from a list or a DataFrame with a ``pin`` column."""
    if isinstance(pins, DataFrame):
        df = pins.select(F.col("pin").alias("_raw"))
    else:
        df = spark.createDataFrame([(p,) for p in pins], "_raw string")
    cleaned = F.regexp_replace(F.col("_raw"), r"[-\s]", "")
    padded = F.when(F.length(cleaned) < 14, F.lpad(cleaned, 14, "0")).otherwise(cleaned)
    return df.select(padded.alias("pin")).where(F.col("pin").isNotNull()).distinct()


def register_pin_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parcels named in the incentive register, a data-driven lookup list."""
    return po.register_pins(tables(spark, data_dir).incentive_register).select("pin").distinct()


def parcel_lookup(spark: SparkSession, data_dir: str, pins=None, years=None) -> DataFrame:
    """All stored rows for the given pins and years (exact copies once).

    ``pins`` is a list or a DataFrame with a ``pin`` column (default: every
    parcel named in the incentive register); ``years`` defaults to all years.
    The lookup is a semi-join, so a long list is never inlined or collected.
    """
    t = tables(spark, data_dir)
    wanted = _pin_frame(spark, pins if pins is not None else register_pin_frame(spark, data_dir))
    df = t.parcel_years
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    return df.join(wanted, "pin", "left_semi").distinct()


def exemption_bill_summary(spark: SparkSession, data_dir: str, pins=None, year: int = Y) -> DataFrame:
    """Summed value and tax before and after exemptions for a pin list in one year."""
    t = tables(spark, data_dir)
    wanted = _pin_frame(spark, pins if pins is not None else register_pin_frame(spark, data_dir))
    panel = pa.measured_panel(t, year=year, places=False, tif=False)
    return fo.exemption_bill_summary(panel.join(wanted, "pin", "left_semi"))


def jurisdiction_pins(spark: SparkSession, data_dir: str, name: str = "TOWN OF",
                      tif_only: bool = False) -> DataFrame:
    t = tables(spark, data_dir)
    return fo.jurisdiction_pins(t.parcel_years, t.agencies, t.tax_code_rates, t.tif_code_shares, name, tif_only)


def bill_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.bill_change_drivers(pa.measured_panel(tables(spark, data_dir), tif=False))


def owner_incentive_savings(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    return tp.owner_incentive_savings(pa.measured_panel(t, year=year), t.parcel_universe)


def incentive_tax_shift(spark: SparkSession, data_dir: str, year: int = Y) -> DataFrame:
    t = tables(spark, data_dir)
    checkpoint_root(spark)
    return tp.incentive_tax_shift(pa.measured_panel(t, year=year), t.tax_code_rates)


def sales_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    checkpoint_root(spark)
    return tp.sales_ratio_study(pa.measured_panel(t, places=False, tif=False), t.deed_transfers)
