"""Column profiles and approximate statistics of the parcel table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .common import exact_quantiles

PROFILE_COLUMNS = ("av_mailed", "av_certified", "av_board", "av_clerk", "tax_bill_total")


def parcel_value_profile(rows: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Min, exact quartiles, mean, max and missing count of each value column.

    The value columns are materialised once in the checkpoint folder, since the
    quantile sort samples and sorts them and the plain aggregates read them again.
    """
    checkpoint_root(rows.sparkSession)
    values = rows.select(*[F.col(c).cast("double").alias(c) for c in columns]).checkpoint(eager=True)
    long = values.unpivot([], list(columns), "column_name", "value")
    basic = long.groupBy("column_name").agg(
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("missing"))
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"], names=["q1", "median", "q3"])
    out = basic.join(quart.drop("n"), "column_name", "left")
    return out.select("column_name", "min", "q1", "median", "q3", "mean", "max", "missing")


def approx_quantiles_by(df: DataFrame, value: str, by: str, probs=(0.1, 0.5, 0.9),
                        names=("p10", "p50", "p90"), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group from mergeable sketches (rank error about n/accuracy)."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.groupBy(by).agg(F.count(F.col(value)).alias("n"), q.alias("_q"))
    return out.select(by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_place_counts(place_rows: DataFrame, appeal_filings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct pins and appellants per place.

    ``place_rows`` holds (year, pin, place). Sketches merge across partitions, so
    no place is gathered into one task even when it holds most parcels.
    """
    pins = place_rows.groupBy("place").agg(F.approx_count_distinct("pin", rsd).alias("pins_approx"))
    ap = appeal_filings.where(F.col("appellant").isNotNull()).select(
        "pin", F.col("tax_year").alias("year"), "appellant")
    keys = place_rows.select("year", "pin", "place")
    apc = ap.join(keys, ["year", "pin"]).groupBy("place").agg(
        F.approx_count_distinct("appellant", rsd).alias("appellants_approx"))
    out = pins.join(apc, "place", "left")
    return out.select("place", "pins_approx", F.coalesce("appellants_approx", F.lit(0)).alias("appellants_approx"))
