"""Compare parcels that gain an incentive with the most similar parcel of their municipality that never has one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import safe_div
from ..session import checkpoint_root
from .common import bounded_broadcast

STRETCH = 4096  # whole numbers that are searched together


def nearest_values(wanted: DataFrame, known: DataFrame, by: Sequence[str], value: str, stretch: int = STRETCH) -> DataFrame:
    """Distinct ``by`` and ``value`` of ``wanted`` with ``near``, the closest value of ``known`` in the same group; two rows if two are as close.

    ``value`` holds whole numbers. They are cut into stretches that are each sorted on their own, and only the ends of
    stretches are compared across a group, so many tasks share the search of a large group.
    """
    keys = [*by, value]
    both = wanted.select(*keys, F.lit(0).alias("_known")).unionByName(known.select(*keys, F.lit(1).alias("_known"))).dropna().groupBy(*keys).agg(
        F.max("_known").alias("_known"), F.min("_known").alias("_all")).withColumn("_stretch", F.floor(F.col(value) / stretch))
    own, earlier = F.when(F.col("_known") == 1, F.col(value)), (Window.unboundedPreceding, -1)
    up, down = (Window.partitionBy(*by).orderBy(o).rowsBetween(*earlier) for o in (F.asc("_stretch"), F.desc("_stretch")))
    ends = both.groupBy(*by, "_stretch").agg(F.min(own).alias("_first"), F.max(own).alias("_last")).select(
        *by, "_stretch", F.max("_last").over(up).alias("_before"), F.min("_first").over(down).alias("_after"))
    near = (Window.unboundedPreceding, Window.currentRow)
    up, down = (Window.partitionBy(*by, "_stretch").orderBy(o).rowsBetween(*near) for o in (F.asc(value), F.desc(value)))
    found = both.withColumns({"_below": F.max(own).over(up), "_above": F.min(own).over(down)}).where("_all = 0").join(ends, [*by, "_stretch"])
    found = found.select(*keys, F.coalesce("_below", "_before").alias("_below"), F.coalesce("_above", "_after").alias("_above"))
    gaps = F.col(value) - F.col("_below"), F.col("_above") - F.col(value)
    closest = [F.when(gap == F.least(*gaps), F.col(c)) for gap, c in zip(gaps, ("_below", "_above"))]
    return found.select(*keys, F.explode(F.array_distinct(F.array_compact(F.array(*closest)))).alias("near"))


def matched_incentive_controls(panel: DataFrame, tax_years: DataFrame) -> DataFrame:
    """Each parcel that gains an incentive, its control and the growth of both until the next reassessment.

    The control had a row in the parcel's last year before the incentive, in the same municipality. It has the closest
    cut from mailed to final assessed value, then the closest final value, then the lowest pin.
    """
    checkpoint_root(panel.sparkSession)
    rows = panel.select("pin", "year", "incentive", "fmv", F.col("clean_name").alias("place"), F.col("township_triad").alias("triad"),
                        "av_clerk", (F.col("av_mailed") - F.col("av_clerk")).alias("cut")).checkpoint()
    history = Window.partitionBy("pin").orderBy("year")
    last = F.lag(F.struct("incentive", F.col("year").alias("match_year"), "place", "cut", "av_clerk", F.col("fmv").alias("old"))).over(history)
    gains = rows.withColumn("last", last).where("incentive = 1 and last.incentive = 0").groupBy("pin").agg(
        F.min_by(F.struct("year", "triad", "last"), "year").alias("gain"))
    calendar = bounded_broadcast(tax_years.groupBy(F.col("reassessed_triad").alias("_triad")).agg(F.collect_set("year").alias("_years")))
    treated = gains.join(calendar, F.col("gain.triad") == F.col("_triad"), "left").select(
        "pin", F.col("gain.year").alias("gain_year"), "gain.last.*",
        F.array_min(F.filter("_years", lambda y: y > F.col("gain.year"))).alias("reassessment_year")).drop("incentive").checkpoint()

    ever = rows.where("incentive = 1").select("pin").distinct()
    controls = rows.join(ever, "pin", "left_anti").groupBy(F.col("year").alias("match_year"), "place", "cut", "av_clerk").agg(
        F.min("pin").alias("control_pin")).dropna().checkpoint()
    group = ["match_year", "place"]
    cuts = nearest_values(treated, controls, group, "cut").withColumnRenamed("near", "_cut")
    asked = treated.select("pin", *group, "cut", "av_clerk").join(cuts, [*group, "cut"])
    values = nearest_values(asked.select(*group, F.col("_cut").alias("cut"), "av_clerk"), controls, [*group, "cut"], "av_clerk").select(
        *group, F.col("cut").alias("_cut"), "av_clerk", F.col("near").alias("_value"))
    pairs = asked.join(values, [*group, "_cut", "av_clerk"]).join(
        controls.select(*group, F.col("cut").alias("_cut"), F.col("av_clerk").alias("_value"), "control_pin"), [*group, "_cut", "_value"])
    best = pairs.groupBy("pin").agg(F.min(F.struct(
        F.abs(F.col("cut") - F.col("_cut")).alias("cut_gap"), F.abs(F.col("av_clerk") - F.col("_value")).alias("_off"), "control_pin")).alias("b"))
    out = treated.join(best.select("pin", "b.cut_gap", "b.control_pin"), "pin", "left")

    def value(df: DataFrame, pin: str, year: str, name: str) -> DataFrame:
        return df.join(rows.select(F.col("pin").alias(pin), F.col("year").alias(year), F.col("fmv").alias(name)), [pin, year], "left")

    for pin, year, name in (("pin", "reassessment_year", "new"), ("control_pin", "match_year", "control_old"), ("control_pin", "reassessment_year", "control_new")):
        out = value(out, pin, year, name)

    def growth(old: str, new: str) -> F.Column:
        return F.when((F.col(old) > 0) & (F.col(new) > 0), safe_div(new, old) - 1)

    return out.withColumns({"treated_growth": growth("old", "new"), "control_growth": growth("control_old", "control_new")}).select(
        "pin", "gain_year", "match_year", "place", "control_pin", "cut_gap", "reassessment_year", "treated_growth", "control_growth",
        (F.col("treated_growth") - F.col("control_growth")).alias("effect"))
