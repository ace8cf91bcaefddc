"""Value growth of parcels around the reassessment that follows a new incentive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import safe_div
from .common import bounded_broadcast


def incentive_event_study(panel: DataFrame, tax_years: DataFrame) -> DataFrame:
    """Mean growth by years from the first reassessment after a parcel gains an incentive, against parcels that never have one.

    ``panel`` needs ``year``, ``pin``, ``incentive``, ``fmv`` and ``township_triad``. Each treated parcel is compared
    with the controls of the triad that it was in when it gained the incentive, year by year. Everything about one
    parcel comes from windows over its own rows; after them only sums per triad, year and event remain.
    """
    history = Window.partitionBy("pin").orderBy("year")
    known = (F.lag("year").over(history) == F.col("year") - 1) & (F.lag("fmv").over(history) > 0) & (F.col("fmv") > 0)
    gain = (F.col("incentive") == 1) & (F.lag("incentive").over(history) == 0)
    rows = panel.select("year", "pin", "incentive", "fmv", F.col("township_triad").alias("triad")).withColumns({
        "growth": F.when(known, safe_div("fmv", F.lag("fmv").over(history)) - 1),
        "gained": F.when(gain, F.struct("year", "triad"))})
    whole = Window.partitionBy("pin")
    rows = rows.withColumns({"event": F.min("gained").over(whole), "ever": F.max("incentive").over(whole)}).where(
        F.col("growth").isNotNull() & (F.col("event").isNotNull() | (F.col("ever") == 0)))
    calendar = bounded_broadcast(tax_years.groupBy(F.col("reassessed_triad").alias("_triad")).agg(F.collect_set("year").alias("_years")))
    rows = rows.join(calendar, F.col("event.triad") == F.col("_triad"), "left").withColumn(
        "since", F.array_min(F.filter("_years", lambda y: y > F.col("event.year")))).where("ever = 0 or since is not null")
    sums = rows.groupBy(F.when(F.col("ever") == 0, F.col("triad")).otherwise(F.col("event.triad")).alias("triad"), "year", "since").agg(
        F.count("*").alias("n"), F.sum("growth").alias("total"))
    # Few rows are left here: one per triad, year and reassessment year.
    alike, control = Window.partitionBy("triad", "year"), F.col("since").isNull()
    mean = F.sum(F.when(control, F.col("total"))).over(alike) / F.sum(F.when(control, F.col("n"))).over(alike)
    compared = sums.withColumn("mean", mean).where("since is not null and mean is not null")
    out = compared.groupBy((F.col("year") - F.col("since")).alias("offset")).agg(
        F.sum("n").alias("pins"), (F.sum("total") / F.sum("n")).alias("treated_growth"),
        (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("control_growth"))
    return out.withColumn("effect", F.col("treated_growth") - F.col("control_growth"))
