"""Who pays and who saves: bill changes, incentive savings, shifted tax and fairness of assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import safe_div, trim_ws
from .common import bounded_broadcast, exact_quantiles, global_positions, running_total, sum0d


def bill_change_drivers(panel: DataFrame) -> DataFrame:
    """Yearly bill changes per place, split by replacing last year's value, equalizer, exemptions and rate in turn.

    A parcel without a row last year, or with a null among the inputs, isn't compared. What the four
    steps leave unexplained is ``other_effect``.
    """
    inputs = {"a": F.col("av_clerk"), "e": F.col("e"), "x": F.col("exe_total_adj"), "r": F.col("r"), "bill": F.col("tax_bill_total")}
    rows = panel.select("year", "pin", "place", F.when(F.col("class2") == 1, F.lit("Home")).otherwise(F.lit("Other")).alias("payer"),
                        F.struct(*[c.alias(k) for k, c in inputs.items()]).alias("now"))
    history = Window.partitionBy("pin").orderBy("year")
    rows = rows.withColumn("old", F.when(F.lag("year").over(history) == F.col("year") - 1, F.lag("now").over(history)))

    def bill(new: str) -> F.Column:
        """The modelled bill with this year's inputs for the letters in ``new``."""
        a, e, x, r = (F.col(f"now.{c}" if c in new else f"old.{c}") for c in "aexr")
        return (a * e - x) * r

    steps = ["", "a", "ae", "aex", "aexr"]
    effects = {n: bill(after) - bill(before) for n, before, after in zip(
        ("value_effect", "equalizer_effect", "exemption_effect", "rate_effect"), steps, steps[1:])}
    df = rows.withColumns({"change": F.col("now.bill") - F.col("old.bill"), **effects}).dropna(subset=["change", *effects])
    out = df.groupBy("year", "place", "payer").agg(F.count("*").alias("pins"), *[F.sum(c).alias(c) for c in ("change", *effects)])
    return out.withColumn("other_effect", F.col("change") - sum(F.col(c) for c in effects))


def owner_name(column: str) -> F.Column:
    """One spelling for names that differ in case, spacing, full stops or commas; 'unknown' for null and empty names."""
    name = F.regexp_replace(trim_ws(F.regexp_replace(F.lower(column), "[.,]", "")), r"\s+", " ")
    return F.when(F.coalesce(name, F.lit("")) == "", "unknown").otherwise(name)


def owner_incentive_savings(panel: DataFrame, parcel_universe: DataFrame) -> DataFrame:
    """Owners of incentive parcels ranked by the tax they save, with shares of all savings.

    Spellings of an owner that differ in case, spacing, full stops or commas are one.
    """
    owners = parcel_universe.select("pin", owner_name("mailing_name").alias("owner"))
    df = panel.where("incentive = 1").join(owners, "pin", "left").withColumn("owner", F.coalesce("owner", F.lit("unknown")))
    sums = df.groupBy("owner").agg(F.count("*").alias("pins"), sum0d("fmv").alias("fmv"),
                                   sum0d(F.col("incentive_gap") * F.col("tax_code_rate") / 100).alias("saving"))
    placed = running_total(global_positions(sums, [F.desc("saving"), F.asc("owner")]), F.col("saving"), "_up_to")
    total = F.lit(placed.agg(F.sum("saving")).first()[0] or 0.0)
    return placed.select(
        F.col("_grank").alias("rank"), "owner", "pins", "fmv", "saving",
        *[F.when(total != 0, safe_div(c, total)).alias(n) for c, n in (("saving", "share"), ("_up_to", "cumulative_share"))])


def incentive_tax_shift(panel: DataFrame, tax_code_rates: DataFrame) -> DataFrame:
    """Tax now and if every agency kept its levy but assessed incentive properties in full, per place and kind of payer.

    Parcels are summed once per tax code, place and payer; all that follows works on those few rows.
    """
    payer = F.when(F.col("incentive") == 1, F.lit("Incentive")).when(F.col("class2") == 1, F.lit("Home")).otherwise(F.lit("Other"))
    full = F.col("taxed_eav") + F.col("incentive_gap")
    parts = panel.where(full.isNotNull()).groupBy("year", "tax_code_num", "place", payer.alias("payer")).agg(
        F.count("*").alias("pins"), F.sum("taxed_eav").alias("taxed"), F.sum(full).alias("full")).checkpoint()
    rates = tax_code_rates.where("agency_rate is not null").select("year", "tax_code_num", "agency_num", "agency_rate")
    bases = parts.groupBy("year", "tax_code_num").agg(F.sum("taxed").alias("taxed"), F.sum("full").alias("full"))
    agencies = rates.join(bases, ["year", "tax_code_num"]).groupBy("year", "agency_num").agg(
        F.sum(F.col("taxed") * F.col("agency_rate") / 100).alias("levy"), F.sum("full").alias("full"))
    new = agencies.select("year", "agency_num", F.when(F.col("full") != 0, safe_div("levy", "full")).otherwise(F.lit(0.0)).alias("new"))
    codes = rates.join(new, ["year", "agency_num"]).groupBy("year", "tax_code_num").agg(
        (F.sum("agency_rate") / 100).alias("now"), F.sum("new").alias("new"))
    out = parts.join(bounded_broadcast(codes), ["year", "tax_code_num"], "left").groupBy("place", "payer").agg(
        F.sum("pins").alias("pins"), sum0d(F.col("taxed") * F.col("now")).alias("tax_now"), sum0d(F.col("full") * F.col("new")).alias("tax_new"))
    return out.withColumn("shift", F.col("tax_new") - F.col("tax_now"))


def sales_ratio_study(panel: DataFrame, deed_transfers: DataFrame) -> DataFrame:
    """Market value on the books against sale price: median ratio, dispersion and price bias per year and land use.

    Only deeds of exactly one parcel count, as the price of larger ones can't be divided.
    """
    deeds = deed_transfers.groupBy("sale_document_num").agg(
        F.min("pin").alias("pin"), F.max("pin").alias("_last"), F.min("num_parcels_sale").alias("_least"), F.max("num_parcels_sale").alias("_most"),
        F.max("sale_price").alias("price"), F.max("year").alias("year")).where("pin = _last and _least = 1 and _most = 1 and price > 0")
    by = ["year", "land_use"]
    sales = panel.where("fmv > 0").select("year", "pin", "fmv", F.coalesce("land_use", F.lit("Other")).alias("land_use")).join(
        deeds.select("pin", "year", "price"), ["year", "pin"]).withColumn("ratio", safe_div("fmv", "price")).checkpoint()
    middle = exact_quantiles(sales, "ratio", [0.5], by=by, names=["median_ratio"]).drop("n")
    off = F.abs(F.col("ratio") - F.col("median_ratio")) / F.col("median_ratio")
    return sales.join(middle, by).groupBy(*by).agg(
        F.count("*").alias("sales"), F.max("median_ratio").alias("median_ratio"), (100 * F.avg(off)).alias("cod"),
        (F.avg("ratio") / (F.sum("fmv") / F.sum("price"))).alias("prd"))
