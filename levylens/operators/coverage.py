"""Incentive breakdowns, composition and coverage of the project-grouping sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import RULES
from ..functions import between_range, normalize_pin, safe_div, trim_ws
from .common import exact_quantiles, sum0, sum0d
from .projects import with_keypin, with_project_id

MULT = RULES.incentive_multiplier


def _cohort_rows(panel: DataFrame) -> DataFrame:
    lo, hi = RULES.cohort_range
    return panel.where(F.col("class_num").between(lo, hi))


def incentive_breakdown(panel: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Per land use of commercial-industrial parcels: pins, projects, AV and incentive share."""
    df = with_project_id(_cohort_rows(panel), project_ids)
    inc = F.col("incentive") == 1
    out = df.groupBy("land_use").agg(
        F.count(F.lit(1)).alias("pins"), F.count_distinct("project_id").alias("projects"),
        sum0("av_clerk").alias("av"), sum0(F.when(inc, F.col("av_clerk"))).alias("incentive_av"))
    adjusted = MULT * F.col("incentive_av") + (F.col("av") - F.col("incentive_av"))
    return out.select("land_use", "pins", "projects", F.col("av").cast("long"), F.col("incentive_av").cast("long"),
                      adjusted.cast("double").alias("adjusted_av"),
                      F.when(adjusted != 0, safe_div(MULT * F.col("incentive_av"), adjusted)).alias("incentive_share"))


def place_incentive_breakdown(panel: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Commercial and industrial parcels, projects and values per place: in total, by land use, by status and by both.

    Parcels are first summed per place, project, land use and status. Of a project's few rows, the first one in
    each grouping counts it there, so one aggregation gives exact projects at all four grains: a project with
    both statuses counts under each, but once in the total.
    """
    inc = F.col("incentive") == 1
    df = with_project_id(_cohort_rows(panel), project_ids).where("land_use != 'Land'")
    df = df.withColumn("status", F.when(inc, F.lit("Incentive")).otherwise(F.lit("Non-Incentive")))
    parts = df.groupBy("place", "project_id", "land_use", "status").agg(
        F.count("*").alias("pins"), F.count_if(inc).alias("incentive_pins"), F.sum("av_clerk").alias("av"),
        F.sum(F.when(inc, F.col("av_clerk"))).alias("incentive_av"))

    def first_of(*by: str) -> F.Column:
        rows = Window.partitionBy("place", "project_id", *by).orderBy("land_use", "status")
        return (F.row_number().over(rows) == 1).cast("long")

    parts = parts.withColumns({"_all": first_of(), "_use": first_of("land_use"), "_status": first_of("status")})
    use, status, gid = F.col("land_use"), F.col("status"), F.grouping_id()
    sums = parts.groupingSets([["place", "land_use", "status"], ["place", "land_use"], ["place", "status"], ["place"]],
                              "place", "land_use", "status").agg(
        *[sum0(c).alias(c) for c in ("pins", "incentive_pins", "av", "incentive_av")], gid.alias("_gid"), F.count("*").alias("_both"),
        *[F.sum(c).alias(c) for c in ("_all", "_use", "_status")])
    projects = (F.when(F.col("_gid") == 0, F.col("_both")).when(F.col("_gid") == 1, F.col("_use"))
                .when(F.col("_gid") == 2, F.col("_status")).otherwise(F.col("_all")))
    adjusted = ((MULT - 1) * F.col("incentive_av") + F.col("av")).cast("double")
    return sums.select("place", F.coalesce(use, F.lit("All")).alias("land_use"), F.coalesce(status, F.lit("All")).alias("status"),
                       "pins", "incentive_pins", projects.alias("projects"), "av", "incentive_av", adjusted.alias("adjusted_av"),
                       F.when(adjusted != 0, safe_div(MULT * F.col("incentive_av"), adjusted)).alias("incentive_share"))


def place_map_metrics(breakdown: DataFrame, place_boundaries: DataFrame) -> DataFrame:
    """Each municipality's incentive share with its outlines, meeting on the name in lower case with single spaces.

    Places without an outline and outlines without commercial or industrial parcels are kept.
    """
    def map_name(c: str) -> F.Column:
        return F.regexp_replace(trim_ws(F.lower(c)), r"\s+", " ")

    places = breakdown.where("land_use = 'All' and status = 'All' and place != 'Unincorporated'").select(
        map_name("place").alias("map_name"), "place", "pins", "incentive_pins", "incentive_share")
    outlines = place_boundaries.groupBy(map_name("boundary_name").alias("map_name")).agg(
        F.count("*").alias("features"), F.array_sort(F.collect_list("shape_wkt")).alias("shapes"))
    return outlines.join(places, "map_name", "full").select(
        "map_name", "place", F.coalesce("features", F.lit(0)).alias("features"),
        F.coalesce("shapes", F.array().cast("array<string>")).alias("shapes"), "pins", "incentive_pins", "incentive_share")


def mixed_projects(year_pins: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Projects whose incentive share of pins, rounded half-even to 3 places, lies strictly in (0, 1)."""
    ilo, ihi = RULES.incentive_range
    df = with_project_id(year_pins.select("pin", "class_num"), project_ids)
    out = df.groupBy("project_id").agg(
        F.count_distinct("pin").alias("pins"),
        F.count_distinct(F.when(between_range("class_num", ilo, ihi), F.col("pin"))).alias("incentive_pins"))
    share = F.bround(safe_div("incentive_pins", "pins"), 3)
    out = out.withColumn("incentive_share", share)
    return out.where((F.col("incentive_share") > 0) & (F.col("incentive_share") < 1))


def project_incentive_values(panel: DataFrame, project_ids: DataFrame) -> DataFrame:
    df = with_project_id(panel, project_ids)
    inc = F.col("incentive") == 1
    out = df.groupBy("project_id").agg(
        sum0(F.when(inc, F.col("av_clerk"))).alias("incentive_av"),
        sum0(F.when(~inc, F.col("av_clerk"))).alias("other_av"))
    out = out.where(F.col("incentive_av") > 0)
    full = MULT * F.col("incentive_av")
    return out.select("project_id", F.col("incentive_av").cast("long"), F.col("other_av").cast("long"),
                      full.cast("double").alias("av_at_full_loa"),
                      (full + F.col("other_av")).cast("double").alias("adjusted_av"),
                      safe_div(full, full + F.col("other_av")).alias("incentive_share"))


def comparable_counts(panel: DataFrame, project_ids: DataFrame) -> DataFrame:
    df = with_project_id(_cohort_rows(panel), project_ids)
    return df.groupBy("place", "comparable_props").agg(
        F.count(F.lit(1)).alias("pins"), F.count_distinct("project_id").alias("projects"))


def incentive_share_trend(panel: DataFrame) -> DataFrame:
    df = panel.where(F.col("land_use").isNotNull() & ~F.col("land_use").isin("Exempt", "Residential"))
    inc = F.col("incentive") == 1
    out = df.groupBy("year", "land_use").agg(
        F.count(F.lit(1)).alias("pins"), F.count_if(inc).alias("incentive_pins"),
        F.sum("fmv").alias("fmv"), sum0d(F.when(inc, F.col("fmv"))).alias("incentive_fmv"))
    return out.select("year", "land_use", "pins", "incentive_pins", "fmv", "incentive_fmv",
                      safe_div("incentive_pins", "pins").alias("pin_share"),
                      F.when(F.col("fmv") != 0, safe_div("incentive_fmv", "fmv")).alias("fmv_share"))


COMPOSITION_MEASURES = ("pins", "av", "fmv", "tif_pins", "revenue")


def composition(panel: DataFrame) -> DataFrame:
    """Five measures by property type and status, with each status's share within its type."""
    df = _cohort_rows(panel).withColumn(
        "status", F.when(F.col("incentive") == 1, F.lit("Incentive")).otherwise(F.lit("Non-Incentive")))
    out = df.groupBy("prop_type", "status").agg(
        F.count(F.lit(1)).cast("double").alias("pins"), sum0d("av_clerk").alias("av"), sum0d("fmv").alias("fmv"),
        F.count_if(F.col("in_tif") == 1).cast("double").alias("tif_pins"),
        sum0d("tax_bill_total").alias("revenue"))
    long = out.unpivot(["prop_type", "status"], list(COMPOSITION_MEASURES), "measure", "value")
    totals = long.groupBy("prop_type", "measure").agg(F.sum("value").alias("_total")).select(
        F.col("prop_type").alias("_pt"), F.col("measure").alias("_m"), "_total")
    res = long.join(totals, F.col("prop_type").eqNullSafe(F.col("_pt")) & (F.col("measure") == F.col("_m")))
    return res.select("prop_type", "status", "measure", "value",
                      F.when(F.col("_total") != 0, safe_div("value", "_total")).alias("share"))


def source_coverage(universe: DataFrame, appeals: DataFrame, sales: DataFrame) -> DataFrame:
    """Coverage of the commercial-industrial universe by appellant, deed and buyer evidence.

    ``universe`` holds one row per pin with ``status``.
    """
    totals = universe.groupBy("status").agg(F.count(F.lit(1)).alias("total"))
    srcs = [
        universe.join(appeals.where(F.col("appellant").isNotNull()).select("pin", F.col("appeal_id").alias("key")), "pin")
        .withColumn("source", F.lit("appellant")),
        universe.join(sales.select("pin", F.col("sale_document_num").alias("key")), "pin").withColumn("source", F.lit("deed")),
        universe.join(sales.where(F.col("sale_buyer_name").isNotNull())
                      .select("pin", F.col("sale_buyer_name").alias("key")), "pin").withColumn("source", F.lit("buyer")),
    ]
    covered = srcs[0].unionByName(srcs[1]).unionByName(srcs[2])
    agg = covered.groupBy("source", "status").agg(F.count_distinct("pin").alias("covered"),
                                                  F.count_distinct("key").alias("projects"))
    grid = totals.select(F.explode(F.array(*[F.lit(s) for s in ("appellant", "deed", "buyer")])).alias("source"),
                         "status", "total")
    out = grid.join(agg, ["source", "status"], "left")
    return out.select("source", "status", F.coalesce("covered", F.lit(0)).alias("covered"), "total",
                      safe_div(F.coalesce("covered", F.lit(0)), "total").alias("coverage"),
                      F.coalesce("projects", F.lit(0)).alias("projects"))


def source_value_coverage(panel: DataFrame, appeals: DataFrame, sales: DataFrame) -> DataFrame:
    """Parcels, value, TIF parcels and revenue that each grouping source covers, by property type and incentive status.

    ``panel`` holds one year. A source that covers nothing still has its rows.
    """
    named = appeals.where("appellant is not null").select("pin", F.lit(True).alias("appellant"))
    sold = sales.select("pin", F.lit(True).alias("deed"), F.col("sale_buyer_name").isNotNull().alias("buyer"))
    df = panel.where("prop_type is not null").join(named, "pin", "left").join(sold, "pin", "left")
    measures = {"pins": F.lit(1), "av": F.col("av_clerk"), "fmv": F.col("fmv"), "tif_pins": F.col("in_tif"),
                "revenue": F.col("final_tax_to_dist")}
    sources = ("appellant", "deed", "buyer")
    status = F.when(F.col("incentive") == 1, F.lit("Incentive")).otherwise(F.lit("Non-Incentive"))
    sums = df.groupBy("prop_type", status.alias("status")).agg(
        *[sum0d(x).alias(m) for m, x in measures.items()],
        *[sum0d(F.when(F.col(s), x)).alias(f"{s}_{m}") for s in sources for m, x in measures.items()])
    rows = F.array(*[F.struct(F.lit(s).alias("source"), F.lit(m).alias("measure"), F.col(f"{s}_{m}").alias("covered"), F.col(m).alias("total"))
                     for s in sources for m in measures])
    return sums.select("prop_type", "status", F.explode(rows).alias("r")).select(
        "r.source", "prop_type", "status", "r.measure", "r.covered", "r.total",
        F.when(F.col("r.total") != 0, safe_div("r.covered", "r.total")).alias("coverage"))


def crosswalk_comparison(universe: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Per grouping source: universe pins with a key, distinct keys, mean size and incentive pins.

    ``universe`` has ``pin`` and ``incentive``; each ``keys`` frame has ``pin`` and ``key``.
    """
    parts = []
    for name, frame in keys.items():
        hit = universe.join(frame.where(F.col("key").isNotNull()).select("pin", "key"), "pin")
        parts.append(hit.withColumn("source", F.lit(name)))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    agg = df.groupBy("source").agg(
        F.count_distinct("pin").alias("pins"), F.count_distinct("key").alias("projects"),
        F.count_distinct(F.when(F.col("incentive") == 1, F.col("pin"))).alias("incentive_pins"))
    names = universe.sparkSession.createDataFrame([(k,) for k in keys], "source string")
    out = names.join(agg, "source", "left")
    return out.select("source", F.coalesce("pins", F.lit(0)).alias("pins"),
                      F.coalesce("projects", F.lit(0)).alias("projects"),
                      F.when(F.col("projects") > 0, safe_div("pins", "projects")).alias("mean_size"),
                      F.coalesce("incentive_pins", F.lit(0)).alias("incentive_pins"))


def block_study(pins: DataFrame, keys: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Project sizes within inclusive ranges of 7-character block prefixes."""
    block = F.substring("pin", 1, 7)
    cond = None
    for lo, hi in ranges:
        lo, hi = sorted((lo, hi))
        c = (block >= F.lit(lo)) & (block <= F.lit(hi))
        cond = c if cond is None else (cond | c)
    df = with_keypin(pins.where(cond).select("pin").distinct(), keys)
    sizes = df.groupBy("keypin").agg(F.count(F.lit(1)).alias("size"))
    stats = sizes.agg(F.sum("size").alias("pins"), F.count(F.lit(1)).alias("projects"),
                      F.avg("size").alias("mean_size"),
                      F.count_if(F.col("size") >= 2).alias("multi_projects"),
                      F.avg(F.when(F.col("size") >= 2, F.col("size"))).alias("multi_mean_size"))
    med = exact_quantiles(sizes.withColumn("_g", F.lit(1)), "size", [0.5], by=["_g"], names=["median_size"])
    multi = sizes.where(F.col("size") >= 2).withColumn("_g", F.lit(1))
    mmed = exact_quantiles(multi, "size", [0.5], by=["_g"], names=["multi_median_size"])
    out = stats.withColumn("_g", F.lit(1)).join(med.drop("n"), "_g", "left").join(mmed.drop("n"), "_g", "left")
    return out.select(F.coalesce(F.col("pins"), F.lit(0)).cast("long").alias("pins"), "projects", "mean_size",
                      "median_size", "multi_projects", "multi_mean_size", "multi_median_size")


def register_reconciliation(reg_pins: DataFrame, reg_keys: DataFrame, singles: DataFrame,
                            parcel_pins: DataFrame) -> DataFrame:
    """Register pins against register keys, worksheet keys and the parcel table."""
    first_ctrl = reg_pins.groupBy("pin").agg(F.min("control_id").alias("control_id"))
    # A group whose status is missing is still a group: match status NULL-safely.
    keys = reg_keys.select(F.col("control_id").alias("_kc"), F.col("status").alias("_ks"), "key_pin")
    pins = reg_pins.select("pin", "control_id", "status").distinct()
    member = pins.join(keys, (pins["control_id"] == keys["_kc"]) & pins["status"].eqNullSafe(keys["_ks"])).select(
        "pin", "control_id", "key_pin")
    reg_key = first_ctrl.join(member, ["pin", "control_id"], "left").groupBy("pin", "control_id").agg(
        F.min("key_pin").alias("register_key"))
    xw = singles.where(F.col("needs_keypin") == 0).select("pin", F.col("keypin").alias("crosswalk_key"))
    inp = parcel_pins.select("pin").distinct().withColumn("_in", F.lit(1))
    df = reg_key.join(xw, "pin", "left").join(inp, "pin", "left")
    both = F.col("register_key").isNotNull() & F.col("crosswalk_key").isNotNull()
    agree = F.when(both, (F.col("register_key") == F.col("crosswalk_key")).cast("int"))
    return df.select("pin", "control_id", "register_key", "crosswalk_key",
                     F.coalesce("_in", F.lit(0)).alias("in_parcels"), agree.alias("keys_agree"))


def proration_keys(parcel_universe: DataFrame) -> DataFrame:
    return parcel_universe.select("pin", normalize_pin("proration_key_pin").alias("key"))


