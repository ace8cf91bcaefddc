"""Longitudinal views of the panel: class histories, transitions, growth and winsorizing.

Per-parcel histories are window functions partitioned by pin (a parcel has at
most one row per year, so partitions are small). Per-project and per-group
measures use grouped aggregation joined back, which splits hot keys through
partial aggregation instead of gathering a large group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import RULES
from ..functions import bool_int, class_num, is_incentive, safe_div, sorted_joined
from ..session import checkpoint_root
from .common import bounded_broadcast, distinct_parcels, exact_quantiles, sum0d
from .projects import with_keypin


def _flagged(parcel_years: DataFrame, columns=("class",)) -> DataFrame:
    df = distinct_parcels(parcel_years, list(columns)).withColumn("class_num", class_num("class"))
    return df.withColumn("incentive", is_incentive("class_num"))


def class_history(parcel_years: DataFrame) -> DataFrame:
    """Per (pin, class): years held, first and last year, and the order of first appearance."""
    df = _flagged(parcel_years)
    per = df.groupBy("pin", "class").agg(
        F.count_distinct("year").alias("years_held"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    w = Window.partitionBy("pin").orderBy("first_year", F.asc_nulls_first("class"))
    return per.withColumn("slot", F.row_number().over(w).cast("int"))


def class_spells(parcel_years: DataFrame) -> DataFrame:
    """Each pin's runs of successive rows in one major class (the first character; null is one of its own).

    A year without a row doesn't end a spell, and a class that returns starts a new one.
    """
    df = distinct_parcels(parcel_years, ["class"]).withColumn("major_class", F.substring("class", 1, 1))
    history = Window.partitionBy("pin").orderBy("year")
    starts = F.row_number().over(history).eqNullSafe(1) | ~F.col("major_class").eqNullSafe(F.lag("major_class").over(history))
    df = df.withColumn("_start", starts.cast("int")).withColumn("spell", F.sum("_start").over(history).cast("int"))
    return df.groupBy("pin", "spell", "major_class").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").alias("years_held"),
        F.array_sort(F.collect_set("class")).alias("classes"))


def class_history_wide(parcel_years: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Three class slots per pin, full-joined with the pins' newest crosswalk keys."""
    hist = class_history(parcel_years)
    wide = hist.groupBy("pin").agg(
        F.count(F.lit(1)).alias("n_classes"),
        *[F.max(F.when(F.col("slot") == i, F.col("class"))).alias(f"class_{i}") for i in (1, 2, 3)])
    keys = xwalk.groupBy("pin").agg(
        F.min_by("keypin", F.struct(-F.col("tax_year"), F.col("keypin"))).alias("keypin"))
    out = wide.join(keys, "pin", "full")
    return out.select("pin", "keypin", F.coalesce("n_classes", F.lit(0)).alias("n_classes"),
                      "class_1", "class_2", "class_3")


def class_changes(parcel_years: DataFrame, y0: int = 2021, y1: int = 2023) -> DataFrame:
    df = distinct_parcels(parcel_years.where(F.col("year").isin(y0, y1)), ["class"])
    wide = df.groupBy("pin").agg(
        F.count_if(F.col("year") == y0).alias("_n0"), F.count_if(F.col("year") == y1).alias("_n1"),
        F.max(F.when(F.col("year") == y0, F.col("class"))).alias("class_y0"),
        F.max(F.when(F.col("year") == y1, F.col("class"))).alias("class_y1"))
    both = (F.col("_n0") > 0) & (F.col("_n1") > 0)
    return wide.where(both & ~F.col("class_y0").eqNullSafe(F.col("class_y1"))).select("pin", "class_y0", "class_y1")


MASK_YEAR = 1980  # year of the lowest of 64 bits


def _year_bit(year) -> F.Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), year - F.lit(MASK_YEAR))


def presence_masks(parcel_years: DataFrame) -> DataFrame:
    """How many pins, land parcels and blocks share each pattern of years, as exact counts that can be added up.

    ``years`` has a bit per year with a row, ``incentive`` one per year with an incentive class; ``kind`` is pin,
    parcel or block and ``n`` their number. Any count over years follows from this small table.
    """
    bit = _year_bit(F.col("year"))
    pins = _flagged(parcel_years).groupBy("pin").agg(
        F.bit_or(bit).alias("years"), F.bit_or(F.when(F.col("incentive") == 1, bit).otherwise(F.lit(0).cast("long"))).alias("incentive"))
    ids = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.substring("pin", 1, width).alias("id"))
                              for kind, width in (("parcel", 10), ("block", 7))]))
    wider = pins.select(ids.alias("k"), "years", "incentive").groupBy("k").agg(
        F.bit_or("years").alias("years"), F.bit_or("incentive").alias("incentive"))
    both = pins.select(F.lit("pin").alias("kind"), "years", "incentive").unionByName(wider.select("k.kind", "years", "incentive"))
    return both.groupBy("kind", "years", "incentive").agg(F.count("*").alias("n"))


def _number(kind: str, *conditions: F.Column) -> F.Column:
    hit = F.col("kind") == kind
    for c in conditions:
        hit = hit & c
    return F.sum(F.when(hit, F.col("n")).otherwise(F.lit(0)))


def presence_counts(masks: DataFrame) -> DataFrame:
    """Per year: pins, incentive pins, land parcels, blocks, and pins with a row in every year of the panel."""
    span = ((1 << RULES.panel_span) - 1) << RULES.first_year - MASK_YEAR
    held = F.filter(F.sequence(F.lit(MASK_YEAR), F.lit(MASK_YEAR + 63)), lambda y: F.col("years").bitwiseAND(_year_bit(y)) != 0)
    return masks.withColumn("year", F.explode(held)).groupBy("year").agg(
        _number("pin").alias("pins"), _number("pin", F.col("incentive").bitwiseAND(_year_bit(F.col("year"))) != 0).alias("incentive_pins"),
        _number("parcel").alias("parcels"), _number("block").alias("blocks"),
        _number("pin", F.col("years").bitwiseAND(F.lit(span)) == span).alias("all_years_pins"))


def panel_span_counts(masks: DataFrame) -> DataFrame:
    """For each span between two years of the table: pins seen at all and in every year, incentive pins, parcels and blocks."""
    checkpoint_root(masks.sparkSession)
    masks = masks.checkpoint()
    seen = masks.agg(F.bit_or("years")).first()[0] or 0
    years = [i for i in range(64) if seen >> i & 1]
    spans = [F.struct(F.lit(MASK_YEAR + a).alias("first_year"), F.lit(MASK_YEAR + b).alias("last_year"),
                      F.lit((2 << b) - (1 << a)).cast("long").alias("span")) for a in years for b in years if a <= b]
    each = F.explode(F.array(*spans)) if spans else F.explode(F.expr("cast(array() as array<struct<first_year: int, last_year: int, span: long>>)"))
    rows = masks.withColumn("s", each).select("*", "s.*")
    met = F.col("years").bitwiseAND(F.col("span"))
    return rows.groupBy("first_year", "last_year").agg(
        _number("pin", met != 0).alias("any_pins"), _number("pin", met == F.col("span")).alias("all_pins"),
        _number("pin", F.col("incentive").bitwiseAND(F.col("span")) != 0).alias("incentive_pins"),
        _number("parcel", met != 0).alias("parcels"), _number("block", met != 0).alias("blocks"))


def incentive_transitions(parcel_years: DataFrame) -> DataFrame:
    """Yearly gains and losses of incentive status, and always/never-incentive pins."""
    df = _flagged(parcel_years)
    prev = F.lag("incentive").over(Window.partitionBy("pin").orderBy("year"))
    df = df.withColumn("_prev", prev)
    span = RULES.panel_span
    per_pin = df.groupBy("pin").agg(
        F.count_distinct(F.when(F.col("year").between(RULES.first_year, RULES.last_year), F.col("year"))).alias("_yrs"),
        F.min("incentive").alias("_min"), F.max("incentive").alias("_max"))
    df = df.join(per_pin, "pin")
    return df.groupBy("year").agg(
        F.count(F.lit(1)).alias("pins"),
        F.count_if((F.col("incentive") == 1) & (F.col("_prev") == 0)).alias("gains"),
        F.count_if((F.col("incentive") == 0) & (F.col("_prev") == 1)).alias("losses"),
        F.count_if((F.col("_yrs") == span) & (F.col("_min") == 1)).alias("always"),
        F.count_if(F.col("_max") == 0).alias("never"))


def event_order(panel: DataFrame, keys: DataFrame) -> DataFrame:
    """Per project: first incentive year, first TIF year and which came first."""
    df = with_keypin(panel, keys)
    out = df.groupBy("keypin").agg(
        F.min(F.when(F.col("incentive") == 1, F.col("year"))).alias("first_incentive_year"),
        F.min(F.when(F.col("in_tif") == 1, F.col("year"))).alias("first_tif_year"))
    i, t = F.col("first_incentive_year"), F.col("first_tif_year")
    order = (F.when(i.isNotNull() & t.isNotNull() & (t < i), F.lit("TIF first"))
             .when(i.isNotNull() & t.isNotNull() & (i < t), F.lit("Incentive first"))
             .when(i.isNotNull() & t.isNotNull(), F.lit("Same year"))
             .when(t.isNotNull(), F.lit("Only TIF"))
             .when(i.isNotNull(), F.lit("Only incentive"))
             .otherwise(F.lit("Neither")))
    return out.select("keypin", "first_incentive_year", "first_tif_year", order.alias("order"))


def project_use_order(panel: DataFrame, keys: DataFrame) -> DataFrame:
    """Per project, the first year of commercial, industrial and other use, and whether commercial use came first."""
    use = F.when(F.col("land_use").isin("Commercial", "Industrial"), F.col("land_use")).otherwise(F.lit("Other"))
    first = {u: F.col(f"first_{u.lower()}_year") for u in ("Commercial", "Industrial", "Other")}
    out = with_keypin(panel, keys).groupBy("keypin").agg(
        *[F.min(F.when(use == u, F.col("year"))).alias(f"first_{u.lower()}_year") for u in first])
    return out.select("*", bool_int(first["Commercial"] < first["Industrial"]).alias("became_industrial"),
                      bool_int(first["Commercial"] < first["Other"]).alias("became_other"))


def _always_never(flag_col: str):
    n, k = F.count(F.lit(1)), F.count_if(F.col(flag_col) == 1)
    return F.when(k == n, F.lit("Always")).when(k == 0, F.lit("Never")).otherwise(F.lit("Changes"))


def trajectory_labels(panel: DataFrame, *more) -> DataFrame:
    """Labels of each pin's history of incentive class, TIF and land use; ``more`` aggregates are added as they are."""
    n = F.count(F.lit(1))
    land = (F.when(F.count_if(F.col("land_use") == "Commercial") == n, F.lit("Always Commercial"))
            .when(F.count_if(F.col("land_use") == "Industrial") == n, F.lit("Always Industrial"))
            .otherwise(F.lit("Changes Land Use At Some Point")))
    return panel.groupBy("pin").agg(_always_never("incentive").alias("incent_change"),
                                    _always_never("in_tif").alias("tif_change"),
                                    land.alias("landuse_change"), *more)


def reassessment_calendar(panel: DataFrame, tax_years: DataFrame) -> DataFrame:
    """Reassessment flag of each parcel-year's triad, the next reassessment and the lag since the last.

    The triad calendar is tiny (years x triads), so next/previous reassessment
    years are computed on it and joined back by (year, triad).
    """
    cal = tax_years.select("year", F.col("reassessed_triad").alias("triad"), F.lit(1).alias("_hit"))
    df = panel.select("year", "pin", F.col("township_triad").alias("triad"))
    # Every (year, triad) that occurs in the panel or the calendar; at most years x triads rows.
    seen = df.select("year", "triad", F.lit(None).cast("int").alias("_hit")).distinct()
    grid = seen.unionByName(cal).groupBy("year", "triad").agg(F.max("_hit").alias("_hit"))
    w_next = Window.partitionBy("triad").orderBy("year").rowsBetween(0, Window.unboundedFollowing)
    w_prev = Window.partitionBy("triad").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    hit_year = F.when(F.col("_hit") == 1, F.col("year"))
    grid = grid.select("year", "triad", bool_int(F.col("_hit") == 1).alias("reassessed"),
                       F.min(hit_year).over(w_next).alias("next_reassessment"),
                       (F.col("year") - F.max(hit_year).over(w_prev)).alias("reassess_lag"))
    out = df.join(bounded_broadcast(grid), ["year", "triad"], "left")
    return out.select("year", "pin", "triad", F.coalesce("reassessed", F.lit(0)).alias("reassessed"),
                      F.col("next_reassessment").cast("int"), F.col("reassess_lag").cast("int"))


def balanced_pins(parcel_years: DataFrame, base: int = RULES.growth_base, end: int = RULES.growth_end) -> DataFrame:
    df = distinct_parcels(parcel_years.where(F.col("year").between(base, end)), ["class"])
    out = df.groupBy("pin").agg(
        F.count_distinct("year").alias("_n"),
        F.max(F.when(F.col("year") == base, F.col("class"))).alias("first_class"),
        F.max(F.when(F.col("year") == end, F.col("class"))).alias("last_class"))
    return out.where(F.col("_n") == end - base + 1).select("pin", "first_class", "last_class")


def project_year_panel(panel: DataFrame, keys: DataFrame) -> DataFrame:
    """Project-year sums, mean TIF membership, status and land-use label."""
    df = with_keypin(panel, keys)
    n = F.count(F.lit(1))
    out = df.groupBy("year", "keypin").agg(
        n.alias("pins"), F.sum("fmv").alias("fmv"), F.sum("exe_abate").alias("exe_abate"),
        F.sum("av_mailed").alias("av_mailed"), F.sum("av_clerk").alias("av_clerk"),
        F.avg("in_tif").alias("in_tif_mean"),
        F.max("incentive").alias("_inc"),
        F.count_if(F.col("prop_type") == "Commercial").alias("_com"),
        F.count_if(F.col("prop_type") == "Industrial").alias("_ind"),
        F.count_if(F.col("land_use") == "Land").alias("_land"))
    land_use = (F.when(F.col("_com") > 0, F.lit("Commercial"))
                .when(F.col("_ind") > 0, F.lit("Industrial"))
                .when(F.col("_land") > 0.8 * F.col("pins"), F.lit("Land"))
                .otherwise(F.lit("Other")))
    return out.select("year", "keypin", "pins", "fmv", "exe_abate", "av_mailed", "av_clerk", "in_tif_mean",
                      F.when(F.col("_inc") == 1, F.lit("Incentive")).otherwise(F.lit("Non-Incentive")).alias("status"),
                      land_use.alias("land_use"))


def project_growth(pyp: DataFrame, base: int = RULES.growth_base, end: int = RULES.growth_end) -> DataFrame:
    """Growth of complete projects (a row in every year of the span) relative to the base year."""
    span = pyp.where(F.col("year").between(base, end))
    per = span.groupBy("keypin").agg(
        F.count_distinct("year").alias("_n"),
        F.max(F.when(F.col("year") == base, F.col("fmv"))).alias("_base"),
        F.max(F.when(F.col("year") == end, F.col("fmv"))).alias("_end"))
    complete = per.where(F.col("_n") == end - base + 1)
    df = span.join(complete, "keypin")
    return df.select("keypin", "year", "fmv",
                     F.when(F.col("_base") != 0, safe_div("fmv", "_base")).alias("fmv_index"),
                     (F.col("_end") - F.col("_base")).alias("fmv_change"))


def winsorize(df: DataFrame, value: str, by: list[str], lo: float, hi: float, out: str) -> DataFrame:
    """Clamp ``value`` to per-group exact quantiles [q_lo, q_hi]; NULL stays NULL.

    The input is materialised once in the checkpoint folder: the quantile sort
    samples it, sorts it and the clamp joins back to it, and each of those
    would otherwise recompute the whole upstream plan.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    q = exact_quantiles(df, value, [lo, hi], by=by, names=["_qlo", "_qhi"])
    v = F.col(value)
    clamped = F.when(v.isNull(), F.lit(None)).when(v < F.col("_qlo"), F.col("_qlo")) \
        .when(v > F.col("_qhi"), F.col("_qhi")).otherwise(v)
    return df.join(q.drop("n"), by, "left").withColumn(out, clamped.cast("double")).drop("_qlo", "_qhi")


def winsorized_growth(growth: DataFrame, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    return winsorize(growth, "fmv_index", ["year"], lo, hi, "fmv_index_w").select(
        "keypin", "year", "fmv_index", "fmv_index_w")


def exempt_screen(pyp: DataFrame, base: int = RULES.growth_base, end: int = RULES.growth_end) -> DataFrame:
    fmv = F.col("fmv")
    per = pyp.groupBy("keypin").agg(
        F.count_if((F.col("year") == base) & (fmv > 0)).alias("_b"),
        F.count_if((F.col("year") == end) & (fmv > 0)).alias("_e"))
    df = pyp.join(per, "keypin")
    flag = F.when(fmv == 0, F.lit("zero")).when((fmv > 0) & (fmv < 100), F.lit("under_100"))
    dropped = bool_int((F.col("_b") == 0) | (F.col("_e") == 0))
    return df.select("keypin", "year", "fmv", flag.alias("flag"), dropped.alias("dropped"))


def group_growth_index(panel: DataFrame) -> DataFrame:
    """Yearly incentive/non-incentive group FMV and parcel counts indexed to the group's first year."""
    lo, hi = RULES.cohort_range
    df = panel.where(F.col("class_num").between(lo, hi))
    grp = F.when(F.col("incentive") == 1, F.lit("Incentive")).otherwise(F.lit("Non-Incentive"))
    out = df.groupBy(grp.alias("grp"), "year").agg(sum0d("fmv").alias("fmv"), F.count(F.lit(1)).alias("pins"))
    first = out.groupBy("grp").agg(F.min_by(F.struct("fmv", "pins"), "year").alias("_f"))
    res = out.join(first, "grp")
    return res.select("grp", "year", "fmv", "pins",
                      F.when(F.col("_f.fmv") != 0, safe_div("fmv", "_f.fmv")).alias("fmv_index"),
                      F.when(F.col("_f.pins") != 0, safe_div("pins", "_f.pins")).alias("pins_index"))


def complete_histories(panel: DataFrame, base: int, end: int) -> DataFrame:
    """Labels of the pins with a row in every year of the span, judged on the span alone.

    Each year sets a bit, so completeness and labels come from one aggregation.
    """
    years = F.bit_or(F.expr(f"shiftleft(1L, year - {base})"))
    rows = panel.where(F.col("year").between(base, end))
    return trajectory_labels(rows, years.alias("_years")).where(F.col("_years") == (1 << end - base + 1) - 1).drop("_years")


def balanced_growth_index(panel: DataFrame, base: int = RULES.growth_base, end: int = RULES.growth_end) -> DataFrame:
    """Yearly pins and FMV of parcels present in every year, by current labels and by history, indexed to the first year.

    Histories are also given per single label, the other one reading 'All'.
    """
    rows = panel.where(F.col("year").between(base, end)).join(complete_histories(panel, base, end), "pin")
    status = F.when(F.col("incentive") == 1, F.lit("Incentive")).otherwise(F.lit("Non-Incentive"))
    every, use, inc = F.lit("All"), F.col("landuse_change"), F.col("incent_change")
    labels = F.array(*[F.struct(F.lit(g).alias("grouping"), a.alias("land_use"), b.alias("incentive")) for g, a, b in (
        ("current", F.coalesce("land_use", F.lit("Other")), status), ("history", use, inc), ("history", use, every), ("history", every, inc))])
    by = ["grouping", "land_use", "incentive"]
    sums = rows.select("year", "fmv", F.explode(labels).alias("_l")).groupBy("_l", "year").agg(
        F.count("*").alias("pins"), sum0d("fmv").alias("fmv")).select("_l.*", "year", "pins", "fmv")
    first = sums.groupBy(*by).agg(F.min_by(F.struct("pins", "fmv"), "year").alias("_f"))
    return sums.join(first, by).select(*by, "year", "pins", "fmv", *[
        F.when(F.col(f"_f.{c}") != 0, safe_div(c, f"_f.{c}")).alias(f"{c}_index") for c in ("pins", "fmv")])


def value_trends(panel: DataFrame) -> DataFrame:
    """FMV, AV and parcel counts per (year, land use) and per year in one grouping-sets pass."""
    g = panel.rollup("year", "land_use").agg(
        F.sum("fmv").alias("fmv"), F.sum("av_clerk").alias("av"), F.count(F.lit(1)).alias("pins"),
        F.grouping_id().alias("_gid"))
    g = g.where(F.col("year").isNotNull() & (F.col("_gid") < 3))
    return g.select("year", "land_use", (F.col("_gid") == 1).cast("int").alias("is_total"), "fmv", "av", "pins")


def block_label_panel(panel: DataFrame) -> DataFrame:
    """Per (year, block): parcels, FMV, joined land-use and status label sets and a TIF label."""
    df = panel.withColumn("block", F.substring("pin", 1, 7)).withColumn(
        "_status", F.when(F.col("incentive") == 1, F.lit("Incentive")).otherwise(F.lit("Non-Incentive")))
    out = df.groupBy("year", "block").agg(
        F.count(F.lit(1)).alias("pins"), F.sum("fmv").alias("fmv"),
        F.collect_set("land_use").alias("_lu"), F.collect_set("_status").alias("_st"),
        F.count_if(F.col("in_tif") == 1).alias("_tif"))
    lu = sorted_joined("_lu")
    st = sorted_joined("_st")
    tif = (F.when(F.col("_tif") == F.col("pins"), F.lit("In TIF"))
           .when(F.col("_tif") == 0, F.lit("Not in TIF")).otherwise(F.lit("Partly in TIF")))
    return out.select("year", "block", "pins", "fmv", lu.alias("land_uses"),
                      F.when(F.size(F.array_distinct("_lu")) > 1, F.lit("Multi Land Uses")).otherwise(lu).alias("land_use_label"),
                      st.alias("statuses"), tif.alias("tif_label"))
