"""Relational building blocks shared by the domain operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import col_of

# Largest dimension broadcast to every task. Dimension tables here are keyed by
# tax code and year or by class and year; past this bound the join falls back
# to a shuffle join planned by Spark.
BROADCAST_ROW_LIMIT = 2_000_000


_SIZE_CHECKS: dict[tuple[str, int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap; a larger
    side is returned unhinted and joined by shuffle. The outcome is remembered
    per application and plan, so a dimension reused by several jobs is counted once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def distinct_parcels(parcel_years: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (year, pin).

    Rows sharing (pin, year) are exact copies, so ``distinct()`` over the pruned
    columns leaves one row per key. It plans as a hash aggregate with map-side
    de-duplication (a key-only ``dropDuplicates`` would carry the other columns
    through ``first`` and fall back to a sort-based aggregate). Pruning to
    ``columns`` first keeps the shuffle narrow.
    """
    df = parcel_years
    if columns is not None:
        keep = list(dict.fromkeys(["year", "pin", *columns]))
        df = df.select(*keep)
    return df.distinct()


def latest_by(group: Sequence[str], order: Sequence[Column], fields: Sequence[str]) -> list[Column]:
    """Aggregates taking ``fields`` from the row with the greatest ``order`` struct per group.

    All fields come from the same row because one ``max_by`` picks one struct.
    """
    pick = F.max_by(F.struct(*[F.col(f) for f in fields]), F.struct(*order)).alias("_latest")
    return [pick]


def unpack(df: DataFrame, struct_col: str = "_latest") -> DataFrame:
    return df.select("*", f"{struct_col}.*").drop(struct_col)


def nulls_first_desc(c) -> Column:
    """Order key for a max-based pick where NULL wins ties and otherwise the greatest value."""
    c = col_of(c)
    return F.struct(c.isNull(), c)


def count_distinct_with_null(c) -> Column:
    """Distinct count in which NULL counts as one value."""
    return F.count_distinct(F.struct(col_of(c)))


def sum0(c) -> Column:
    """Sum skipping NULLs, 0 when nothing is left."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0))


def sum0d(c) -> Column:
    return F.coalesce(F.sum(col_of(c)).cast("double"), F.lit(0.0))


def global_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``_grank``, each row's 1-based position in ``order`` over the whole frame.

    The frame is range-partitioned and sorted; a row's position is the number of
    rows in earlier partitions plus its place inside its own partition. The
    sorted frame is checkpointed so both uses see the same partitioning, and
    no partition or group is ever gathered into a single task.
    """
    from ..session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_pid", F.shiftright("_mid", 33))
               .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
               .drop("_mid")
               .checkpoint(eager=True))
    # One row per partition: the window below runs over the partition count only.
    offsets = (ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
               .withColumn("_off", F.sum("_cnt").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_pid", F.coalesce("_off", F.lit(0)).alias("_off")))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn("_grank", F.col("_off") + F.col("_local") + 1)
            .drop("_pid", "_local", "_off"))


def running_total(placed: DataFrame, value: Column, name: str, run_rows: int = 100_000) -> DataFrame:
    """Add the sum of ``value`` over all rows up to each one, in the order of ``_grank`` from ``global_positions``.

    Rows are summed within runs of ``run_rows`` positions; only one row per run goes through a single window.
    """
    rows = placed.withColumns({"_value": value, "_run": F.floor(F.col("_grank") / run_rows)})
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("_run").agg(F.sum("_value").alias("_sum")).select("_run", F.sum("_sum").over(earlier).alias("_before"))
    inside = F.sum("_value").over(Window.partitionBy("_run").orderBy("_grank"))
    return rows.withColumn("_inside", inside).join(before, "_run").withColumn(
        name, F.col("_inside") + F.coalesce("_before", F.lit(0))).drop("_value", "_run", "_inside", "_before")


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Row number inside each ``by`` group under ``order``, without a per-group window.

    Groups are contiguous in the global order, so a row's rank is its global
    position minus its group's first position plus one.
    """
    by = list(by)
    pos = global_positions(df, [*[F.col(c).asc_nulls_first() for c in by], *order])
    if not by:
        return pos.withColumn(name, F.col("_grank").cast("int")).drop("_grank")
    starts = pos.groupBy(*by).agg(F.min("_grank").alias("_start")).select(
        *[F.col(c).alias(f"_by_{i}") for i, c in enumerate(by)], "_start")
    cond = None
    for i, c in enumerate(by):
        term = F.col(c).eqNullSafe(F.col(f"_by_{i}"))
        cond = term if cond is None else (cond & term)
    joined = pos.join(starts, cond)
    return joined.select(*df.columns, (F.col("_grank") - F.col("_start") + 1).cast("int").alias(name))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``1 + p*(n-1)``.

    Distributed without gathering any group into one task: values get global
    positions from a range-partitioned sort (``global_positions``), and only the
    two order statistics around each quantile position are joined back.
    Returns one row per group with ``n`` and one column per probability; a
    group without non-null values has no row.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    base = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not by:
        base = base.withColumn("_all", F.lit(1))
        by = ["_all"]
    ranked = global_positions(base, [*[F.col(c) for c in by], F.col("_v")])
    groups = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("_grank").alias("_start"))
    prob_rows = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p"))
                          for i, p in enumerate(probs)])
    need = (groups.select(*by, "n", "_start", F.explode(prob_rows).alias("_q"))
            .select(*by, "n", "_start", "_q._i", "_q._p")
            .withColumn("_h", 1 + F.col("_p") * (F.col("n") - 1))
            .withColumn("_lo", F.floor("_h").cast("long"))
            .withColumn("_hi", F.ceil("_h").cast("long")))
    wanted = (need.select(*by, "_start", F.explode(F.array("_lo", "_hi")).alias("_r"))
              .distinct()
              .withColumn("_grank", F.col("_start") + F.col("_r") - 1))
    picked = ranked.join(wanted, [*by, "_grank"]).select(*by, "_r", "_v")
    lo_v = picked.withColumnsRenamed({"_r": "_lo", "_v": "_vlo"})
    hi_v = picked.withColumnsRenamed({"_r": "_hi", "_v": "_vhi"})
    interp = (need.join(lo_v, [*by, "_lo"]).join(hi_v, [*by, "_hi"])
              .withColumn("_q", F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))))
    wide = interp.groupBy(*by, "n").pivot("_i", list(range(len(probs)))).agg(F.first("_q"))
    wide = wide.withColumnsRenamed({str(i): nm for i, nm in enumerate(names)})
    return wide.drop("_all") if "_all" in wide.columns else wide
