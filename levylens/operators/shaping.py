"""Table-shaping operators: exclusions, clean-up of headers and sentinels, frequency
tables, several grains in one pass, group shares and change indices.

Each is a plain DataFrame transformation, so it composes with the domain
operators and Catalyst plans it with them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import safe_div

# Municipalities lying mostly in neighbouring counties; county-wide totals
# leave them out because only a sliver of their base is in this county.
BORDER_PLACES = (
    "Frankfort", "Homer Glen", "Oak Brook", "East Dundee", "University Park",
    "Bensenville", "Hinsdale", "Roselle", "Deer Park", "Deerfield",
)

# Agency numbers of districts straddling the county line, left out of
# county-wide totals for the same reason.
CROSS_COUNTY_AGENCIES = (
    "030440000", "030585000", "030890000", "030320000", "031280000",
    "030080000", "030560000", "031120000", "030280000", "030340000",
    "030150000", "030050000", "030180000", "030500000", "031210000",
)

# Text values read as missing in hand-kept sheets.
MISSING_TEXT = ("n/a", "N/A", "NA")


def exclude_places(df: DataFrame, place_col: str | None = "place", agency_col: str | None = None,
                   places: Sequence[str] = BORDER_PLACES,
                   agencies: Sequence[str] = CROSS_COUNTY_AGENCIES) -> DataFrame:
    """Drop rows whose place or agency is listed; rows with a NULL place or agency are kept."""
    out = df
    if place_col:
        out = out.where(~F.coalesce(F.col(place_col).isin(*places), F.lit(False)))
    if agency_col:
        out = out.where(~F.coalesce(F.col(agency_col).isin(*agencies), F.lit(False)))
    return out


def sentinel_to_null(df: DataFrame, columns: Sequence[str], values: Sequence = MISSING_TEXT,
                     zero_as_null: Sequence[str] = ()) -> DataFrame:
    """Set listed sentinel values to NULL in ``columns`` (text compared after trimming),
    and zeros to NULL in the numeric ``zero_as_null`` columns (an unset level of assessment)."""
    types = dict(df.dtypes)
    repl: dict[str, Column] = {}
    for c in columns:
        if types[c] == "string":
            repl[c] = F.when(~F.coalesce(F.trim(F.col(c)).isin(*[str(v) for v in values]), F.lit(False)), F.col(c))
        else:
            nums = [v for v in values if isinstance(v, (int, float))]
            if nums:
                repl[c] = F.when(~F.coalesce(F.col(c).isin(*nums), F.lit(False)), F.col(c))
    for c in zero_as_null:
        repl[c] = F.when(F.col(c) != 0, F.col(c))
    return df.withColumns(repl) if repl else df


def snake_name(name: str) -> str:
    """Lower-case header with runs of other characters turned into single underscores."""
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


def clean_names(df: DataFrame) -> DataFrame:
    """Unique snake_case headers; columns with an empty or placeholder header are dropped.

    Placeholders are headers a spreadsheet reader invents for unnamed cells
    ('', '...3', '_c4'). Repeated names get '_2', '_3' in order.
    """
    kept, seen = [], {}
    for name in df.columns:
        base = snake_name(name)
        if not base or re.fullmatch(r"(\.{3}|_c)\d+", name.strip()):
            continue
        seen[base] = seen.get(base, 0) + 1
        new = base if seen[base] == 1 else f"{base}_{seen[base]}"
        kept.append(F.col(f"`{name}`").alias(new))
    return df.select(*kept)


def frequency(df: DataFrame, a: str, b: str | None = None, wide: bool = False,
              b_values: Sequence | None = None) -> DataFrame:
    """One- or two-way counts with NULL omitted, as (a[, b], n).

    ``wide`` pivots the second variable into columns (``b_values`` names them;
    without it Spark finds the distinct values first).
    """
    cols = [a] if b is None else [a, b]
    base = df.select(*cols).dropna()
    if b is None or not wide:
        return base.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    piv = base.groupBy(a).pivot(b, list(b_values) if b_values is not None else None).agg(F.count(F.lit(1)))
    return piv.na.fill(0)


def multi_grain(df: DataFrame, grains: Sequence[Sequence[str]], aggs: Sequence[Column],
                grain_col: str = "grain") -> DataFrame:
    """The same measures at several grains in one pass (grouping sets).

    Rows carry every grain column (NULL where that column is not part of the
    row's grain) and ``grain_col``, the grain's columns joined by '+' ('all'
    for the overall total). Partial aggregation runs before the single shuffle.
    """
    cols = list(dict.fromkeys(c for g in grains for c in g))
    sets = [[F.col(c) for c in g] for g in grains]
    out = df.groupingSets(sets, *cols).agg(*aggs, F.grouping_id(*cols).alias("_gid")) if cols else df.agg(*aggs)
    if not cols:
        return out.withColumn(grain_col, F.lit("all"))
    label = None
    n = len(cols)
    for g in grains:
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in g)
        text = "+".join(g) if g else "all"
        label = F.when(F.col("_gid") == gid, F.lit(text)) if label is None else label.when(
            F.col("_gid") == gid, F.lit(text))
    return out.withColumn(grain_col, label).drop("_gid")


def with_group_stat(df: DataFrame, by: Sequence[str], agg: Column, name: str) -> DataFrame:
    """Attach a group aggregate to each row, computed by a grouped aggregation joined back.

    Unlike a window over ``by``, a hot group is aggregated partially on every
    task before the shuffle, and the join back can be split by adaptive
    execution, so no group is gathered into one task.
    """
    by = list(by)
    stats = df.groupBy(*by).agg(agg.alias(name))
    cond = None
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(by)]
    stats = stats.select(*keys, name)
    for i, c in enumerate(by):
        term = df[c].eqNullSafe(F.col(f"_k{i}"))
        cond = term if cond is None else cond & term
    return df.join(stats, cond, "left").drop(*[f"_k{i}" for i in range(len(by))])


def share_of_group(df: DataFrame, value: str, by: Sequence[str], name: str = "share") -> DataFrame:
    """Each row's ``value`` over its group total (NULL for a zero or NULL total)."""
    out = with_group_stat(df, by, F.sum(value), "_group_total")
    return out.withColumn(name, safe_div(value, "_group_total")).drop("_group_total")


def previous_observed(df: DataFrame, value: str, by: Sequence[str], order: str, name: str | None = None) -> DataFrame:
    """The previous observed row's ``value`` within ``by`` (across gaps in ``order``).

    For histories of bounded length, such as one parcel's tax years; each
    history is ordered inside one task.
    """
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(name or f"prev_{value}", F.lag(value).over(w))


def change_index(df: DataFrame, value: str, by: Sequence[str], order: str, name: str = "change_no") -> DataFrame:
    """Running count of first rows and value changes in order: 1 on the first row, +1 at each change.

    NULL compares equal to NULL. Meant for bounded histories like
    ``previous_observed``.
    """
    w = Window.partitionBy(*by).orderBy(order)
    prev = F.lag(value).over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~prev.eqNullSafe(F.col(value))
    step = df.withColumn("_chg", changed.cast("int"))
    return step.withColumn(name, F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_chg")


def profile_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Level counts of categorical columns in long form: (column, level, n), NULL kept as a level."""
    parts = [df.groupBy(F.col(c).cast(T.StringType()).alias("level")).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(c).alias("column"), "level", "n") for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
