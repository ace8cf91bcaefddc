"""Column expressions used across operators.

Every helper returns a ``Column`` built from JVM-side functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import RULES

__all__ = [
    "col_of", "class_num", "in_ranges", "between_range", "flag", "is_incentive", "is_residential",
    "is_class2", "prop_type", "class_group", "normalize_pin", "strip_dashes", "first_class",
    "slugify", "safe_div", "finite", "row_sum", "concat_na", "trim_ws", "is_blank", "blank_to_null",
    "sorted_joined", "bool_int", "recode", "format_measure",
]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_num(c="class") -> Column:
    """The class as an integer when it is all digits, else NULL ('EX', 'RR', NULL)."""
    c = col_of(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def between_range(c, lo: int, hi: int) -> Column:
    c = col_of(c)
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def in_ranges(c, ranges) -> Column:
    """Membership in a union of inclusive integer ranges; NULL input gives False.

    For a column name the test is built as one SQL expression, which keeps the
    plan identical while avoiding one client call per range.
    """
    if isinstance(c, str):
        name = f"`{c}`"
        terms = " OR ".join(f"({name} BETWEEN {lo} AND {hi})" for lo, hi in ranges)
        return F.expr(f"coalesce({terms}, false)")
    c = col_of(c)
    cond = reduce(lambda a, b: a | b, [between_range(c, lo, hi) for lo, hi in ranges])
    return F.coalesce(cond, F.lit(False))


def bool_int(cond: Column) -> Column:
    """A boolean as 0/1 with NULL read as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def flag(c, lo: int, hi: int) -> Column:
    return bool_int(between_range(c, lo, hi))


def is_incentive(cn="class_num") -> Column:
    lo, hi = RULES.incentive_range
    return flag(cn, lo, hi)


def is_residential(cn="class_num") -> Column:
    lo, hi = RULES.residential_range
    return flag(cn, lo, hi)


def is_class2(cn="class_num") -> Column:
    lo, hi = RULES.class2_range
    return flag(cn, lo, hi)


def prop_type(cn="class_num") -> Column:
    return (F.when(in_ranges(cn, RULES.commercial), F.lit("Commercial"))
            .when(in_ranges(cn, RULES.industrial), F.lit("Industrial")))


def class_group(cls="class", cn="class_num") -> Column:
    """5A/8A commercial, 5B/8B industrial, 7A below 742, 7B from 742, else the first character."""
    commercial = in_ranges(cn, RULES.commercial)
    industrial = in_ranges(cn, RULES.industrial)
    cls, cn = col_of(cls), col_of(cn)
    first = F.substring(cls, 1, 1)
    five_or_eight = first.isin("5", "8") & cn.isNotNull()
    return (F.when(five_or_eight & commercial, F.concat(first, F.lit("A")))
            .when(five_or_eight & industrial, F.concat(first, F.lit("B")))
            .when((first == "7") & cn.isNotNull() & (cn < 742), F.lit("7A"))
            .when((first == "7") & cn.isNotNull() & (cn >= 742), F.lit("7B"))
            .otherwise(first))


def strip_dashes(c) -> Column:
    return F.regexp_replace(col_of(c), "-", "")


def normalize_pin(c, width: int = 14) -> Column:
    """Digits only, left-padded with zeros when shorter (never truncated); '' becomes NULL."""
    digits = F.regexp_replace(col_of(c), "[^0-9]", "")
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    return F.when(F.length(digits) > 0, padded)


def first_class(c) -> Column:
    """First four characters of a class list with '-' and ',' removed ('6-63, 5-93' -> '663')."""
    return F.regexp_replace(F.substring(col_of(c), 1, 4), "[-,]", "")


def slugify(c) -> Column:
    lowered = F.lower(col_of(c))
    dashed = F.regexp_replace(lowered, "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, "^-+|-+$", "")


def finite(c) -> Column:
    """NaN and +/-Infinity become NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def safe_div(a, b) -> Column:
    """a / b, NULL when either is NULL or b is zero (ANSI division would raise)."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def row_sum(cols) -> Column:
    """Sum across columns; NULL if any input is NULL."""
    return reduce(add, [col_of(c) for c in cols])


def concat_na(*cols, sep: str = " - ") -> Column:
    """Concatenate with NULL written as 'NA'."""
    return F.concat_ws(sep, *[F.coalesce(col_of(c).cast("string"), F.lit("NA")) for c in cols])


def trim_ws(c) -> Column:
    """Trim all white space (spaces, tabs, new lines) at both ends."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    c = col_of(c)
    return c.isNull() | (trim_ws(c) == "")


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(~is_blank(c), c)


def sorted_joined(array_col, sep: str = ", ") -> Column:
    """A sorted distinct array joined into text, NULL when empty."""
    arr = F.array_sort(F.array_distinct(col_of(array_col)))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def recode(c, mapping: dict[str, str], levels=None) -> Column:
    """Relabel values by ``mapping`` (others keep their value); outside ``levels`` the result is NULL.

    The mapping becomes one literal map looked up per row, so any number of
    labels stays a single expression.
    """
    c = col_of(c)
    if mapping:
        lookup = F.create_map(*[F.lit(x) for k, v in mapping.items() for x in (k, v)])
        c = F.coalesce(F.try_element_at(lookup, c), c)
    if levels is not None:
        c = F.when(c.isin(*levels), c)
    return c


def format_measure(c, kind: str) -> Column:
    """A number as a label: ``dollars_b`` gives '$1.2B', ``count`` '1,234', ``percent`` '12.34%'.

    ``percent`` expects a fraction (0.1234). NULL stays NULL.
    """
    c = col_of(c).cast("double")
    if kind == "dollars_b":
        text = F.format_number(c / F.lit(1e9), 1)
        return F.when(c < 0, F.concat(F.lit("-$"), F.regexp_replace(text, "^-", ""), F.lit("B"))).otherwise(
            F.concat(F.lit("$"), text, F.lit("B")))
    if kind == "count":
        return F.format_number(F.bround(c, 0), 0)
    if kind == "percent":
        return F.concat(F.format_number(c * F.lit(100.0), 2), F.lit("%"))
    raise ValueError(f"unknown measure kind: {kind}")
