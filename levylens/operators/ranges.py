"""Parcels named by ranges: range notes in worksheets and ordered range rules.

Neither compares every parcel with every range. Worksheet ranges lie within one
block and join on it; rule ranges are laid over one sorted list of parcels and
bounds, in which each becomes a pair of whole numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import normalize_pin
from .common import global_positions, running_total
from .projects import worksheet_rows


def worksheet_ranges(valuation_sheets: DataFrame) -> DataFrame:
    """``keypin``, ``tax_year`` and the inclusive bounds ``lo`` and ``hi`` of ranges like 'X THRU 006'.

    A range is a full parcel number, THRU and one to three digits: a parcel number in the
    same block. It runs to the last unit of that parcel, or from its first unit
    when it lies below the full number. Any other use of THRU gives no range.
    """
    tokens = F.filter(F.split("pin_list", r"[,\s]+"), lambda x: x != "")
    df = worksheet_rows(valuation_sheets).select(normalize_pin("key_pin").alias("keypin"), "tax_year", tokens.alias("t"))
    triples = F.transform(F.filter(F.sequence(F.lit(1), F.size("t")), lambda i: i <= F.size("t") - 2), lambda i: F.struct(
        F.regexp_replace(F.get("t", i - 1), "-", "").alias("pin"), F.lower(F.get("t", i)).alias("word"), F.get("t", i + 1).alias("end")))
    ranges = df.where(F.col("keypin").rlike("^[0-9]{14}$")).select("keypin", "tax_year", F.explode(triples).alias("r")).where(
        F.col("r.pin").rlike("^[0-9]{14}$") & (F.col("r.word") == "thru") & F.col("r.end").rlike("^[0-9]{1,3}$"))
    pin, block, number = F.col("r.pin"), F.substring("r.pin", 1, 7), F.lpad("r.end", 3, "0")
    below = number < F.substring("r.pin", 8, 3)
    return ranges.select("keypin", "tax_year", block.alias("block"),
                         F.when(below, F.concat(block, number, F.lit("0000"))).otherwise(pin).alias("lo"),
                         F.when(below, pin).otherwise(F.concat(block, number, F.lit("9999"))).alias("hi")).distinct()


def worksheet_range_members(valuation_sheets: DataFrame, parcel_universe: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Existing parcels that worksheets name through a range, and whether the crosswalk lacks them."""
    pins = parcel_universe.select("pin", F.substring("pin", 1, 7).alias("block"))
    found = worksheet_ranges(valuation_sheets).join(pins, "block").where("pin between lo and hi").select(
        "keypin", "pin", "tax_year").distinct()
    known = xwalk.select("keypin", "pin", "tax_year", F.lit(0).alias("_new"))
    return found.join(known, ["keypin", "pin", "tax_year"], "left").select(
        "keypin", "pin", "tax_year", F.coalesce("_new", F.lit(1)).alias("is_new"))


def _stretches(pins: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the stretches between rule bounds, in text order.

    Returns the pins with their stretch, and the rules with the ``first`` and ``last`` stretch they cover.
    """
    marked = rules.withColumn("_rule", F.monotonically_increasing_id()).select(
        "_rule", "rule_no", "label", F.explode(F.array(
            F.struct(F.col("lo").alias("text"), F.lit(0).alias("kind")), F.struct(F.col("hi").alias("text"), F.lit(2).alias("kind")))).alias("b"))
    # A lower bound stands before an equal pin, an upper bound behind it.
    both = marked.select("b.text", "b.kind", "rule_no", "label", "_rule").unionByName(
        pins.select(F.col("pin").alias("text"), F.lit(1).alias("kind")), allowMissingColumns=True)
    placed = global_positions(both, [F.col("text"), F.col("kind")])
    numbered = running_total(placed, (F.col("kind") != 1).cast("long"), "stretch")
    covered = numbered.where("kind != 1").groupBy("_rule", "rule_no", "label").agg(
        F.min("stretch").alias("first"), (F.max("stretch") - 1).alias("last"))
    return numbered.where("kind = 1").select(F.col("text").alias("pin"), "stretch"), covered


def first_range_rule(pins: DataFrame, rules: DataFrame) -> DataFrame:
    """``pin``, ``rule_no`` and ``label`` of the earliest rule whose inclusive text range holds the pin.

    Rules may overlap in any way. Each covers whole blocks of 1, 2, 4, ... stretches, at most two of
    a size; a stretch looks up its one block of each size. So overlapping rules become one rule per stretch
    by equality joins alone, however many rules there are.
    """
    placed, covered = _stretches(pins, rules)
    sizes = F.sequence(F.lit(0), F.lit(max(1, (2 * rules.count()).bit_length())))
    width = F.expr("shiftleft(1L, level)")
    low, high = F.ceil(F.col("first") / width), F.floor((F.col("last") + 1) / width) - 1
    ends = covered.withColumn("level", F.explode(sizes)).withColumns({"low": low, "high": high}).where("low <= high")
    blocks = ends.withColumn("block", F.explode(F.array_compact(F.array(
        F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 0, F.col("high"))))))
    best = blocks.groupBy("level", "block").agg(F.min(F.struct("rule_no", "label")).alias("rule"))
    stretches = placed.select("stretch").distinct().withColumn("level", F.explode(sizes)).withColumn(
        "block", F.floor(F.col("stretch") / width))
    winners = stretches.join(best, ["level", "block"]).groupBy("stretch").agg(F.min("rule").alias("rule"))
    return placed.join(winners, "stretch").select("pin", "rule.rule_no", "rule.label")
