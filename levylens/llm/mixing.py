"""Interleave sources at target weights with proportionally fair (Pfair) scheduling.

Time is counted in blocks of documents. With ``p`` of a cycle's ``n`` blocks, a source may
start its block ``m`` at ``m * n / p`` and must have finished it by ``(m + 1) * n / p``.
Of the blocks that may start, the one with the earliest deadline goes first. This keeps every
source within less than one block of its share at every point of the mixed order.

Nothing is dropped or repeated. A source that runs out leaves its share to the others, in
proportion to their weights. All cycles between two such ends are alike, so one
small plan per stretch places any number of documents by arithmetic.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from ..session import checkpoint_root

SLICES = 4096  # hash ranges that a source is cut into, so that no source is numbered in one task
BITS_BELOW_SLICE = 64 - (SLICES - 1).bit_length()

MOST_SOURCES = 1000  # a plan has a row per source and grows with the square of their number

PLAN = "array<struct<stream: string, parts: int, runs: array<struct<cycle: long, start: long, size: int, slots: array<int>>>>>"


def interleave(parts: list[int]) -> list[list[int]]:
    """The slot of each block of each source in a cycle of ``sum(parts)`` blocks, earliest deadline first."""
    size = sum(parts)
    waiting = sorted((m * size // p, -(-(m + 1) * size // p), i, m) for i, p in enumerate(parts) for m in range(p))
    slots, ready, k = [[0] * p for p in parts], [], 0
    for now in range(size):
        while k < size and waiting[k][0] <= now:
            heapq.heappush(ready, waiting[k][1:])
            k += 1
        _, i, m = heapq.heappop(ready)
        slots[i][m] = now
    return slots


def plan_cycles(blocks: list[int], parts: list[int]) -> list[dict]:
    """Per source, its parts of a cycle and the stretches of equal cycles: first cycle, first block, size and slots.

    ``blocks`` are the blocks that each source has. A source's last cycle may hold fewer than its parts.
    """
    ends = {b // p + k for b, p in zip(blocks, parts) for k in (0, 1)}
    plan = [{"stream": i, "parts": p, "runs": []} for i, p in enumerate(parts)]
    for cycle in sorted({0, *ends}):
        left = [max(0, min(p, b - cycle * p)) for b, p in zip(blocks, parts)]
        start = sum(min(b, cycle * p) for b, p in zip(blocks, parts))
        for row, slots in zip(plan, interleave(left)):
            row["runs"].append({"cycle": cycle, "start": start, "size": sum(left), "slots": slots})
    return plan


def source_parts(sources: list[str | None], weights: Mapping[str, int], rest: int) -> list[int]:
    """Whole parts of a cycle for each source: those without a weight share ``rest`` equally."""
    others = sum(s not in weights for s in sources) or 1
    parts = [weights[s] * others if s in weights else rest for s in sources]
    if min(parts, default=0) < 0:
        raise ValueError("weights must not be negative")
    common = math.gcd(*parts) or 1
    return [p // common for p in parts]


def plan_sources(blocks: dict[str | None, int], weights: Mapping[str, int], rest: int) -> list[dict]:
    """The plan of all sources; those of weight 0 follow when all others have ended, at equal shares."""
    parts = dict(zip(blocks, source_parts(list(blocks), weights, rest)))
    plan, done = [], 0
    for names, share in (([s for s in parts if parts[s]], parts), ([s for s in parts if not parts[s]], dict.fromkeys(parts, 1))):
        for row in plan_cycles([blocks[s] for s in names], [share[s] for s in names]):
            runs = [r | {"start": r["start"] + done} for r in row["runs"]]
            plan.append(row | {"stream": stream_name(names[row["stream"]]), "runs": runs})
        done += sum(blocks[s] for s in names)
    return plan


def stream_name(source: str | None) -> str:
    return "" if source is None else f"={source}"


def mixed_order(docs: DataFrame, weights: Mapping[str, int], rest: int, block_rows: int = 1) -> DataFrame:
    """Add ``block``, the place of each document's block in the mixed order, and ``place`` inside it.

    ``weights`` gives parts of a cycle to named sources. The others, null included, get equal shares of ``rest``
    parts; each is scheduled on its own. Sources of weight 0 come last. Within a source, documents go in the order of a hash of their
    id, so the order doesn't depend on how the table is stored. Repeated rows get places of their own.
    More than ``MOST_SOURCES`` sources are an error: group them first.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.withColumns({
        "stream": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "hash": F.xxhash64(F.lit("mix"), "doc_id"),
    }).withColumn("slice", F.shiftrightunsigned("hash", BITS_BELOW_SLICE))
    earlier = Window.partitionBy("stream").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("stream", "source", "slice").agg(F.count("*").alias("n")).checkpoint()
    before = counts.select("stream", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    have = counts.groupBy("source").agg(F.sum("n").alias("n")).orderBy("source").limit(MOST_SOURCES + 1).collect()
    if len(have) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    plan = plan_sources({r.source: -(-r.n // block_rows) for r in have}, weights, rest)
    plans = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), PLAN)))
    nth = F.row_number().over(Window.partitionBy("stream", "slice").orderBy("hash", "doc_id")) - 1
    run = F.element_at(F.filter("runs", lambda r: r["cycle"] <= F.col("cycle")), -1)
    return (rows.withColumn("nth", nth)
            .join(bounded_broadcast(before), ["stream", "slice"]).join(F.broadcast(plans), "stream")  # at most MOST_SOURCES plans
            .withColumn("nth", F.col("nth") + F.col("before"))
            .withColumn("number", F.expr(f"nth div {block_rows}"))
            .withColumn("cycle", F.expr("number div parts"))
            .withColumn("run", run)
            .select(*docs.columns,
                    (F.col("run.start") + (F.col("cycle") - F.col("run.cycle")) * F.col("run.size")
                     + F.get("run.slots", (F.col("number") % F.col("parts")).cast("int"))).alias("block"),
                    (F.col("nth") % block_rows).alias("place")))


def mix(docs: DataFrame, weights: Mapping[str, int], rest: int, block_rows: int = 1) -> DataFrame:
    """All documents, columns unchanged, sorted into the mixed order; written files keep that order (see ``stored_place``)."""
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    return mixed_order(rows, weights, rest, block_rows).orderBy("block", "place").select("row.*")


def stored_place(docs: DataFrame) -> Column | None:
    """Place of each row in a sorted table that Spark wrote as Parquet: its file's number, then its row there.

    None if ``docs`` doesn't come from files.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return None
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return F.shiftleft(file, 40) + F.col("_metadata.row_index")
