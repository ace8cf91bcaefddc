"""SimHash near-duplicates, found with covering locality-sensitive hashing.

Fingerprints within ``r`` differing bits are linked. Bit ``i`` gets a nonzero vector of
``r + 1`` bits, and each nonzero vector ``v`` of that length makes a mask of the bits whose
vector has an odd product with it. Any ``r`` bits leave some ``v`` that is even with all
of them, so every pair within the radius agrees under one of the ``2^(r+1) - 1`` masks:
no pair is missed, by construction and not by chance. Equal fingerprints are one node,
however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.linking import component_stars
from ..session import checkpoint_root

BITS = 64
CROWDED = 200  # fingerprints under one masked key from which they are linked through centres, not pairwise
STEP = 1 << 16


def fingerprint(text: str | None, width: int = 3) -> int:
    """Signed 64-bit SimHash over all ``width``-word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # of bytes: A-Z and ASCII spaces only
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(42)), dtype=">u8")
    ones = sum(np.unpackbits(hashes[i:i + STEP].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), STEP))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` of every row."""
    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                found = [fingerprint(t.as_py(), width) for t in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, "int64")], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(simhash, "doc_id long, fp long")


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks; any two values within ``radius`` bits agree under at least one of them."""
    vectors = 2 ** (radius + 1) - 1
    masks = [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [_signed(m) for m in masks]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(mask: int, most: int) -> list[int]:
    """All values with at most ``most`` bits set, none of them under the mask."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [_signed(sum(1 << i for i in c)) for n in range(most + 1) for c in combinations(free, n)]


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def fingerprint_links(values: DataFrame, radius: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links (src, dst) between distinct fingerprints ``fp`` that connect exactly those within ``radius`` bits.

    Under each masked key, pairs are compared. Where more than ``crowded`` fingerprints share
    a key, all pairs would be too many: each one is then listed under the values near it,
    and those meeting there are linked to one that is so near that every link is within
    the radius. Two fingerprints within the radius meet halfway, so they stay connected,
    and the work grows in proportion to the crowd.
    """
    masks = covering_masks(radius)
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)])
    keyed = values.select("fp", F.explode(keys).alias("k")).select("fp", "k.mask", "k.key")
    keyed = keyed.withColumn("n", F.count("*").over(Window.partitionBy("mask", "key"))).where("n > 1")
    few = keyed.where(F.col("n") <= crowded).select("mask", "key", "fp")
    pairs = (few.withColumnRenamed("fp", "src").join(few.withColumnRenamed("fp", "dst"), ["mask", "key"])
             .where((F.col("dst") < F.col("src")) & (_distance(F.col("src"), F.col("dst")) <= radius)))
    near, far = radius // 2, radius - radius // 2
    flips = F.array(*[F.lit(_flips(m, far)) for m in masks])
    met = (keyed.where(F.col("n") > crowded)
           .select("mask", "fp", F.explode(F.get(flips, F.col("mask"))).alias("flip"))
           .withColumn("at", F.col("fp").bitwiseXOR(F.col("flip")))
           .withColumn("dst", F.min(F.when(F.bit_count("flip") <= near, F.col("fp"))).over(Window.partitionBy("mask", "at"))))
    stars = met.where("dst != fp").select(F.col("fp").alias("src"), "dst")
    return pairs.select("src", "dst").unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    The component is the smallest doc_id reachable over links, the row's own included. Null
    text counts as empty, and texts without words share the fingerprint zero. Repeated
    rows stay; null ids never name a component unless all its ids are null.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, width).checkpoint()
    values = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    stars = component_stars(fingerprint_links(values.select("fp"), radius)).withColumnsRenamed({"src": "fp", "dst": "root"})
    rooted = values.join(stars, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with its columns unchanged.

    Rows without an id stay, as nothing names them; rows that share an id share its verdict.
    """
    dropped = near_duplicate_groups(docs, width, radius).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
