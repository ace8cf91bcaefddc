"""Find phrases whose words stand together far more often than their parts would by chance.

Every run of words has a Rabin-Karp fingerprint, computed for all runs of a stretch of text at once
from running sums. Fingerprints are counted by a shuffle, short runs first; a longer run is counted
only if the shorter runs in it are frequent. Tasks know the frequent ones by a bit map of fixed size,
which may let a rare run pass but never stops a frequent one. In the end each task points every
remaining fingerprint to one of its occurrences, compares the others with the text there, and
sends that text alone, in lists by range of fingerprints; each range is then summed by text, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from ..session import checkpoint_root
from .alignment import counted
from .bytetext import joined_bytes, parts, span_hashes

PART_BYTES = 1 << 20
FILTER_BITS = 27
COUNT_BITS = 36  # upper bits by which fingerprints are counted; runs that share them can only let each other pass
RANGE_BITS = 10  # upper bits that are the same in fingerprints counted together
HELD = 400_000  # phrases that a task keeps before it sums them up, and sends them on if half as many are left
PHRASES = {"range": "long", "lang": "string", "phrase": "string", "size": "long", "n": "long", "doc_id": "long", "at": "long"}
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACES, BREAKS = np.frombuffer(b" \t", np.uint8), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)
KINDS = np.zeros(256, np.uint8)  # 0: part of a word
KINDS[SPACES], KINDS[BREAKS] = 1, 2


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of fingerprints, so that the upper ones of short words differ too."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of some texts, written in lower case with one space behind each."""

    def __init__(self, data: np.ndarray, text_ends: np.ndarray, seeds: np.ndarray):
        self.length, kinds = len(data), KINDS[data]
        edges = np.flatnonzero(np.diff(np.r_[False, kinds == 0, False]))
        self.starts, stops = edges[::2], edges[1::2]
        self.text = np.searchsorted(text_ends, self.starts, "right")
        self.piece = np.searchsorted(np.flatnonzero(kinds == 2), self.starts)
        kept = kinds == 0
        kept[stops] = True
        self.written = np.where(kinds, np.uint8(32), LOWER[data])[kept]
        self.offsets = np.r_[0, np.cumsum(stops - self.starts + 1)]
        hashes = span_hashes(self.written.astype(np.uint64) + np.uint64(1), self.offsets[:-1], self.offsets[1:])
        self.values = mixed(hashes + seeds[self.text])

    def written_at(self, first: np.ndarray, size: int) -> pa.Array:
        """The texts of the runs of ``size`` words from each of ``first`` on."""
        start = self.offsets[first]
        n = self.offsets[first + size] - 1 - start
        ends = np.r_[0, np.cumsum(n)]
        data = self.written[np.arange(ends[-1]) + np.repeat(start - ends[:-1], n)]
        return pa.Array.from_buffers(pa.string(), len(n), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])

    def phrases(self, longest: int, frequent: np.ndarray, new: Iterable[int] = ()) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per length: first words and fingerprints of the runs that may be frequent.

        Lengths in ``new`` are not in ``frequent`` yet: all their runs count whose shorter runs may be frequent.
        """
        open_ = np.ones(len(self.values), bool)
        for size in range(1, longest + 1):
            if size > 1:
                open_ = open_[:-1] & open_[1:]
            if size == 2:
                open_ &= self.piece[1:] == self.piece[:-1]
            at = np.flatnonzero(open_)
            found = span_hashes(self.values, at, at + size)
            if size not in new:
                passes = may_hold(frequent, found)
                open_[at[~passes]] = False
                at, found = at[passes], found[passes]
            yield size, at, found

    def distinct(self, size: int, at: np.ndarray, found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First words of one occurrence of each different text, and how often that text occurs.

        Runs of one fingerprint are compared with the text of the first; those that differ go another turn.
        """
        while len(at):
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            new = np.r_[True, found[1:] != found[:-1]]
            first = at[new][np.cumsum(new) - 1]
            length = self.offsets[at + size] - self.offsets[at]
            same = length == self.offsets[first + size] - self.offsets[first]
            inside = np.flatnonzero(same & ~new)
            n = length[inside]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            differs = self.written[place + np.repeat(self.offsets[at[inside]], n)] != self.written[
                place + np.repeat(self.offsets[first[inside]], n)]
            same[inside[np.repeat(np.arange(len(n)), n)[differs]]] = False
            yield at[new], np.add.reduceat(same.astype(np.int64), np.flatnonzero(new))
            at, found = at[~same], found[~same]


def may_hold(bits: np.ndarray, found: np.ndarray) -> np.ndarray:
    place = found >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def words_of(batch: pa.RecordBatch) -> Iterator[tuple[Words, pa.Array]]:
    """The words of a batch, about ``PART_BYTES`` at a time; parts end between pieces, not always between texts."""
    langs = batch["lang"].dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], np.uint64)
    data, ends = joined_bytes(batch["text"])
    stops = np.flatnonzero(KINDS[data] == 2) + 1
    for start, stop in parts(stops, PART_BYTES):
        yield Words(data[start:stop], ends - start, seeds[langs.indices.to_numpy()]), langs


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then the next ones; upper bytes are mostly zero, so they compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(numbers: bytes) -> np.ndarray:
    return np.frombuffer(numbers, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def with_frequent(frequent: np.ndarray, texts: DataFrame, new: tuple[int, ...], least: int) -> np.ndarray:
    """The bit map with the runs of ``new`` lengths that occur ``least`` times or more; its size bounds what reaches the driver.

    Tasks send the upper ``COUNT_BITS`` of their fingerprints in order, as differences, by ranges that are summed up one by one.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent)
    inner = COUNT_BITS - RANGE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(np.concatenate([f for size, _, f in words.phrases(new[-1], known.value, new) if size in new])
                              >> np.uint64(64 - COUNT_BITS), return_counts=True)
                    for words, _ in words_of(batch)]
            if held:
                keys, n = counted(*map(np.concatenate, zip(*held)))
                cuts = np.searchsorted(keys, np.arange(1, 1 << RANGE_BITS, dtype=np.uint64) << np.uint64(inner))
                steps = [packed(np.diff(k & np.uint64((1 << inner) - 1), prepend=np.uint64(0))) for k in np.split(keys, cuts)]
                yield pa.RecordBatch.from_arrays([pa.array(range(1 << RANGE_BITS), "int32"), pa.array(steps), pa.array(map(packed, np.split(n, cuts)))],
                                                 ["range", "steps", "n"])

    def total(table: pa.Table) -> pa.Table:
        keys, n = counted(np.concatenate([np.cumsum(unpacked(x)) for x in table["steps"].to_pylist()]),
                          np.concatenate([*map(unpacked, table["n"].to_pylist())]))
        bits = np.zeros(1 << FILTER_BITS - RANGE_BITS, bool)
        bits[keys[n >= least] >> COUNT_BITS - FILTER_BITS] = True
        return pa.table({"range": table["range"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    found = texts.mapInArrow(count, "range int, steps binary, n binary").groupBy("range").applyInArrow(total, "range int, bits binary").toArrow()
    known.unpersist()
    frequent = frequent.copy()
    ranges = frequent.reshape(1 << RANGE_BITS, -1)
    for at, bits in zip(found["range"].to_pylist(), found["bits"].to_pylist()):
        ranges[at] |= np.frombuffer(bits, np.uint64)
    return frequent


def mark(frequent: np.ndarray, fingerprints: DataFrame) -> np.ndarray:
    """The bit map with the upper ``COUNT_BITS`` of more fingerprints in it."""
    place = F.shiftright("fingerprint", COUNT_BITS - FILTER_BITS)
    rows = fingerprints.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    frequent = frequent.copy()
    frequent[rows["at"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return frequent


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and occurrences ``n`` of all phrases found ``least`` times or more.

    ``doc_id`` and ``at`` (a byte offset) point to one occurrence. The row of size 0 without a phrase counts all words of ``lang``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    frequent = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    for new in ((1,), (2,), tuple(range(3, longest + 1))):
        if new and new[-1] <= longest:
            frequent = with_frequent(frequent, texts, new, least)
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            ids, (_, ends), done = batch["doc_id"], joined_bytes(batch["text"]), 0
            for words, langs in words_of(batch):
                codes, names = langs.indices.to_numpy(), langs.dictionary
                total = np.bincount(codes[words.text], minlength=len(names))
                held.append(found_phrases(np.zeros(len(names)), names, pa.nulls(len(names), "string"), 0, total, pa.nulls(len(names), "int64"), None))
                for size, first, found in words.phrases(longest, known.value):
                    for one, times in words.distinct(size, first, found):
                        text = words.text[one]
                        held.append(found_phrases(
                            span_hashes(words.values, one, one + size) >> np.uint64(64 - RANGE_BITS), names.take(pa.array(codes[text])), words.written_at(one, size),
                            size, times, ids.take(pa.array(text)), words.starts[one] + done - np.r_[0, ends][text]))
                        rows += len(one)
                if rows > HELD:
                    held = [summed(held)]
                    rows = len(held[0])
                    if rows > HELD // 2:
                        yield by_range(held.pop())
                        rows = 0
                done += words.length
        if held:
            yield by_range(summed(held))

    def total(table: pa.Table) -> pa.Table:
        table = summed([pa.table({c: pc.list_flatten(table[c]) for c in PHRASES})])
        return table.filter((pc.field("n") >= least) | (pc.field("size") == 0)).drop_columns("range")

    lists = ", ".join(f"{c} array<{kind}>" for c, kind in PHRASES.items())
    return texts.mapInArrow(write, f"part int, {lists}").groupBy("part").applyInArrow(
        total, ", ".join(f"{c} {kind}" for c, kind in PHRASES.items() if c != "range"))


def found_phrases(ranges: np.ndarray, langs: pa.Array, phrases: pa.Array, size: int, n: np.ndarray, ids: pa.Array, at: np.ndarray | None) -> pa.Table:
    """Phrases of one size, each with its range, occurrences ``n`` and the place of one of them."""
    places = pa.nulls(len(n), "int64") if at is None else pa.array(at, "int64")
    return pa.table([pa.array(ranges.astype(np.int64)), langs, phrases, pa.array(np.full(len(n), size)), pa.array(n, "int64"), ids, places], [*PHRASES])


def summed(tables: list[pa.Table]) -> pa.Table:
    """One row per phrase with the sum of ``n`` and its first occurrence."""
    first = pc.ScalarAggregateOptions(skip_nulls=False)
    found = pa.concat_tables(tables).sort_by([("doc_id", "ascending"), ("at", "ascending")]).group_by(
        ["range", "lang", "phrase", "size"], use_threads=False).aggregate([("n", "sum"), ("doc_id", "first", first), ("at", "first", first)])
    return found.select(["range", "lang", "phrase", "size", "n_sum", "doc_id_first", "at_first"]).rename_columns([*PHRASES])


def by_range(phrases: pa.Table) -> pa.RecordBatch:
    """A row per range with lists of its phrases."""
    phrases = phrases.sort_by([("range", "ascending"), ("phrase", "ascending")]).combine_chunks()
    parts, starts = np.unique(phrases["range"].to_numpy(), return_index=True)
    offsets = pa.array(np.r_[starts, len(phrases)], "int32")
    columns = [pa.ListArray.from_arrays(offsets, c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c) for c in phrases.columns]
    return pa.RecordBatch.from_arrays([pa.array(parts, "int32"), *columns], ["part", *PHRASES])


def joined(words: Column | str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def ranked(counts: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language from the rows of ``phrase_counts``; see ``collocations``."""
    totals = bounded_broadcast(counts.where("size = 0").select("lang", F.col("n").alias("words")))
    known = counts.where("size > 0").select("lang", "phrase", "size", F.col("n").alias("a"))
    split = known.where("size > 1").withColumn("w", F.split("phrase", " "))
    cut = F.col("cut")
    cuts = split.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1))).select(
        "lang", "phrase", "a", "cut", joined("w", F.lit(1), cut).alias("left"), joined("w", cut + 1, F.col("size").cast("int") - cut).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(n)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "words", "l", "r")}
    rated = cuts.join(totals, "lang").withColumns({"above": exact["a"] * exact["words"] * 1000, "below": exact["l"] * exact["r"]})
    scores = rated.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size").cast("int") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size").cast("int") - k + 1), lambda i: joined("w", i, k))))
    inner = split.where("size > 2").select("lang", "a", F.explode(spans).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scores.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a")
    best = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "low.l", "low.r", "n", "low.score")


def collocations(docs: DataFrame, top: int = 2000, least: int = 100, longest: int = 5) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Words are split at spaces and tabs and compared with A-Z in lower case; phrases don't cross ``.,;:!?`` or
    line ends. A phrase of 2 to ``longest`` words found ``a`` times is cut in two parts found ``l`` and ``r``
    times; with ``n`` words in the language its ``score`` is the whole part of ``1000 * a * n / (l * r)`` at the
    cut where that is lowest (the first of equal ones). Phrases that never occur outside one longer phrase are
    left out. Null text counts as empty, null ``lang`` as ``und``; repeated rows count as often as they
    occur. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go by ``a``, then by text.
    """
    checkpoint_root(docs.sparkSession)
    return ranked(phrase_counts(docs, least, longest).select("lang", "phrase", "size", "n").checkpoint(), top)
