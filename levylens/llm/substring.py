"""Remove passages of ``WINDOW`` words or more that an earlier document holds.

Every window of 50 words belongs to its anchor, the eight-word run in it with the least hash, so
equal windows have equal anchors wherever they stand. Windows in a row with one anchor form a segment. Segments
whose anchor is found in several documents go to shards by anchor, equal ones as one, under
their least doc_id. Each shard builds a compressed FM-index of its segments and streams them through it, which
tells for each window the first document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .fmindex import earliest_owners

WINDOW = 50
ANCHOR = 8  # a power of two
LONGEST = 256  # windows in a segment
SHARD_WORDS = 1_000_000
STEP = 200  # documents turned into arrays at a time

ODD = 0x9E3779B97F4A7C15
INVERSE = pow(ODD, -1, 1 << 64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


def segments(hashes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """First word, windows, anchor and content hash of each segment of a document of at least ``window`` words."""
    run, width = hashes, 1
    while width < ANCHOR:
        run, width = run[:-width] * np.uint64(ODD) + (run[width:] ^ run[width:] >> np.uint64(31)), 2 * width
    run = (run ^ run >> np.uint64(29)) * np.uint64(INVERSE)
    least, width, span = run ^ run >> np.uint64(32), 1, window - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    size = np.diff(np.r_[first, len(least)])
    parts = -(-size // LONGEST)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + nth * LONGEST
    size = np.minimum(np.repeat(size, parts) - nth * LONGEST, LONGEST)
    total = np.r_[np.uint64(0), np.cumsum(hashes * _powers(ODD, len(hashes))[:-1], dtype=np.uint64)]
    content = (total[start + size + window - 1] - total[start]) * _powers(INVERSE, len(hashes))[start]
    return start, size, least[start].view(np.int64), content.view(np.int64)


def document_segments(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``size``, ``anchor`` and ``content`` of all segments of all documents."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch.slice(at, STEP)
                rows, columns = [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    words = text.encode().split()
                    if len(words) >= WINDOW:
                        columns.append(segments(word_hashes(words)))
                        rows.append(np.full(len(columns[-1][0]), row))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(c), "int64") for c in zip(*columns))],
                        ["doc_id", "start", "size", "anchor", "content"])

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, size long, anchor long, content long")


def segment_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The word hashes of the ``wanted`` segments, as little-endian 8-byte integers in ``words``."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                out = []
                for doc, text, parts in zip(*(c.to_pylist() for c in batch.slice(at, STEP).columns)):
                    hashes = word_hashes(text.encode().split())
                    out += [(p["anchor"], p["content"], p["size"], doc, hashes[p["start"]:p["start"] + p["size"] + WINDOW - 1].tobytes())
                            for p in parts if p["start"] + p["size"] + WINDOW - 1 <= len(hashes)]
                columns = list(zip(*out)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, "int64") for c in columns[:4]), pa.array(columns[4], "binary")],
                    ["anchor", "content", "size", "doc_id", "words"])

    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "size", "start")).alias("parts"))
    return docs.where("text is not null").select("doc_id", "text").join(lists, "doc_id").select("doc_id", "text", "parts").mapInArrow(
        pick, "anchor long, content long, size long, doc_id long, words binary")


def first_documents(parts: DataFrame, shards: int) -> DataFrame:
    """For each distinct segment, the least doc_id that holds each of its windows (``first``, 8-byte integers)."""
    def search(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]
        found = earliest_owners(words, table["doc_id"].to_numpy(), WINDOW)
        return table.select(["anchor", "content", "size"]).append_column(
            "least", pa.array([int(f.min()) for f in found], "int64")).append_column(
            "first", pa.array([f.tobytes() for f in found], "binary"))

    return parts.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard").applyInArrow(
        search, "anchor long, content long, size long, least long, first binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by spaces, of every row.

    A word goes if a window over it also starts in a document with a smaller doc_id. Null text has no words. Rows
    without an id lose nothing and take nothing from others, and rows that share an id do not count as each other's source.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    marks = document_segments(docs)
    shared = marks.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor")
    found = marks.join(shared, "anchor").checkpoint()
    same = ["anchor", "content", "size"]
    distinct = found.groupBy(*same).agg(F.min(F.struct("doc_id", "start")).alias("at")).select(*same, "at.*").checkpoint()
    words = distinct.agg(F.sum(F.col("size") + WINDOW)).first()[0] or 0
    first = first_documents(segment_words(docs, distinct), -(-words // SHARD_WORDS) or 1)
    repeats = (found.join(first, same).where("least < doc_id")
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "first")).alias("repeats")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch.slice(at, STEP)
                out = []
                for doc, text, parts in zip(*(c.to_pylist() for c in part.columns)):
                    words = (text or "").encode().split()
                    edges = np.zeros(len(words) + 1, np.int64)
                    for p in parts or ():
                        begin = p["start"] + np.flatnonzero(np.frombuffer(p["first"], np.int64) < doc)
                        begin = begin[begin + WINDOW <= len(words)]
                        np.add.at(edges, begin, 1)
                        np.add.at(edges, begin + WINDOW, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)] if parts else words
                    out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                n, removed, kept = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, "int64"), pa.array(removed, "int64"), pa.array(kept, "string")],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(
        strip, "doc_id long, n_words long, n_removed long, kept string")
