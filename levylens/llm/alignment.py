"""Align the tokens of two tokenizers over the same text and rate how usual each pairing is.

Both tokenizers cut a text's bytes. Where tokens of both end at one byte, a group ends, so a group
holds the fewest tokens of each side that cover the same bytes. Groups are found by pointer
jumping: every token points to the farthest token of the other side that overlaps it, and following
all pointers at once, twice as far each time, brings each token to the last one of its group.

Tokens of one group are linked. How many documents link a pair of ids is counted over the whole
corpus. Documents are handled in blocks: a block keeps its distinct pairs once, so the counting
shuffles one row per block and pair instead of one per link, and no pair has more rows than there
are blocks.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .bytetext import row_slices

BLOCK_BYTES = 4 << 20
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_SCHEMA = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "links binary, pairs binary, docs binary")


class Tokenizers:
    """A byte-level vocabulary (a file of ranks) and a sentence-piece model, with the bytes of each id."""

    def __init__(self, ranks: str, pieces: str):
        self.ranks, self.pieces = ranks, pieces

    @cached_property
    def byte_level(self):
        import tiktoken

        with open(self.ranks, "rb") as lines:
            found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=found, special_tokens={})

    @cached_property
    def piece_level(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=self.pieces)

    @cached_property
    def token_bytes(self) -> tuple[list[bytes], list[bytes]]:
        a = [b""] * self.byte_level.n_vocab
        for token in self.byte_level.token_byte_values():
            a[self.byte_level.encode_single_token(token)] = token
        model = self.piece_level
        names = map(model.id_to_piece, range(model.get_piece_size()))
        b = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode() for n in names]
        return a, b

    def __call__(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides, empty for texts that either side cannot give back byte by byte."""
        texts = [t or "" for t in texts]
        a, b = [self.byte_level.encode_ordinary(" " + t) for t in texts], self.piece_level.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            want = b" " + text.encode()
            if not text or any(b"".join(map(known.__getitem__, ids)) != want for known, ids in zip(self.token_bytes, (a[i], b[i]))):
                a[i], b[i] = [], []
        return a, b


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token, from the ascending byte offsets at which the tokens of each side end."""
    a_starts, b_starts = np.r_[0, a_ends[:-1]], np.r_[0, b_ends[:-1]]
    last_a = np.searchsorted(a_starts, b_ends) - 1
    own = len(a_ends) + np.arange(len(b_ends))
    terminal = a_ends[last_a] == b_ends if len(b_ends) else np.zeros(0, bool)
    to = np.r_[len(a_ends) + np.searchsorted(b_starts, a_ends) - 1, np.where(terminal, own, last_a)]
    while not np.array_equal(to, farther := to[to]):
        to = farther
    number = np.cumsum(terminal) - 1
    group = number[to - len(a_ends)]
    return group[:len(a_ends)], group[len(a_ends):]


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the summed weights (or number) of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    if weights is None:
        return keys[first], np.diff(np.r_[first, len(keys)])
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def group_links(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, groups: int, width: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id pair (``a * width + b``) and number of links, once per group and pair of different ids."""
    span = np.int64(max(int(a.max(initial=0)), int(b.max(initial=0))) + 1)
    a_keys, a_times = counted(a_group * span + a)
    b_keys, b_times = counted(b_group * span + b)
    in_b = np.bincount(b_keys // span, minlength=groups)
    first_b = np.cumsum(in_b) - in_b
    partners = in_b[a_keys // span]
    left = np.repeat(np.arange(len(a_keys)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first_b[a_keys[left] // span]
    return a_keys[left] // span, a_keys[left] % span * width + b_keys[right] % span, a_times[left] * b_times[right]


class GroupWriter:
    """Writes the groups of a document as text: ids joined by commas, sides by ``|``, groups by ``;``."""

    def __init__(self, ids: int):
        self.ids, self.parts = ids, [b"%d%c" % (i, end) for end in b",|;" for i in range(ids)]

    def __call__(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, groups: int) -> np.ndarray:
        """Index in ``parts`` of each token, in the order of groups, the first side before the second."""
        n_a, n_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        out = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.r_[a_group[1:] != a_group[:-1], True][:len(a)], np.r_[b_group[1:] != b_group[:-1], True][:len(b)]
        out[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[a_group]] = a + self.ids * last_a
        out[np.arange(len(b)) + np.cumsum(n_a)[b_group]] = b + 2 * self.ids * last_b
        return out


def align_block(texts: list[str | None], tokenizers: Tokenizers, writer: GroupWriter) -> dict[str, object]:
    """Counts, digest and links of each text, the block's distinct pairs and the number of texts that hold each.

    ``links`` holds, per text, the position of each of its pairs in ``pairs`` and the number of links.
    """
    (a_ids, b_ids), (a_bytes, b_bytes) = tokenizers(texts), tokenizers.token_bytes
    a_count, b_count = np.array([*map(len, a_ids)], np.int64), np.array([*map(len, b_ids)], np.int64)
    a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in ((a_ids, a_count), (b_ids, b_count)))
    a_size, b_size = (np.array([*map(len, known)], np.int64) for known in (a_bytes, b_bytes))
    a_group, b_group = token_groups(np.cumsum(a_size[a]), np.cumsum(b_size[b]))
    groups = int(b_group[-1]) + 1 if len(b) else 0
    group_text = np.zeros(groups, np.int64)
    group_text[b_group] = np.repeat(np.arange(len(texts)), b_count)
    parts = writer(a, b, a_group, b_group, groups).tolist()
    ends = np.cumsum(a_count + b_count).tolist()
    digests = [hashlib.sha256(b"".join(map(writer.parts.__getitem__, parts[start:end]))[:-1]).hexdigest() if end > start else ""
               for start, end in zip([0, *ends], ends)]
    width = len(b_bytes)
    group, pair, times = group_links(a, b, a_group, b_group, groups, width)
    span = np.int64(len(a_bytes) * width)
    held, links = counted(group_text[group] * span + pair, times)
    text_of = held // span
    pairs, at, docs = np.unique(held % span, return_inverse=True, return_counts=True)
    cuts = np.searchsorted(text_of, np.arange(1, len(texts)))
    return {
        "n_a": a_count, "n_b": b_count, "n_groups": np.bincount(group_text, minlength=len(texts)),
        "n_links": np.bincount(text_of, links, len(texts)).astype(np.int64), "groups_sha256": digests,
        "links": [x.tobytes() for x in np.split(np.stack([at, links], 1).astype("<u4"), cuts)], "pairs": pairs, "docs": docs}


def aligned_blocks(docs: DataFrame, ranks: str, pieces: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A row per document, and per block one without counts that holds its distinct pairs."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(ranks, pieces)
        writer, schema = None, None
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in row_slices(batch, "text", block_bytes):
                writer = writer or GroupWriter(max(map(len, tokenizers.token_bytes)))
                found = align_block(part["text"].to_pylist(), tokenizers, writer)
                n = len(part)
                columns = [pa.array(np.full(n + 1, block)), pa.concat_arrays([part["doc_id"], pa.nulls(1, "int64")])]
                columns += [pa.array([*found[c], None], "int64") for c in ("n_a", "n_b", "n_groups", "n_links")]
                columns += [pa.array([*found["groups_sha256"], None], "string"), pa.array([*found["links"], None], "binary")]
                columns += [pa.array([None] * n + [found[c].astype("<i8").tobytes()], "binary") for c in ("pairs", "docs")]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in BLOCK_SCHEMA.split(", ")])
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, BLOCK_SCHEMA)


def block_pairs(blocks: DataFrame) -> DataFrame:
    """``block``, ``at`` (place in the block's list), ``pair`` and ``docs`` of every block's pairs."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, docs in zip(*(batch[c].to_pylist() for c in ("block", "pairs", "docs"))):
                pairs, docs = np.frombuffer(pairs, "<i8"), np.frombuffer(docs, "<i8")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(np.arange(len(pairs))),
                                                  pa.array(pairs), pa.array(docs)], ["block", "at", "pair", "docs"])

    return blocks.where("pairs is not null").select("block", "pairs", "docs").mapInArrow(
        read, "block long, at long, pair long, docs long")


def pair_counts(pairs: DataFrame, width: int) -> DataFrame:
    """``pair``, the number of documents ``n`` that link it, and whether none of its first id's pairs has more (``best``)."""
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.floor(F.col("pair") / width))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def align(docs: DataFrame, ranks: str, pieces: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: its tokens on both sides, groups, links and how usual the links are.

    ``ranks`` and ``pieces`` are the files of the two vocabularies. ``n_best`` counts the links whose
    pair is linked in as many documents as any pair of the same first id; ``count_sum`` adds up, over
    all links, the documents that link the pair. Null and empty texts, and texts that a tokenizer
    changes, have no tokens: their counts are 0 and their digest is empty. Rows that repeat an id
    count as documents of their own; a null ``doc_id`` stays null.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "aligned-tokens")
    aligned_blocks(docs, ranks, pieces, block_bytes).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    width = len(Tokenizers(ranks, pieces).token_bytes[1])
    pairs = block_pairs(blocks)
    known = pairs.join(pair_counts(pairs, width), "pair").select("block", "at", "n", "best")
    rows = blocks.where("links is not null").drop("pairs", "docs")

    def rate(table: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["at"].to_numpy())
        n, best = known["n"].to_numpy()[order], known["best"].to_numpy()[order]
        sums = []
        for links in table["links"]:
            at, times = np.frombuffer(links.as_buffer(), "<u4").reshape(-1, 2).T.astype(np.int64)
            sums.append((times @ best[at], times @ n[at]))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        kept = table.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        return kept.append_column("n_best", pa.array(n_best, "int64")).append_column("count_sum", pa.array(count_sum, "int64"))

    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
