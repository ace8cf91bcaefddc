"""Pack documents into fixed-length token sequences with their lexical neighbours.

Documents are tokenised and cut into pieces no longer than a sequence. Pieces are sorted into shards of about
``SHARD_TOKENS`` tokens: by the tokens that weigh most in them, so that pieces on one subject meet wherever
they stand in the corpus, or by an order that the caller wants to keep along the sequences. Each shard holds a BM25
inverted index over token ids, weighted with document frequencies of the whole corpus. A seed piece
takes its best unused neighbours until its window is full; the last one is cut where the
window ends, and its rest seeds the next window. So only the last sequence of a shard
has room left, whatever the lengths are.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from ..session import checkpoint_root
from .bytetext import joined_bytes, row_slices

SHARD_TOKENS = 1 << 20
TEXT_BYTES = 16 << 20  # of text that a task encodes at a time
K1, B = 1.2, 0.75
# How a tokenizer must prepare texts for its words to be encoded by rank, and the same rules for Latin words in lower case.
WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
WORD_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
PLAIN_WORD = "^[!-;=-~À-ÿ]*$"  # without "<", as special tokens begin with it
PIECES = "doc_id long, place long, start long, doc_tokens long, ids binary"


def id_type(tokenizer: str, end_id: int) -> str:
    """Array type code of the shortest integers that hold all ids: two bytes or four."""
    return "H" if max(Tokenizer.from_file(tokenizer).get_vocab().values(), default=0) < 1 << 16 > end_id else "I"


def word_ranks(path: str) -> dict[bytes, int] | None:
    """The vocabulary as ranks of byte strings, where a space ends a word, or None if ranks alone can't tell how it joins bytes.

    They can if ids grow in the order of merges and the parts of each entry, joined by rank, are those of its own merge.
    """
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    model = found["model"]
    end = model.get("end_of_word_suffix")
    if ({k: found[k] for k in WORD_RULES} != WORD_RULES or found["truncation"] or found["padding"]
            or not all(t["content"].startswith("<") for t in found["added_tokens"]) or model["type"] != "BPE" or not end
            or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))):
        return None
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(c): b for b, c in [*zip(plain, plain), *zip(sorted({*range(256)}.difference(plain)), range(256, 512))]}

    def raw(token: str) -> bytes:
        return bytes(map(byte_of.__getitem__, token.removesuffix(end))) + b" " * token.endswith(end)

    ranks = {raw(t): i for t, i in model["vocab"].items()}
    merges = [(raw(a), raw(b)) for a, b in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
    ids = [ranks[a + b] for a, b in merges]
    single = [ranks.get(bytes([b]) + e, len(ranks)) for b in range(256) for e in (b"", b" ")]
    if len(ranks) != len(merges) + 512 or max(single) >= min(ids, default=0) or ids != sorted(set(ids)):
        return None
    for (a, b), own in zip(merges, ids):
        parts = [(a + b)[i:i + 1] for i in range(len(a + b))]
        if parts[-1] == b" ":
            parts[-2:] = [parts[-2] + b" "]
        while len(parts) > 2:
            rank, i = min((ranks.get(x + y, own), i) for i, (x, y) in enumerate(zip(parts, parts[1:])))
            if rank >= own:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if parts != [a, b]:
            return None
    return ranks


class WordEncoder:
    """Token ids of texts as integers of type ``code``, encoding each distinct word once.

    For tokenizers that never join characters across white space, such as those that drop it. Words of Latin letters,
    digits and punctuation are joined by ranks where the vocabulary allows it, which is several times faster.
    Words are encoded in one thread, as Spark already runs a task on each core.
    """

    def __init__(self, path: str, code: str, ranks: dict[bytes, int] | None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.path, self.code = path, code
        self.ranked = ranks and Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        ids, starts, sizes = self.word_ids(words.dictionary)
        own = words.indices.to_numpy()
        n = sizes[own]
        ends = np.r_[0, np.cumsum(n)]
        data = ids[np.arange(ends[-1]) + np.repeat(starts[own] - ends[:-1], n)].tobytes()
        cuts = (ends[np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]] * array(self.code).itemsize).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where those of each word start and how many they are."""
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False) & bool(self.ranked)
        starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        ids = np.zeros(0, self.code)
        if plain.any():
            lines = joined_bytes(words.filter(pa.array(plain)))[0].tobytes().decode().lower()
            ids = self.ranked.encode_to_numpy(WORD_PARTS.sub(r"\g<0> ", lines)).astype(self.code)
            ends = np.flatnonzero(ids == self.ranked.encode_single_token(b"\n"))  # no word holds a line feed
            starts[plain] = np.r_[0, ends[:-1] + 1]
            sizes[plain] = ends - starts[plain]
        other = words.filter(pa.array(~plain)).to_pylist()
        found = [array(self.code, e.ids) for i in range(0, len(other), 10_000)
                 for e in self.tokenizer.encode_batch_fast(other[i:i + 10_000], add_special_tokens=False)]
        sizes[~plain] = [*map(len, found)]
        starts[~plain] = len(ids) + np.cumsum(sizes[~plain]) - sizes[~plain]
        return np.concatenate([ids, np.frombuffer(b"".join(found), self.code)]), starts, sizes


def token_pieces(docs: DataFrame, tokenizer: str, code: str, end_id: int, size: int) -> DataFrame:
    """Pieces of at most ``size`` tokens: ``doc_id``, its ``place``, ``start``, ``doc_tokens`` and ``ids`` (integers of type ``code``)."""
    end, width = array(code, [end_id]).tobytes(), array(code).itemsize
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer, code, ranks.value)
        for batch in batches:
            for part in row_slices(batch, "text", TEXT_BYTES):
                rows, starts, totals, ids = [], [], [], []
                for row, found in enumerate(encode(part["text"])):
                    found += end
                    for i in range(0, len(found), width * size):
                        rows.append(row)
                        starts.append(i // width)
                        totals.append(len(found) // width)
                        ids.append(found[i:i + width * size])
                own = pa.array(rows, "int64")
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(own), part["place"].take(own), pa.array(starts, "int64"), pa.array(totals, "int64"), pa.array(ids, "binary")],
                    ["doc_id", "place", "start", "doc_tokens", "ids"])

    return docs.mapInArrow(cut, PIECES)


def piece_frequencies(pieces: DataFrame, code: str) -> DataFrame:
    """``token`` and the number of pieces ``n`` that hold it; token -1 counts all pieces, -2 all tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pieces_, tokens = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            for ids in batch["ids"].to_pylist():
                ids = np.frombuffer(ids, code)
                if ids.max() >= len(held):
                    held = np.pad(held, (0, int(ids.max()) + 1 - len(held)))
                here = np.zeros(len(held), bool)
                here[ids] = True
                held += here
                pieces_, tokens = pieces_ + 1, tokens + len(ids)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[seen, -1, -2], "int64"), pa.array(np.r_[held[seen], pieces_, tokens], "int64")],
                                         ["token", "n"])

    return pieces.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def bm25(idf: np.ndarray, tf: np.ndarray, length: np.ndarray | int, mean_length: float) -> np.ndarray:
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean_length))


def by_subject(pieces: DataFrame, code: str, idf: np.ndarray, mean_length: float) -> DataFrame:
    """Replace ``place`` by the three tokens that weigh most in the piece, so that sorting brings alike pieces together."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for ids in batch["ids"].to_pylist():
                ids = np.frombuffer(ids, code)
                tokens, tf = np.unique(ids, return_counts=True)
                heavy = tokens[np.argsort(-bm25(idf[tokens], tf, len(ids), mean_length), kind="stable")[:3]].tolist()
                places.append(sum(t << shift for t, shift in zip(heavy, (42, 21, 0))))
            yield batch.set_column(batch.schema.get_field_index("place"), "place", pa.array(places, "int64"))

    return pieces.mapInArrow(rate, PIECES)


class Bm25Index:
    """Inverted index of token arrays; ``scores`` rates all of them against one."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.terms, tfs = zip(*(np.unique(p, return_counts=True) for p in pieces))
        owner = np.repeat(np.arange(len(pieces)), [len(t) for t in self.terms])
        terms, tf = np.concatenate(self.terms), np.concatenate(tfs)
        length = np.array([len(p) for p in pieces])[owner]
        weight = bm25(idf[terms], tf, length, mean_length)
        order = np.argsort(terms, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.first = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        self.size = len(pieces)

    def scores(self, seed: int) -> np.ndarray:
        first, last = self.first[self.terms[seed]], self.first[self.terms[seed] + 1]
        n = last - first
        at = np.arange(n.sum()) + np.repeat(first - np.r_[0, np.cumsum(n)[:-1]], n)
        return np.bincount(self.owner[at], self.weight[at], self.size)


def fill_windows(pieces: list[np.ndarray], idf: np.ndarray, mean_length: float, size: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (piece, first token, tokens), in the order of their first pieces; each token of each piece is in one window."""
    windows = [[(i, 0, size)] for i, p in enumerate(pieces) if len(p) == size]
    short = [i for i, p in enumerate(pieces) if len(p) < size]
    if not short:
        return windows
    index = Bm25Index([pieces[i] for i in short], idf, mean_length)
    unused, rest = np.ones(len(short), bool), None
    while rest or unused.any():
        seed, begin = rest or (int(unused.argmax()), 0)
        unused[seed], rest = False, None
        window = [(short[seed], begin, len(pieces[short[seed]]) - begin)]
        room = size - window[0][2]
        left = np.flatnonzero(unused)
        for j in left[np.argsort(-index.scores(seed)[left], kind="stable")] if room else ():
            n = len(pieces[short[j]])
            window.append((short[j], 0, min(n, room)))
            unused[j], room = False, room - min(n, room)
            if not room:
                rest = (int(j), window[-1][2]) if window[-1][2] < n else None
                break
        windows.append(window)
    return sorted(windows, key=lambda w: w[0][:2])


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2, shard_tokens: int = SHARD_TOKENS,
         order: Column | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``ids`` holds the piece's tokens as little-endian 4-byte integers, ``offset`` its place in the
    sequence. Each document ends with ``end_id``; null text counts as empty, so it is that id
    alone. Rows that repeat an id are packed one by one. With ``order``, a whole number per document, sequences follow that order, and
    neighbours come from the same stretch of ``shard_tokens`` tokens; without it, from anywhere in the corpus.
    """
    checkpoint_root(docs.sparkSession)
    code = id_type(tokenizer, end_id)
    place = (F.lit(None) if order is None else order).cast("long").alias("place")
    pieces = token_pieces(docs.select("doc_id", "text", place), tokenizer, code, end_id, size).checkpoint()
    counts = {r.token: r.n for r in piece_frequencies(pieces, code).collect()}  # at most one row per vocabulary entry
    total, tokens = counts.pop(-1, 0), counts.pop(-2, 0)
    held = np.zeros(max(counts, default=0) + 1)
    held[list(counts)] = list(counts.values())
    idf, mean_length = np.log1p((total - held + 0.5) / (held + 0.5)), tokens / max(total, 1)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in ("place", "doc_id", "start", "ids")])
        found = [np.frombuffer(x, code) for x in table["ids"].to_pylist()]
        base = table["shard"][0].as_py() << 32
        rows = []
        for number, window in enumerate(fill_windows(found, idf, mean_length, size)):
            offset = 0
            for i, begin, n in window:
                rows.append((i, begin, n, base + number, offset))
                offset += n
        at, begin, n, sequence, offset = map(np.array, zip(*rows))
        own = table.select(["doc_id", "start", "doc_tokens"]).take(pa.array(at))
        yield from pa.table({
            "doc_id": own["doc_id"], "start": pa.array(own["start"].to_numpy() + begin), "length": pa.array(n),
            "ids": pa.array([found[i][b:b + k].astype("<u4").tobytes() for i, b, k in zip(at, begin, n)], "binary"),
            "doc_tokens": own["doc_tokens"], "sequence_id": pa.array(sequence), "offset": pa.array(offset)}).to_batches()

    if order is None:
        # A token of a single piece finds no neighbour.
        pieces = by_subject(pieces, code, np.where(held > 1, idf, 0), mean_length)
    shards = max(1, round(tokens / shard_tokens))
    # The last key splits pieces that are equal in all others.
    dealt = pieces.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(shards, "place", "start", "row").drop("row")
    return dealt.withColumn("shard", F.spark_partition_id().cast("long")).mapInArrow(
        fill, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
