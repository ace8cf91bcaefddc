"""Rate documents by labelling each of their lines good or bad with a conditional random field.

A line is described by shares of its characters and words, and by those of the lines before and
after it. The field adds how well labels follow each other, so a doubtful line is judged with its
surroundings. A document's score is the mean probability of its lines to be good, weighted by
their characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bytetext import joined_bytes, parts, span_hashes

PART_BYTES = 4 << 20
SAMPLE = 3000  # labelled documents that the field learns from, at most
ROUNDS, RATE, PENALTY = 150, 0.3, 1e-3

SPACE, SMALL, CAPITAL, DIGIT, MARK, SYMBOL, INNER = range(7)
KINDS = np.full(256, SYMBOL, np.uint8)
KINDS[np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)] = SPACE
KINDS[97:123], KINDS[65:91], KINDS[48:58] = SMALL, CAPITAL, DIGIT
KINDS[np.frombuffer(b".,;:?'\"()-", np.uint8)] = MARK
KINDS[0x80:0xC0], KINDS[0xC0:] = INNER, SMALL  # later bytes of a character, and the first ones of those beyond ASCII


@dataclass
class Lines:
    """Lines with at least one word: their text's number, characters and features."""

    text: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def describe(data: np.ndarray, text_ends: np.ndarray) -> Lines:
    """The lines of some texts; each text ends with a line feed."""
    kinds = KINDS[data]
    ends = np.flatnonzero(data == 10)
    edges = np.flatnonzero(np.diff(np.r_[False, kinds != SPACE, False]))
    starts, stops = edges[::2], edges[1::2]
    line = np.searchsorted(ends, starts)
    kept, first, words = np.unique(line, return_index=True, return_counts=True)
    if not len(kept):
        return Lines(np.zeros(0, int), np.zeros(0, int), np.zeros((0, 10), np.float32))
    begins = np.r_[0, ends[:-1] + 1]
    of_byte = np.repeat(np.arange(len(ends)), ends + 1 - begins)
    counts = np.bincount(of_byte * 7 + kinds, minlength=7 * len(ends)).reshape(-1, 7)[kept].astype(float)
    hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, stops)
    again = [np.r_[np.zeros(k, bool), (hashes[k:] == hashes[:-k]) & (line[k:] == line[:-k])][:len(line)] for k in (1, 2)]
    chars = counts.sum(1) - counts[:, INNER] - 1
    letters = np.maximum(chars - counts[:, SPACE] + 1, 1)
    text = np.searchsorted(text_ends, begins[kept], "right")
    whole = span_hashes(hashes, first, first + words) + text.astype(np.uint64)
    new = np.zeros(len(kept), bool)
    new[np.unique(whole, return_index=True)[1]] = True
    features = np.stack([
        np.sqrt(counts[:, SYMBOL] / letters), counts[:, CAPITAL] / letters, np.sqrt(counts[:, DIGIT] / letters),
        counts[:, MARK] / letters, *(np.add.reduceat(a.astype(float), first) / words for a in again), np.log(letters / words),
        np.log(words) / 4, ~new, kinds[ends[kept] - 1] == MARK], 1)
    return Lines(text, chars.astype(int), features.astype(np.float32))


def with_neighbours(text: np.ndarray, features: np.ndarray) -> np.ndarray:
    """A constant, each line's features, those of the lines around it, and whether there are such lines."""
    same = (text[1:] == text[:-1])[:, None]
    none = np.zeros((min(len(text), 1), features.shape[1] + 1), np.float32)
    full = np.c_[features, np.ones(len(features), np.float32)]
    return np.c_[full, np.r_[none, full[:-1] * same], np.r_[full[1:] * same, none]]


def log_sum(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(x[..., 0], x[..., 1])


def forward_backward(good: np.ndarray, text: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line to be good, and the expected number of each pair of labels in turn.

    ``good`` rates the lines alone; ``follow[a, b]`` rates label b after label a. All texts move forward
    together, one line at a time, the longest first.
    """
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]][:len(text)])
    length = np.diff(np.r_[first, len(text)])
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    running = np.searchsorted(-length, -np.arange(1, length.max(initial=0)), "left")  # texts longer than 1, 2, ...
    ahead, behind = np.stack([np.zeros(len(good)), good], 1), np.zeros((len(good), 2))
    alone = ahead.copy()
    for step, n in enumerate(running, 1):
        at = first[:n] + step
        ahead[at] += log_sum(ahead[at - 1][:, None, :] + follow.T)
    for step in range(len(running), 0, -1):
        at = first[:running[step - 1]] + step
        behind[at - 1] = log_sum((behind[at] + alone[at])[:, None, :] + follow)
    total = log_sum(ahead + behind)
    later = np.ones(len(good), bool)
    later[first] = False
    at = np.flatnonzero(later)
    pairs = np.exp(ahead[at - 1][:, :, None] + follow + (behind[at] + alone[at])[:, None, :] - total[at, None, None])
    return np.exp((ahead + behind)[:, 1] - total), pairs.sum(0)


@dataclass
class Field:
    """Weights of the line features, ratings of labels in turn, and the share of good documents."""

    weights: np.ndarray
    follow: np.ndarray
    share: float

    def good(self, lines: Lines) -> np.ndarray:
        return forward_backward(with_neighbours(lines.text, lines.features) @ self.weights, lines.text, self.follow)[0]


def fit(lines: Lines, quality: np.ndarray) -> Field:
    """The field under which the labels of the texts, taken for all their lines, are likeliest (by Adam steps)."""
    x, y = with_neighbours(lines.text, lines.features).astype(float), quality[lines.text]
    same = lines.text[1:] == lines.text[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[1:][same], y[1:][same]), 1)
    theta = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, ROUNDS + 1 if len(x) else 0):
        p, pairs = forward_backward(x @ theta[:-4], lines.text, theta[-4:].reshape(2, 2))
        slope = np.r_[(y - p) @ x, (seen - pairs).ravel()] / len(x) - PENALTY * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return Field(theta[:-4], theta[-4:].reshape(2, 2), float(quality.mean()) if len(quality) else 0.5)


def lines_of(texts: pa.Array) -> Lines:
    """The lines of all texts, described about ``PART_BYTES`` at a time; parts end between texts."""
    data, ends = joined_bytes(texts)
    found = [describe(data[start:stop], ends - start) for start, stop in parts(ends, PART_BYTES)]
    return Lines(*(np.concatenate([getattr(f, c) for f in found]) for c in ("text", "chars", "features"))) if found else describe(data, ends)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> tuple[Lines, np.ndarray]:
    """Lines and labels of ``size`` labelled documents, chosen by a hash of their ids.

    Only features leave the tasks, not texts. A document with several labels takes the lowest.
    """
    chosen = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("long").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(size)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.first("quality").alias("quality"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = lines_of(batch["text"])
            cuts = np.searchsorted(lines.text, np.arange(1, len(batch)))
            found = [x.tobytes() for x in np.split(lines.features, cuts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(found, "binary")], ["doc_id", "quality", "found"])

    rows = texts.mapInArrow(read, "doc_id long, quality long, found binary").toArrow().sort_by("doc_id")
    width = describe(np.zeros(0, np.uint8), np.zeros(0, int)).features.shape[1]
    found = [np.frombuffer(x, np.float32).reshape(-1, width) for x in rows["found"].to_pylist()]
    text = np.repeat(np.arange(len(found)), [*map(len, found)]) if found else np.zeros(0, int)
    return Lines(text, np.zeros(len(text), int), np.concatenate([np.zeros((0, width), np.float32), *found])), rows["quality"].to_numpy()


def score_documents(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``n_lines`` (with words), ``bad_lines`` and ``score`` (0 to 1, higher is better) of every row.

    Texts without a word, null ones included, get the share of good documents that the field has seen.
    """
    known = docs.sparkSession.sparkContext.broadcast(field)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, n = lines_of(batch["text"]), len(batch)
            good = known.value.good(lines)
            weight = np.bincount(lines.text, lines.chars, n)
            score = np.where(weight > 0, np.bincount(lines.text, lines.chars * good, n) / np.maximum(weight, 1), known.value.share)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.bincount(lines.text, minlength=n)), pa.array(np.bincount(lines.text[good < 0.5], minlength=n)),
                 pa.array(np.clip(score, 0, 1))], ["doc_id", "n_lines", "bad_lines", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, n_lines long, bad_lines long, score double")


def document_quality(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """Score every document by a field learnt from ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    return score_documents(docs, fit(*labelled_sample(docs, labels, size)))
