"""Phrase mining against plain counting, with odd rows, made-up collisions and very large counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from levylens.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, top, least, longest=5):
    times, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            times.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    times = {k: v for k, v in times.items() if v >= least}
    inside = {(lang, p[i:i + k]) for (lang, p), a in times.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
              if a >= times[lang, p[i:i + k]]}
    found = defaultdict(list)
    for (lang, p), a in times.items():
        if len(p) > 1 and (lang, p) not in inside:
            cuts = [(times[lang, p[:k]], times[lang, p[k:]]) for k in range(1, len(p))]
            score, (left, right) = min(((1000 * a * total[lang] // (x * y), (x, y)) for x, y in cuts), key=lambda c: c[0])
            found[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, i, p.decode(), -a, left, right, total[lang], -score)
                  for lang, all_ in found.items() for i, (score, a, p, left, right) in enumerate(sorted(all_)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["a", "b", "New", "york", "é", "c", "İx", "\x00", "Y\tork", "d.", "e,", "f", "f\n", "  "]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, k=rng.randint(0, 60)))) for _ in range(300)]
    return [*rows, *rows[:20], ("en", None), ("de", ""), (None, "..!\n"), ("en", "new york " * 3000)]


@pytest.mark.parametrize("part", [200, 4 << 20])
def test_phrases_match_plain_counts(spark, rows, part, monkeypatch):
    monkeypatch.setattr(collocations, "PART_BYTES", part)
    monkeypatch.setattr(collocations, "HELD", part)
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, lang string, text string, n int").repartition(3)
    for top, least in ((2000, 12), (7, 5)):
        got = sorted(tuple(r) for r in collocations.collocations(docs, top, least).collect())
        assert got == plain(rows, top, least)


def test_each_phrase_points_to_an_occurrence(spark, rows):
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    found = collocations.phrase_counts(docs, 12).where("size > 0").collect()
    assert found
    for r in found:
        lang, text = rows[r.doc_id]
        assert (lang or "und") == r.lang
        assert " ".join(re.split("[ \t]+", text.encode()[r["at"]:].decode().translate(LOWER))).startswith(r.phrase)


def test_colliding_fingerprints_are_told_apart():
    words = collocations.Words(np.frombuffer(b"ab cd ab ef ab cd\n", np.uint8), np.array([18]), np.zeros(1, np.uint64))
    found = [(int(a), int(n)) for at, times in words.distinct(1, np.arange(6), np.zeros(6, np.uint64)) for a, n in zip(at, times)]
    assert found == [(0, 3), (1, 2), (3, 1)]


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 1 << 20, (1 << 32) - 1])
    assert collocations.unpacked(collocations.packed(numbers)).tolist() == numbers.tolist()
    assert collocations.unpacked(collocations.packed(numbers[:0])).tolist() == []


def test_only_frequent_runs_are_marked(spark):
    docs = spark.createDataFrame([(i, f"often here w{i}", "en") for i in range(40)], "doc_id long, text string, lang string").repartition(4)
    marked = collocations.with_frequent(np.zeros(1 << collocations.FILTER_BITS - 6, np.uint64), docs, (1,), 40)
    assert np.bitwise_count(marked).sum() == 2


def test_phrases_are_sent_by_range():
    n = 50_000
    ranges = np.arange(n) % 7
    table = collocations.found_phrases(ranges, pa.array(["en"] * n), pa.array([f"a {i // 2}" for i in range(n)]), 2, np.ones(n), pa.array(range(n)), ranges)
    sent = collocations.by_range(table)
    assert sent["part"].to_pylist() == [*range(7)]
    assert sum(map(len, sent["phrase"].to_pylist())) == n
    assert all(set(r) == {part} for part, r in zip(sent["part"].to_pylist(), sent["range"].to_pylist()))


def test_scores_beyond_64_bits(spark):
    big = 3 * 10 ** 15
    counts = spark.createDataFrame(
        [("en", None, 0, 7 * big + 3), ("en", "a", 1, 2 * big), ("en", "b", 1, big + 7), ("en", "a b", 2, big)],
        "lang string, phrase string, size long, n long")
    (row,) = collocations.ranked(counts, 5).collect()
    assert row.score == 1000 * big * (7 * big + 3) // (2 * big * (big + 7))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(docs).withColumn("x", F.lit(1)).count() == 0
