"""Fingerprints bit by bit, the covering guarantee, and groups against all pairs."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from levylens.llm import simhash as sh


def slow_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    if not w:
        return 0
    grams = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))]
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum((2 * sum(x >> b & 1 for x in h) > len(h)) << b for b in range(64))


def groups(values, radius):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= radius:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {v: find(v) for v in values}


@pytest.mark.parametrize("text", [None, "", "\t", "One", "one TWO", "a b c", "É b C d\x0be f " * 9, "x y " * 70_000])
def test_fingerprint(text):
    assert sh.fingerprint(text) % 2**64 == slow_fingerprint(text)


def test_every_triple_of_bits_is_left_out_by_some_mask():
    masks = sh.covering_masks(3)
    assert len(masks) == 15
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in combinations(range(64), 3))


@pytest.mark.parametrize("crowded", [1, 4, 200])
def test_links_connect_exactly_the_values_within_the_radius(spark, crowded):
    rng = random.Random(crowded)
    values = {rng.getrandbits(64) - 2**63 for _ in range(40)}
    for v in list(values)[:12]:
        for _ in range(12):
            x = v
            for b in rng.sample(range(64), rng.randint(1, 5)):
                x ^= sh._signed(1 << b)
            values.add(x)
    values = sorted(values)
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    links = [(r.src, r.dst) for r in sh.fingerprint_links(df, 3, crowded).collect()]
    assert all((a ^ b) % 2**64 and ((a ^ b) % 2**64).bit_count() <= 3 for a, b in links)
    near = groups([v % 2**64 for v in values], 3)
    joined = {v: v for v in values}
    for _ in values:
        for a, b in links:
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert all((joined[a] == joined[b]) == (near[a % 2**64] == near[b % 2**64]) for a, b in combinations(values, 2))


def test_groups_of_documents(spark):
    base = [f"word{i}" for i in range(400)]
    near = [*base[:399], "changed"]
    texts = {9: base, 4: base, 7: near, 5: ["other"] * 3, 12: [], 11: None, 30: [f"x{i}" for i in range(90)]}
    data = [(i, None if t is None else " ".join(t)) for i, t in texts.items()] + [(5, "other other other"), (None, "lone words here")]
    docs = spark.createDataFrame(data, "doc_id long, text string").withColumn("fp", F.lit("mine"))
    got = {(r.doc_id, r.fingerprint): r.component_id for r in sh.near_duplicate_groups(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in data}
    for (i, fp), c in got.items():
        assert int(fp, 16) == prints[i]
        ids = [j for j, p in prints.items() if p == prints[i] and j is not None]
        assert (c is None and not ids) or c <= min(ids)
    assert got[11, "0" * 16] == 11 and {c for (i, _), c in got.items() if i in (4, 9)} == {4}
    kept = sh.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for (i, _), c in got.items() if i is None or i == c}
    assert sh.near_duplicate_groups(docs.limit(0)).count() == 0
