"""The index against string search, and removed words against all windows of all documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from levylens.llm import fmindex
from levylens.llm import substring as sub


def test_index_counts_every_pattern():
    rng = np.random.default_rng(2)
    text = np.r_[rng.integers(1, 4, 300), 0, rng.integers(1, 4, 70), 0]
    index = fmindex.FmIndex(text, 5)
    for n in (1, 2, 5, 9):
        for at in range(0, 290, 17):
            lo, hi = np.array([0]), np.array([len(text)])
            for c in text[at:at + n][::-1]:
                lo, hi = index.extend(np.array([c]), lo, hi)
            here = [i for i in range(len(text) - n + 1) if (text[i:i + n] == text[at:at + n]).all()]
            assert sorted(index.suffixes[lo[0]:hi[0]]) == here


def test_earliest_owner_of_each_window():
    rng = np.random.default_rng(3)
    for width in (3, 4, 50):
        base = rng.integers(0, 3, 400)
        parts = [base[a:a + n].astype(np.uint64) for a, n in zip(rng.integers(0, 200, 25), rng.integers(width, 190, 25))]
        owners = rng.permutation(25)
        got = fmindex.earliest_owners(parts, owners, width)
        seen = {}
        for p, o in sorted(zip(parts, owners), key=lambda x: -x[1]):
            seen.update({tuple(p[i:i + width]): o for i in range(len(p) - width + 1)})
        for p, g in zip(parts, got):
            assert g.tolist() == [seen[tuple(p[i:i + width])] for i in range(len(p) - width + 1)]


def brute(docs):
    first, out = {}, {}
    split = {i: (t or "").encode().split() for i, t in docs.items()}
    for i in sorted(split):
        for a in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][a:a + 50]), i)
    for i, w in split.items():
        gone = {a + k for a in range(len(w) - 49) if first[tuple(w[a:a + 50])] < i for k in range(50)}
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def test_removed_words_match_all_windows(spark):
    rng = random.Random(5)

    def fresh(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passages = [fresh(n) for n in (49, 50, 51, 120, 400)]
    docs = {}
    for i in range(120):
        parts = [fresh(rng.randrange(60)) + rng.choice(passages)[rng.randrange(3):] for _ in range(rng.randrange(4))]
        docs[i * 3 % 127] = " \n".join(sum(parts, fresh(5)))
    docs |= {200: "same " * 5000, 201: "same " * 70, 130: "same " * 49, 202: None, 203: "", 204: docs[3] + " x", 205: docs[3]}
    rows = [*docs.items(), (None, docs[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"start": F.lit("a"), "kept": F.lit(1)})
    got = {r.doc_id: tuple(r[1:]) for r in sub.remove_repeats(table).collect()}
    assert got.pop(None)[1] == 0
    assert got == brute(docs)
    assert sub.remove_repeats(table.limit(0)).count() == 0
