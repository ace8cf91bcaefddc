"""The word and line counts against plain Python, the binomial tail, and certified cutoffs on labelled rows."""

import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from levylens.llm import quality as q

TEXTS = [
    None, "", "  \t\n ", "one", "a b", "a b c a b c a b c", "x y z x y z", "Ab c # <b> &&\r\nAb c\n\nq",
    "same line\nsame line\n \nother\nsame line", "w " * 30_000, " ".join(f"w{i}" for i in range(20_000)),
    "b a b a b a b", "中文 $$$ \U0001f600 end",
]


def expected(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(zip(w, w[1:], w[2:]))
    hit = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if grams[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(re.findall("[A-Z]", text)),
            len(lines), len(lines) - len(set(lines)), len(hit))


def test_signals_match_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: tuple(r[1:]) for r in q.with_signals(docs).select("doc_id", "signals.*").collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("k,n,p", [(0, 100, 0.02), (3, 500, 0.01), (0, 0, 0.1), (7, 2000, 0.005), (40, 50, 0.1)])
def test_binomial_tail(spark, k, n, p):
    exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) if k < n * p else 1
    got = spark.range(1).select(q.at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    assert got == pytest.approx(exact, rel=1e-9)


def corpus(spark, n):
    """Made-up documents: every tenth is full of symbols and labelled bad."""
    rows = [(i, "xx", " ".join(f"w{i}n{j}" + "***" * (i % 10 == 0) for j in range(60)), i) for i in range(n)]
    rows += [(n, None, "too short", 0), (n + 1, "xx", None, 0), (n + 2, "yy", rows[0][2], 0), (None, "xx", rows[1][2], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, kept long")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(n)], "doc_id long, quality int")
    return docs, labels


def test_certified_rule_rejects_junk_and_needs_enough_labels(spark):
    docs, labels = corpus(spark, 2500)
    kept = {r.doc_id: r.kept for r in q.document_verdicts(docs, labels).collect()}
    # Stratum yy has no labels, so its symbols are not judged.
    assert kept == {**{i: i % 10 > 0 for i in range(2500)}, 2500: False, 2501: False, 2502: True, None: True}
    few = q.document_verdicts(docs, labels.where("doc_id < 150")).where("not kept")
    assert {r.doc_id for r in few.collect()} == {2500, 2501}
    enough = q.document_verdicts(docs, labels.where("doc_id < 200")).where("not kept")
    assert enough.where("doc_id < 200").count() == 20


def test_chosen_steps_match_a_search_over_all_steps(spark):
    rng, rows = random.Random(2), []
    for lang, n, odd in (("a", 900, 0.004), ("b", 500, 0.0), ("c", 100, 0.0), (None, 700, 0.03)):
        for _ in range(n):
            good = rng.random() < 0.8
            junk = rng.choice([0, 1, 4, 12, 40]) if not good or rng.random() < odd else 0
            rows.append((lang, int(good), (100, 100, junk, rng.choice([0, 25]), 10, 0, rng.choice([0, 12]) if good else 30)))
    kind = "stratum string, quality int, signals struct<" + ",".join(f"{s}: long" for s in q.SIGNALS) + ">"
    got = {r.stratum: r.step for r in q.certified_steps(spark.createDataFrame(rows, kind)).collect()}

    def rejected(values, i):
        v = dict(zip(q.SIGNALS, values))
        return any(eval(r.measure, v.copy()) > r.cutoffs[i] for r in q.RULES)

    for lang, step in got.items():
        own = [(quality, s) for stratum, quality, s in rows if stratum == lang]
        n, best, want = sum(quality for quality, _ in own), 0, None
        for i in range(len(q.RULES[0].cutoffs)):
            good, bad = (sum(quality == k and rejected(s, i) for quality, s in own) for k in (1, 0))
            if sum(comb(n, k) * 0.02**k * 0.98 ** (n - k) for k in range(good + 1)) > 0.05 / 4:
                break
            if bad - q.GOOD_WEIGHT * good > best:
                best, want = bad - q.GOOD_WEIGHT * good, i
        assert step == want
    assert got["a"] is not None and got["b"] is not None and got["c"] is None


def test_filter_keeps_columns_with_clashing_names_and_empty_tables(spark):
    docs, labels = corpus(spark, 20)
    docs = docs.withColumn("signals", F.lit("mine")).withColumn("quality", F.lit(3))
    got = q.keep_good(docs, labels)
    assert got.columns == docs.columns and got.count() == 22 and got.where("signals = 'mine'").count() == 22
    assert q.keep_good(docs.limit(0), labels.limit(0)).count() == 0
