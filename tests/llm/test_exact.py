"""Exact groups against a plain-Python grouping, with a text that fills a third of the rows."""

import hashlib
import string

from pyspark.sql import functions as F

from levylens.llm import exact

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def rows():
    texts = ["Hot TEXT"] * 40 + ["hot text"] * 3 + [None, "", "", "É", "é", "ÉA", "Éa", "long " * 50_000] + [f"t{i // 2}" for i in range(60)]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, "t1"), (None, "alone"), (None, "alone")]


def expected(data):
    groups = {}
    for i, t in data:
        groups.setdefault(hashlib.sha256((t or "").translate(LOWER).encode()).hexdigest(), []).append(i)
    out = []
    for d, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, d) for i in ids]
    return out


def key(r):
    return str(r)


def test_report_matches_plain_grouping(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string")
    got = [tuple(r) for r in exact.duplicate_report(docs).collect()]
    assert sorted(got, key=key) == sorted(expected(rows()), key=key)


def test_every_group_keeps_one_row(spark):
    data = rows() + [(5000, "again")] * 30
    docs = spark.createDataFrame(data, "doc_id long, text string").withColumns({"digest": F.lit(1), "copies": F.lit(2), "row": F.lit(3)})
    got = exact.keep_last_copy(docs)
    assert got.columns == docs.columns
    want = {(k, d) for _, k, _, _, d in expected(data)}
    kept = [(r.doc_id, hashlib.sha256((r.text or "").translate(LOWER).encode()).hexdigest()) for r in got.collect()]
    assert len(kept) == len(want) and set(kept) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact.duplicate_report(docs).count() == exact.keep_last_copy(docs).count() == 0
