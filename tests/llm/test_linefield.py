"""The line field against sums over all labellings, and its scores on held-out documents."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from levylens.llm import linefield


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(2)
    text = np.repeat([0, 1, 3], [4, 1, 6])
    good, follow = rng.normal(size=len(text)), rng.normal(size=(2, 2))
    p, pairs = linefield.forward_backward(good, text, follow)
    want, turns = [], np.zeros((2, 2))
    for t in np.unique(text):
        own = good[text == t]
        labels = np.array([*itertools.product([0, 1], repeat=len(own))])
        weight = np.exp(labels @ own + follow[labels[:, :-1], labels[:, 1:]].sum(1))
        weight /= weight.sum()
        want.extend(weight @ labels)
        np.add.at(turns, (labels[:, :-1], labels[:, 1:]), weight[:, None])
    assert p == pytest.approx(want) and pairs == pytest.approx(turns)


def test_line_features():
    texts = ["One two.\n\n  \nSAME same same\nOne two.", "é# 12"]
    lines = linefield.lines_of(pa.array([texts[0], None, "", texts[1]]))
    assert lines.text.tolist() == [0, 0, 0, 3] and lines.chars.tolist() == [8, 14, 8, 5]
    symbols, capitals, digits, marks, again, _, _, _, repeated, closed = lines.features.T
    assert symbols[:3].tolist() == [0, 0, 0] and symbols[3] == pytest.approx(0.5)
    assert capitals[1] == pytest.approx(4 / 12) and digits[3] == pytest.approx(0.5 ** 0.5) and marks[0] == pytest.approx(1 / 7)
    assert again.tolist() == pytest.approx([0, 1 / 3, 0, 0])
    assert repeated.tolist() == [0, 0, 1, 0] and closed.tolist() == [1, 0, 1, 0]


def make(rng, good):
    """Made-up prose or junk of several lines; junk starts with a line of prose now and then."""
    words = ["the", "parcel", "was", "sold", "again", "in", "spring", "for", "less", "money"]
    prose = [" ".join(rng.choices(words, k=rng.randint(4, 15))).capitalize() + "." for _ in range(rng.randint(1, 8))]
    junk = [rng.choice([" | ", "$$ ", "!! "]).join(rng.choices(words, k=rng.randint(4, 15))) for _ in range(rng.randint(3, 9))]
    return "\n".join(prose if good else prose[:rng.randint(0, 1)] + junk)


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(8)
    data = [(i, make(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    odd = [(400, None, 1), (401, "", 1), (402, "\n \n", 0), (None, "No id.", None), (1, data[1][1], 1), (403, data[1][1] * 3000, 1)]
    docs = spark.createDataFrame([(*r, "x") for r in [*data, *odd]], "doc_id long, text string, quality int, score string")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", "quality", "text")
    got = linefield.document_quality(docs, labels, size=150).collect()
    assert len(got) == len(data) + len(odd)
    score = {r.doc_id: r.score for r in got}
    right = [(score[i] >= 0.7) == bool(q) for i, _, q in data if i % 2]
    assert sum(right) / len(right) > 0.97
    assert score[400] == score[401] == score[402] and 0 < score[400] < 1 and score[403] > 0.7
    assert all(0 <= r.score <= 1 and 0 <= r.bad_lines <= r.n_lines for r in got)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "One line."), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in linefield.document_quality(docs, none).collect()] == [0.5, 0.5]
    assert linefield.document_quality(docs.limit(0), none).count() == 0
