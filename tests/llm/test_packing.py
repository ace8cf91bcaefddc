"""Packing as an exact round trip through the tokenizer, with odd and very long rows."""

import json
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from levylens.llm import packing

TEXTS = [None, "", " \n", "Hello World! it's 42", "é ́x  y z\x1cq ΑΣ ς", "<|endoftext|> a<|startoftext|>b", "long words here " * 9000,
         *[f"the cat number {i} sat on mat {i % 7} " * (i % 90) for i in range(200)]]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_each_token_is_packed_once(spark, vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    data = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])]
    docs = spark.createDataFrame(data, "doc_id long, text string").withColumns({"ids": F.lit(1), "start": F.lit("x")})
    got = packing.pack(docs, vocabulary, size=512, shard_tokens=40_000).collect()
    ids = {}
    for r in sorted(got, key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length > 0
        ids.setdefault(r.doc_id, []).append(r)
    for doc, text in data:
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        rows = ids[doc][::2] if doc == 3 else ids[doc]
        if doc != 3:
            assert [r.start for r in rows] == list(np.cumsum([0, *[r.length for r in rows]])[:-1])
            assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == want
        assert all(r.doc_tokens == len(want) for r in rows)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    short = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
        short += end < 512
    assert short <= 1 + round(sum(r.length for r in got) / 40_000)


def test_latin_words_are_joined_by_rank(vocabulary):
    texts = ["Unheard-of wordlings, don't they're IT'S 'sun 12345 ÀÉ×÷ÿ ß!?", "aaaaaaa banananana\tmississippississippi", *filter(None, TEXTS[7:])]
    want = [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]
    encoder = packing.WordEncoder(vocabulary, "H", packing.word_ranks(vocabulary))
    encoder.tokenizer = None
    assert [np.frombuffer(x, "H").tolist() for x in encoder(pa.array(texts))] == want


def test_ranks_need_a_vocabulary_in_the_order_of_merges(vocabulary, tmp_path):
    with open(vocabulary, encoding="utf-8") as file:
        found = json.load(file)
    vocab, merges = found["model"]["vocab"], found["model"]["merges"]
    (a, b), (c, d) = merges[0], merges[1]
    vocab[a + b], vocab[c + d] = vocab[c + d], vocab[a + b]
    changed = tmp_path / "changed.json"
    changed.write_text(json.dumps(found))
    assert packing.word_ranks(vocabulary) and packing.word_ranks(str(changed)) is None
    want = Tokenizer.from_file(str(changed)).encode("in the thin", add_special_tokens=False).ids
    assert np.frombuffer(packing.WordEncoder(str(changed), "H", None)(pa.array(["in the thin"]))[0], "H").tolist() == want


def test_scores_match_bm25_and_neighbours_join_their_seed():
    rng = np.random.default_rng(1)
    pieces = [rng.integers(0, 50, rng.integers(1, 60)) for _ in range(30)]
    idf = rng.random(50)
    scores = packing.Bm25Index(pieces, idf, 30.0).scores(4)
    for j, p in enumerate(pieces):
        want = sum(idf[t] * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(p) / 30)) for t in set(pieces[4]) if (f := (p == t).sum()))
        assert scores[j] == pytest.approx(want)
    alike = [np.full(10, 1), np.full(10, 2), np.full(10, 1), np.full(10, 2)]
    assert packing.fill_windows(alike, np.ones(3), 10.0, 20) == [[(0, 0, 10), (2, 0, 10)], [(1, 0, 10), (3, 0, 10)]]


def test_pieces_on_one_subject_meet_across_shards(spark, vocabulary):
    subjects = ["violin", "harbour", "glacier", "tractor", "senate", "pepper", "planet", "carpet"]
    docs = spark.createDataFrame([(i, f"{subjects[i % 8]} and the " * 30) for i in range(800)], "doc_id long, text string")
    got = packing.pack(docs, vocabulary, size=512, shard_tokens=8_000).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, set()).add(r.doc_id % 8)
    assert len({s >> 32 for s in sequences}) > 5
    assert sum(len(s) == 1 for s in sequences.values()) > 0.8 * len(sequences)


def test_sequences_follow_a_given_order(spark, vocabulary):
    docs = spark.createDataFrame([(i, f"text number {i} " * (i % 40)) for i in range(600)], "doc_id long, text string")
    got = packing.pack(docs, vocabulary, size=256, shard_tokens=5_000, order=-F.col("doc_id")).collect()
    stretches = {}
    for r in got:
        stretches.setdefault(r.sequence_id >> 32, set()).add(r.doc_id)
    ends = [(max(s), min(s)) for _, s in sorted(stretches.items())]
    assert len(ends) > 5 and all(a[1] >= b[0] for a, b in zip(ends, ends[1:]))


def test_empty_table(spark, vocabulary):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
