"""The stages chained over the sample tables and over a table with odd rows."""

import os

import corpus_pipeline as cp
from levylens.llm import jobs


def test_each_stage_keeps_a_subset_and_the_last_packs_all_of_it(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = jobs.read(spark, folder, "documents").cache()
    for name, stage in cp.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.columns == docs.columns
        assert left.exceptAll(docs).count() == 0
        assert name != "source mixing" or left.count() == docs.count()
        docs = left
    packed = cp.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_odd_rows_pass_through_all_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    good = " ".join(f"word{i}" for i in range(70))
    rows = [(None, good, None, None, None), (1, None, "en", "src0", 0), (2, "", None, None, None), (3, good, "en", "src0", 3),
            (3, good, "en", "src0", 3), (4, good + " more", "xx", "", None), (5, " ".join(f"{i}" for i in range(200_000)), "en", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in cp.STAGES:
        docs = stage(spark, docs, folder)
    assert {r.doc_id for r in docs.collect()} >= {3, 5}


def test_target_weights_hold_along_the_sequences(spark, scratch, monkeypatch):
    """Made-up sources of unequal size: while both last, each stretch of sequences has them at their weights."""
    monkeypatch.setattr(jobs, "SOURCE_PARTS", {"small": 1, "large": 1})
    monkeypatch.setattr(jobs, "OTHER_PARTS", 0)
    rows = [(i, f"words of text {i} " * 400, "small" if i % 4 == 0 else "large") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cp.mix_sources(spark, docs, "").write.parquet(f"{scratch}/mixed")
    packed = cp.pack_sequences(spark, spark.read.parquet(f"{scratch}/mixed"), "").collect()
    stretches = {}
    for r in packed:
        stretches.setdefault(r.sequence_id >> 32, set()).add(r.doc_id)
    shares = [sum(i % 4 == 0 for i in s) / len(s) for _, s in sorted(stretches.items())]
    assert len(shares) > 4 and abs(shares[0] - 0.5) < 0.01 and abs(shares[1] - 0.5) < 0.01 and shares[-1] == 0
