"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept.
``run`` applies them to the ``documents`` table, writing each result as Parquet to the
shared checkpoint folder and reading it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levylens.llm import exact, jobs, mixing, packing, quality, simhash
from levylens.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, jobs.read(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact.keep_last_copy(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_first_of_group(docs, width=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs, jobs.SOURCE_PARTS, jobs.OTHER_PARTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences in the mixed order, which the files of ``docs`` keep, so the target weights hold all along them."""
    order = mixing.stored_place(docs)
    return jobs.piece_table(packing.pack(docs, jobs.vocabulary(), jobs.SEQUENCE_TOKENS, jobs.END_OF_DOCUMENT, order=order))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
