"""Exact de-duplication that keeps frequent texts away from the shuffle.

Texts are compared by the SHA-256 of their A-Z-lower-cased form. A mergeable
Misra-Gries sketch names the digests that may be frequent. Their true counts are then
taken, and the winners, at most ``HEAVY`` rows, go to every task, so that a text that
fills a third of the corpus is settled where its rows are read. All other
digests are rare and are grouped by an ordinary shuffle of digests and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import lower_ascii, whole

HEAVY = 1000
TRACKED = 65_536  # digests that the sketch tracks; any with more than about rows / 50,000 copies is found


def digest(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(lower_ascii(whole(text)), 256)


def heavy_digests(keys: DataFrame) -> DataFrame:
    """``digest``, ``copies`` and ``keep_id`` of the most frequent repeated digests; at most ``HEAVY`` rows."""
    top = keys.agg(F.expr(f"approx_top_k(digest, {HEAVY}, {TRACKED})").alias("top"))
    candidates = top.select(F.explode("top.item").alias("digest"))
    return (keys.join(F.broadcast(candidates), "digest")
            .groupBy("digest").agg(F.count("*").alias("copies"), F.max("doc_id").alias("keep_id"))
            .where("copies > 1").checkpoint())


def duplicate_report(docs: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, the ``keep_id`` that stays, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the largest doc_id stays; null ids lose to any other. Null and empty texts are
    equal. Rows that repeat an id and its text count one by one and share their verdict.
    """
    checkpoint_root(docs.sparkSession)
    keys = docs.select("doc_id", digest("text").alias("digest")).checkpoint()
    joined = keys.join(F.broadcast(heavy_digests(keys)), "digest", "left")
    same = Window.partitionBy("digest")
    rare = joined.where("copies is null").select(
        "digest", "doc_id", F.count("*").over(same).alias("copies"), F.max("doc_id").over(same).alias("keep_id"))
    return joined.where("copies is not null").select(*rare.columns).unionByName(rare).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def keep_last_copy(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, the one with the largest doc_id, with its columns unchanged.

    Unlike in the report, rows that repeat an id and its text are copies too: one of them stays.
    """
    checkpoint_root(docs.sparkSession)
    heavy = heavy_digests(docs.select("doc_id", digest("text").alias("digest")))
    rows = docs.select("doc_id", digest("text").alias("digest"), F.struct(*docs.columns).alias("row"))
    left = rows.join(F.broadcast(heavy), "digest", "left").where("copies is null or doc_id <=> keep_id")
    order = Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    return left.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("row.*")
