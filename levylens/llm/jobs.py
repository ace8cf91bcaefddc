"""Corpus jobs: each applies one operator to a whole table of ``data_dir`` and returns one row per item.

Texts, token ids and formatted turns stay with the operators; the jobs return ids, counts
and checksums, by which two runs or two versions of a corpus can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, collocations, exact, linefield, lines, mixing, packing, quality, simhash, substring, urls, wrapper

# Parts of a mixing cycle; sources without an entry get equal shares of the rest.
SOURCE_PARTS = {"src0": 15, "src1": 10, "src2": 10, "src3": 10, "src4": 10}
OTHER_PARTS = 45

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2

GOOD_SCORE = 0.7


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file, by default the one for packing, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = quality.document_verdicts(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "lang", "failed_rules")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return wrapper.extract_pages(read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in passages of earlier ones, and a checksum of the rest."""
    found = substring.remove_repeats(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that nearly repeat a line elsewhere."""
    return lines.line_report(read(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    return exact.duplicate_report(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return urls.url_verdicts(read(spark, data_dir, "pages"), urls.url_rules(spark, URL_RULES))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in an order that holds each source at its target weight."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mixed_order(docs, SOURCE_PARTS, OTHER_PARTS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    return piece_table(packing.pack(read(spark, data_dir, "documents"), vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out, so their labels can test the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~held_out)
    scores = linefield.document_quality(docs, labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
                         "n_lines", "bad_lines")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its pairings are."""
    return alignment.align(read(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(read(spark, data_dir, "documents"))


def piece_table(packed: DataFrame) -> DataFrame:
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
