"""URL allow and block rules, matched by hashed host suffixes and path prefixes.

A rule names a host and a path prefix, and fits the host and its subdomains. Each
address is expanded into its host suffixes times its path folders; rules are
stored under the same kind of key. Addresses meet rules in an equi-join on the
first eight hex digits of the key's SHA-256; the full digest and the rest of the
rule's path are then confirmed, and the longest fitting rule decides.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from .text import whole


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(whole(url), parts, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(whole(url), parts, 2)


def url_rules(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A rule table from (verdict, host, path) tuples, such as ("block", "example.com", "/en/")."""
    return spark.createDataFrame(list(rules), "verdict string, rule_host string, rule_path string")


def _host_suffixes(host: Column, longest: int) -> Column:
    """The host and its parent domains, as far as a rule's host of ``longest`` characters can reach."""
    labels = F.split(F.right(host, F.lit(longest + 1)), "\\.")
    first = F.when(F.char_length(host) > longest, 1).otherwise(0)
    return F.transform(F.filter(F.sequence(F.lit(0), F.size(labels) - 1), lambda i: i >= first),
                       lambda i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def _folders(path: Column, longest: int) -> Column:
    """Each prefix of the path that ends in a slash, and the empty one."""
    parts = F.split(F.left(path, F.lit(longest)), "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.when(i == 0, "").otherwise(
        F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (null if none fits) and ``verdict`` of every row.

    The longest rule wins, and of equal rules with both verdicts the blocking one. Addresses
    without a rule get ``default``. Repeated rows keep their number; rules with a null part never fit.
    """
    host, path = host_and_path("url")
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.dropna(subset=["rule_host", "rule_path"]).distinct()
    reach = rules.agg(F.max(F.char_length("rule_host")), F.max(F.char_length("rule_path"))).first()
    folder = F.regexp_extract("rule_path", "(?s)^(.*/)?", 0)
    keyed = rules.withColumn("rule_digest", F.sha2(F.concat("rule_host", folder), 256)).withColumn(
        "short", F.left("rule_digest", F.lit(8)))
    hits = (addresses.select("host", "path").distinct()
            .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), reach[0] or 0)))
            .withColumn("folder", F.explode(_folders(F.col("path"), reach[1] or 0)))
            .withColumn("digest", F.sha2(F.concat("suffix", "folder"), 256))
            .withColumn("short", F.left("digest", F.lit(8)))
            .join(bounded_broadcast(keyed, 100_000), "short")
            .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = hits.groupBy("host", "path").agg(F.max_by(
        F.struct(rule.alias("rule"), "verdict"), F.struct(F.char_length(rule), F.col("verdict") == "block")).alias("best"))
    return addresses.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
