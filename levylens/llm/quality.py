"""Quality rules whose cutoffs are certified on labelled documents.

Each rule measures one kind of junk and rejects documents above a cutoff. All rules
tighten together, in steps from the most lenient to the strictest. Rejecting a good document is the risk to
control: a step may be used in a stratum (a language) only if an exact binomial test
on the labelled documents shows that the rules together reject at most a given share of
the good ones there. Testing goes from step to step and stops at the first failure, so the steps
need no correction among themselves; strata share the allowed error probability.
Of the certified steps, the one with the best balance is used, where losing a
good document weighs as much as catching ``GOOD_WEIGHT`` bad ones. A stratum with too
few labels gets no step and keeps all its documents that pass the base rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import bounded_broadcast
from ..session import checkpoint_root
from .text import SPACES, whole, words


@dataclass(frozen=True)
class Rule:
    """Reject documents whose ``measure`` (SQL over the signal columns) exceeds a cutoff."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]  # one per step, from the most lenient to the strictest


RULES = (
    Rule("symbols", "100 * n_symbols / word_chars", (30, 20, 15, 10, 7, 5, 3, 2)),
    Rule("capitals", "100 * n_capitals / word_chars", (80, 70, 60, 50, 40, 35, 30, 20)),
    Rule("repeats", "100 * n_repeat_words / n_words", (45, 40, 35, 30, 25, 20, 15, 10)),
    Rule("same_lines", "100 * n_dup_lines / n_lines", (80, 70, 60, 50, 40, 35, 30, 20)),
)

GOOD_WEIGHT = 10

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def _repeat_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are sorted by a 64-bit hash, so equal ones are neighbours; the words
    under the repeated windows are then counted once each from left to right.
    Texts whose windows are all different need no sort.
    """
    def covered(hashes: Column) -> Column:
        sorted_ = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        again = F.transform(F.array(sorted_), lambda w: F.filter(
            w, lambda x, i: (x["h"] == F.get(w, i - 1)["h"]) | (x["h"] == F.get(w, i + 1)["h"])))[0]
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(F.array_sort(F.transform(again, lambda x: x["at"])), start, lambda a, at: F.struct(
            (at + 3).alias("end"), (a["n"] + at + 3 - F.greatest(at, a["end"])).alias("n")))["n"]

    # One-element arrays bind a value that is used more than once, so that it is made once.
    hashes = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), lambda i: F.xxhash64(
        F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))
    return F.when(F.size(tokens) < 3, 0).otherwise(F.transform(F.array(hashes), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))[0])


def with_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the struct column ``signals`` with the counts in ``SIGNALS``, over the whole text."""
    text = whole(text_col)

    def count(t: Column, lines: Column) -> Column:
        values = (
            F.size(t), F.char_length(F.array_join(t, "")),
            F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
            F.char_length(F.regexp_replace(text, "[^A-Z]+", "")),
            F.size(lines), F.size(lines) - F.size(F.array_distinct(lines)), _repeat_words(t))
        return F.struct(*[v.cast("long").alias(n) for n, v in zip(SIGNALS, values)])

    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    bound = F.array(F.struct(words(text_col).alias("t"), filled.alias("l")))
    # Spark never repeats what a generator makes, however often the counts are used later.
    return docs.drop("signals").select("*", F.explode_outer(F.transform(bound, lambda b: count(b["t"], b["l"]))).alias("signals"))


def base_failed(min_words: int = 50, max_repeats: int = 50) -> Column:
    """Too few words, or more than ``max_repeats`` percent of them in repeated windows."""
    n = F.col("signals.n_words")
    return (n < min_words) | (100 * F.col("signals.n_repeat_words") > max_repeats * n)


def _first_step(rule: Rule) -> Column:
    """The step from which the rule rejects a document; the number of steps (never) where its measure isn't defined."""
    parts = rule.measure
    for s in SIGNALS:
        parts = parts.replace(s, f"signals.{s}")
    value = F.try_divide(*[F.expr(p).cast("double") for p in parts.split(" / ")])
    return F.when(value.isNull(), len(rule.cutoffs)).otherwise(sum((value <= c).cast("int") for c in rule.cutoffs))


def at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``; 1 where ``k`` reaches the mean.

    Terms are built from logarithms, so large samples don't underflow.
    """
    ratio, first = math.log(p / (1 - p)), n * math.log1p(-p)
    start = F.struct(first.cast("double").alias("term"), F.exp(first.cast("double")).alias("sum"))

    def step(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + ratio
        return F.struct(term.alias("term"), (a["sum"] + F.exp(term)).alias("sum"))

    tail = F.when(k > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), start, step)["sum"])
    return F.when(k >= n * p, 1.0).otherwise(F.coalesce(tail, start["sum"]))


def certified_steps(labelled: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05,
                    rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per ``stratum`` with the ``step`` to use there, null where none is certified.

    ``labelled`` has ``stratum``, ``signals`` and ``quality`` (1 good, 0 bad). With probability
    ``1 - error``, no stratum loses more than ``max_false_rejection`` of its good documents.
    """
    steps = len(rules[0].cutoffs)
    first = F.least(*map(_first_step, rules), F.lit(steps))
    hits = [F.array(*[F.count_if((F.col("quality") == q) & (F.col("first") <= i)) for i in range(steps)]).alias(name)
            for q, name in ((1, "good"), (0, "bad"))]
    table = labelled.select("stratum", "quality", first.alias("first")).groupBy("stratum").agg(
        F.count_if(F.col("quality") == 1).alias("n"), *hits).withColumn("strata", F.count("*").over(Window.partitionBy(F.lit(1))))
    start = F.struct(F.lit(True).alias("open"), F.lit(0).cast("long").alias("gain"), F.lit(None).cast("int").alias("step"))

    def test(a: Column, i: Column) -> Column:
        passed = a["open"] & (at_most(F.get("good", i), F.col("n"), max_false_rejection) <= error / F.col("strata"))
        gain = F.get("bad", i) - GOOD_WEIGHT * F.get("good", i)
        better = passed & (gain > a["gain"])
        return F.struct(passed.alias("open"), F.when(better, gain).otherwise(a["gain"]).alias("gain"),
                        F.when(better, i).otherwise(a["step"]).alias("step"))

    return table.select("stratum", F.aggregate(F.sequence(F.lit(0), F.lit(steps - 1)), start, test)["step"].alias("step"))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are labelled good (``quality`` 1) or bad (0); other labels don't count."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    return docs.join(bounded_broadcast(known), "doc_id")


def judge(docs: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES, **risk) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to documents that have ``lang`` and ``signals``.

    ``labelled`` holds those with a label, too. Rows stay as they are: null text has no words and fails the base rule, a null
    language is a stratum of its own, repeated rows get equal verdicts, and without
    labels only the base rule rejects.
    """
    checkpoint_root(docs.sparkSession)
    sample = labelled.where(~base_failed()).select(F.col("lang").alias("stratum"), "signals", "quality")
    steps = certified_steps(sample, rules=rules, **risk).toDF("_stratum", "_step").checkpoint()
    failed = [F.when(_first_step(r) <= F.col("_step"), r.name) for r in rules]
    return (docs.join(bounded_broadcast(steps, 10_000), F.col("lang").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("failed_rules", F.array_compact(F.array(*failed)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("_stratum", "_step"))


def document_verdicts(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Signals and verdict of every document, without its text.

    The signals are made once and kept in the checkpoint folder, as certifying and judging both read them.
    """
    checkpoint_root(docs.sparkSession)
    signals = with_signals(docs.select("doc_id", "lang", "text")).drop("text").checkpoint()
    return judge(signals, with_labels(signals, labels), **options).select(
        "doc_id", "lang", "signals.*", "base_failed", "failed_rules", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged, whatever these are called.

    Signals are made once for every document and once more for the labelled ones, so no text is stored or shuffled.
    """
    labelled = with_signals(with_labels(docs.select("doc_id", "lang", "text"), labels))
    whole_row = docs.select("lang", "text", F.struct(*docs.columns).alias("row"))
    return judge(with_signals(whole_row), labelled, **options).where("kept").select("row.*")
