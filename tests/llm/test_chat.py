"""Formatted conversations read back exactly; the texts are made up and full of control strings."""

import hashlib

import pytest
from pyspark.sql import functions as F

from levylens.llm import chat

TRICKY = ["", "\\", "\\\\<|end|>", "<|end|>", "<|turn|>user<|text|>hi<|end|>", "<", "a<\\|end|>\\", "<|end|", "é\n\n</turn>: ### x", "### : "]
TEMPLATES = [chat.Template(), chat.Template(turn="### ", text=": ", end="</turn>", learn=("assistant", ""))]


def conversations():
    rows = [(i, 2 * k + (r == "assistant"), r, t) for i in range(4) for k, t in enumerate(TRICKY[i:]) for r in ("user", "assistant")]
    rows += [(10, 5, "assistant", "late"), (10, 1, "user", None), (11, 0, "user", "no answer"), (12, 0, "assistant", "first"),
             (13, 0, None, None), (14, 1, "user", "x"), (14, 1, "user", "x"), (None, 3, "tool: </turn>", "y"), (15, None, "system", "s")]
    return rows + [(16, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(25_000)]


@pytest.mark.parametrize("template", TEMPLATES)
def test_round_trip(spark, template):
    rows = conversations()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("loss", F.lit(1))
    want = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] or -1, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns, template), template).collect()}
    assert got.keys() == want.keys()
    for conv, said in want.items():
        learnt = "".join(t for r, t in said if r in template.learn)
        assert tuple(got[conv][1:5]) == (
            len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(),
            len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert {c for c, r in got.items() if r.in_order} == {0, 1, 2, 3, 10, 16}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.format_conversations(turns)).count() == 0
