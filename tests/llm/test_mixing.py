"""The mixed order holds every row once and stays within a block of the target shares."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from levylens.llm import mixing


@pytest.mark.parametrize("seed", range(6))
def test_cycle_stays_within_one_block_of_each_share(seed):
    rng = random.Random(seed)
    parts = [rng.randint(1, 30) for _ in range(rng.randint(1, 12))]
    slots = mixing.interleave(parts)
    order = {s: i for i, row in enumerate(slots) for s in row}
    assert sorted(order) == list(range(sum(parts)))
    done = Counter()
    for now in range(sum(parts)):
        done[order[now]] += 1
        assert all(abs(done[i] - p * (now + 1) / sum(parts)) < 1 for i, p in enumerate(parts))


def docs(spark):
    rows = [(i, "big" if i % 3 else ["a", "b", None, "c"][i // 3 % 4]) for i in range(900)] + [(None, "a"), (3, "a"), (3, "a")]
    return spark.createDataFrame(rows, "doc_id long, source string").withColumns({"stream": F.lit("mine"), "text": F.lit(None).cast("string")})


@pytest.mark.parametrize("block_rows", [1, 7])
def test_all_rows_are_placed_once_at_their_weights(spark, block_rows):
    got = mixing.mixed_order(docs(spark).select("doc_id", "source"), {"big": 2, "a": 1, "none": 4}, 1, block_rows).collect()
    assert len(got) == 903
    sizes = Counter(r.block for r in got)
    assert sorted(sizes) == list(range(len(sizes))) and len({(r.block, r.place) for r in got}) == 903
    assert len({(r.block, r.source == "big", r.source == "a") for r in got}) == len(sizes)
    # "a" ends first; until then half of the blocks come from "big".
    start = {r.block: r.source for r in got if r.block < 40}
    assert abs(sum(s == "big" for s in start.values()) - 20) < 1


def test_mix_keeps_rows_and_columns(spark):
    table = docs(spark)
    got = mixing.mix(table, {"big": 2}, 1)
    assert got.columns == table.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, table.collect()))
    assert mixing.mix(table.limit(0), {"big": 2}, 1).count() == 0


def test_each_source_is_interleaved_at_its_own_share(spark):
    rows = [(i, s) for s, n in (("a", 400), ("b", 120), ("c", 100), (None, 110), ("last", 50)) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string")
    got = sorted(mixing.mixed_order(table, {"a": 4, "last": 0, "absent": 7}, 3).collect(), key=lambda r: r.block)
    assert [r.block for r in got] == list(range(len(rows)))
    seen = Counter()
    for n, r in enumerate(got[:600], 1):
        seen[r.source] += 1
        if max(seen["b"], seen["c"], seen[None]) < 100:
            assert abs(seen["a"] - 4 / 7 * n) < 1 and all(abs(seen[s] - n / 7) < 1 for s in ("b", "c", None))
    assert {r.source for r in got[-50:]} == {"last"}
    assert mixing.mixed_order(table, {s: 0 for s in ("a", "b", "c", "last")}, 0).distinct().count() == len(rows)
    with pytest.raises(ValueError):
        mixing.mixed_order(table, {"a": -1}, 3)


def test_written_tables_keep_the_mixed_order(spark, scratch):
    table = docs(spark)
    assert mixing.stored_place(table) is None
    mixing.mix(table, {"big": 2}, 1).write.parquet(f"{scratch}/mixed")
    stored = spark.read.parquet(f"{scratch}/mixed")
    got = [r.source for r in stored.select("source", mixing.stored_place(stored).alias("at")).orderBy("at").collect()]
    want = mixing.mixed_order(table.select("doc_id", "source"), {"big": 2}, 1).orderBy("block").collect()
    assert got == [r.source for r in want]
