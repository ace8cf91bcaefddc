import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from levylens.plans.streaming import year_batches
from levylens.streaming import totals as st
from levylens.streaming import upsert as up

from .helpers import frame, parcel_row


def _rows(spark):
    # Made-up arriving rows: repeats within and across batches, and a late row for an earlier year.
    a = [parcel_row("01000000000001", 2020, "517", bill=10.0, av=5), parcel_row("01000000000002", 2020, "517", bill=0.0, av=7)]
    b = [parcel_row("01000000000001", 2021, "517", bill=11.0, av=6), parcel_row("01000000000001", 2020, "517", bill=10.0, av=5)]
    c = [parcel_row("01000000000003", 2020, "663", bill=None, av=9), parcel_row("01000000000003", 2020, "663", bill=None, av=9)]
    return [frame(spark, "parcel_years", x) for x in (a, b, c)]


def test_upsert_is_idempotent_and_restartable(spark, scratch):
    batches = _rows(spark)
    table = os.path.join(scratch, "panel")
    up.apply_batch(spark, table, "b1", batches[0])
    up.apply_batch(spark, table, "b2", batches[1])
    # A restart replays everything; finished batches are skipped, the rest applied.
    up.upsert_batches(spark, table, [("b1", batches[0]), ("b2", batches[1]), ("b3", batches[2])])
    # Re-applying the same rows under a new id changes nothing.
    up.apply_batch(spark, table, "b2-again", batches[1])
    got = sorted((r.pin, r.year, r.av_clerk) for r in up.read_table(spark, table).collect())
    union = batches[0].unionByName(batches[1]).unionByName(batches[2]).distinct()
    assert got == sorted((r.pin, r.year, r.av_clerk) for r in union.collect())
    assert {r.batch_id for r in up.commits(spark, table).collect()} == {"b1", "b2", "b3", "b2-again"}


def test_upsert_survives_a_stop_during_the_write(spark, scratch, monkeypatch):
    first, second, _ = _rows(spark)
    table = os.path.join(scratch, "stopped")
    up.apply_batch(spark, table, "b1", first)

    def stop(*_):
        raise KeyboardInterrupt

    # Both stops come while the second batch rewrites the stored year 2020: within its tasks, and before it is committed.
    broken = second.withColumn("class", F.when(F.col("year") == 2021, F.raise_error(F.lit("stopped"))).otherwise(F.col("class")))
    with pytest.raises(Exception, match="stopped"):
        up.apply_batch(spark, table, "b2", broken)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(DataFrame, "coalesce", stop)
        up.apply_batch(spark, table, "b2", second)
    assert sorted(r.pin for r in up.read_table(spark, table).collect()) == ["01000000000001", "01000000000002"]
    got = up.upsert_batches(spark, table, [("b1", first), ("b2", second)])
    assert sorted((r.pin, r.year) for r in got.collect()) == [
        ("01000000000001", 2020), ("01000000000001", 2021), ("01000000000002", 2020)]


def test_stream_totals_dedupe_across_batches_and_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    batches = _rows(spark)
    batches[0].write.parquet(f"{landing}/part=0")
    work = os.path.join(scratch, "work")
    st.run_year_totals(spark, f"{landing}/*", f"{work}/ck", f"{work}/out")
    for i, b in enumerate(batches[1:], start=1):
        b.write.parquet(f"{landing}/part={i}")
    # Restart from the checkpoint: only new files are read, state remembers the keys already counted.
    st.run_year_totals(spark, f"{landing}/*", f"{work}/ck", f"{work}/out")
    got = {r.year: r for r in st.read_year_totals(spark, f"{work}/out").collect()}
    assert (got[2020].pins, got[2020].av_clerk_total, got[2020].bill_total, got[2020].zero_bills) == (3, 21, 10.0, 1)
    assert (got[2021].pins, got[2021].av_clerk_total) == (1, 6)


def test_small_files_share_a_micro_batch(spark, scratch):
    for i, rows in enumerate(_rows(spark)):
        rows.write.parquet(f"{scratch}/landing/part={i}")
    st.run_year_totals(spark, f"{scratch}/landing/*", f"{scratch}/ck", f"{scratch}/out")
    assert [r.batch_id for r in spark.read.parquet(f"{scratch}/out").select("batch_id").distinct().collect()] == [0]
    st.run_year_totals(spark, f"{scratch}/landing/*", f"{scratch}/ck1", f"{scratch}/out1", batch_bytes=1)
    assert spark.read.parquet(f"{scratch}/out1").select("batch_id").distinct().count() > 1
    assert sorted(st.read_year_totals(spark, f"{scratch}/out").collect()) == sorted(st.read_year_totals(spark, f"{scratch}/out1").collect())


def test_a_year_batch_reads_its_own_rows_only(spark, scratch):
    rows = _rows(spark)[0].unionByName(_rows(spark)[1])
    batches = dict(year_batches(rows, f"{scratch}/arrivals"))
    assert list(batches) == ["year-2021", "year-2020"]
    batch = batches["year-2020"].withColumn("file", F.input_file_name())
    assert set(batch.columns[:-1]) == set(rows.columns)
    files = [r.file for r in batch.collect()]
    assert len(files) == 3 and all("/year=2020/" in f for f in files)
