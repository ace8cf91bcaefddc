"""Per-year parcel totals maintained by Structured Streaming.

Repeated rows are dropped by a streaming de-duplication on (pin, year) whose
state lives in the checkpoint, so copies arriving in later batches, or late
rows of an earlier year, are counted exactly once. Each micro-batch appends
the updated year rows, tagged with the batch id, to the output table; the
current totals are the newest row per year. A batch replayed after a failure
appends identical rows under the same id, so the result does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.schemas import SCHEMAS


def as_stream_path(path: str) -> str:
    """A glob matching exactly ``path``, accepted by the file stream source for a file or a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


BATCH_BYTES = 1 << 30  # of files in one micro-batch; each has a fixed cost, as it commits the state of every partition


def year_totals_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    rows = (spark.readStream.schema(SCHEMAS["parcel_years"])
            .option("maxBytesPerTrigger", batch_bytes).parquet(source))
    distinct = rows.dropDuplicates(["pin", "year"])
    return distinct.groupBy("year").agg(
        F.count(F.lit(1)).alias("pins"), F.sum("av_clerk").alias("av_clerk_total"),
        F.sum("tax_bill_total").alias("bill_total"),
        F.count_if(F.col("tax_bill_total") == 0).alias("zero_bills"))


def run_year_totals(spark: SparkSession, source: str, checkpoint: str, output: str,
                    batch_bytes: int = BATCH_BYTES) -> None:
    """Process every file available under ``source`` and stop; rerun to resume from the checkpoint.

    The de-duplication state holds one key per parcel-year, so it is kept in the
    RocksDB state store, which spills to local disk and is snapshotted to the
    checkpoint instead of living on the JVM heap.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)

    query = (year_totals_stream(spark, source, batch_bytes).writeStream
             .outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(append_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_year_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current totals: the newest appended row of each year."""
    df = spark.read.parquet(output)
    # One row per year and batch; years are few, so this window stays small.
    newest = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("batch_id")))
    return (df.withColumn("_n", newest).where(F.col("_n") == 1)
            .select("year", "pins", "av_clerk_total", "bill_total", "zero_bills"))
