"""Structured Streaming jobs over the capture landing area.

The capture service lands arrival records as Parquet files; the stream reads them in
landing order (``maxFilesPerTrigger`` bounds a micro-batch).  Every job keeps its
progress in a checkpoint folder, so a stopped job restarts from the last committed
batch:

- Appends to a table go through Spark's file sink, whose commit log makes each
  batch visible exactly once.
- ``foreachBatch`` outputs are written to a folder named by the batch id with
  ``overwrite``, so a batch replayed after a failure replaces its own output instead
  of adding to it.
- Window counts and the ids already emitted by the dedupe live in the state store of the
  checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart._shipping import ship_by_value
from starmart.plans.model import immigration_fact
from starmart.schemas import ARRIVAL_RECORDS_SCHEMA, FACT_SCHEMA
from starmart.session import temporary_settings
from starmart.sources.lake import read_table

ship_by_value(__name__)

DAY_MICROS = 86_400 * 1_000_000
REDUCE_ROWS = 100_000
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def capture_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landed arrival records as a stream, oldest files first."""
    return (
        spark.readStream.schema(ARRIVAL_RECORDS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_arrivals_to_fact(stream: DataFrame, fact_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Append fact rows of every landed record to ``fact_dir``, partitioned by visa category."""
    fact = immigration_fact(stream)
    writer = (
        fact.writeStream.format("parquet")
        .option("path", fact_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("visa_category")
        .outputMode("append")
    )
    return _run(writer, available_now)


def read_streamed_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The streamed fact; only files committed by the sink are read."""
    return spark.read.parquet(fact_dir).select(*[f.name for f in FACT_SCHEMA.fields])


def _batch_writer(root: str, partition_by: list[str] | None = None):
    def write(df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{root.rstrip('/')}/batch_id={batch_id}")

    return write


def stream_daily_port_counts(stream: DataFrame, counts_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Per micro-batch, count fact rows per port and arrival day; late rows add to their own day.

    Each batch's partial counts are stored under its batch id; :func:`read_daily_port_counts`
    adds them up.  Nothing is dropped for lateness.
    """
    # counting per batch keeps no unbounded state in the stream itself
    fact = immigration_fact(stream, columns=["port_of_entry", "arrival_date"])

    def per_batch(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("port_of_entry", "arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))
        _batch_writer(counts_dir)(counts, batch_id)

    writer = fact.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def read_daily_port_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Arrivals per port and day: the per-batch counts added up."""
    parts = spark.read.schema("port_of_entry string, arrival_date date, arrivals bigint, batch_id bigint").parquet(counts_dir)
    return parts.groupBy("port_of_entry", "arrival_date").agg(F.sum("arrivals").cast("bigint").alias("arrivals"))


def late_rows(df: DataFrame, max_days: int = 14) -> tuple[DataFrame, DataFrame]:
    """Split records into (late, on time): late when landed more than ``max_days`` after the
    arrival day's midnight (UTC)."""
    arr = F.when(F.col("arrdate") != 0, F.date_add(F.lit("1960-01-01").cast("date"), F.col("arrdate").try_cast("int")))
    with_date = df.withColumn("__arrival_date", arr)
    # midnight UTC of the arrival day, whatever the session time zone
    delay = F.unix_micros("landed_at") - F.unix_date("__arrival_date").cast("bigint") * F.lit(DAY_MICROS)
    is_late = F.col("__arrival_date").isNotNull() & (delay > F.lit(max_days * DAY_MICROS))
    late = with_date.where(is_late).select(
        "cicid", "source_file", F.col("__arrival_date").alias("arrival_date"), "landed_at",
        F.floor(delay / F.lit(DAY_MICROS)).cast("int").alias("days_late"),
    )
    on_time = with_date.where(~F.coalesce(is_late, F.lit(False))).drop("__arrival_date")
    return late, on_time


def stream_late_records(
    stream: DataFrame, late_dir: str, fact_dir: str, checkpoint_dir: str, max_days: int = 14, available_now: bool = True
):
    """Route late records to ``late_dir``; on-time records go on to the fact in ``fact_dir``."""

    # reading the landed files once for each table takes less time and memory than caching the batch
    def per_batch(df: DataFrame, batch_id: int) -> None:
        late, on_time = late_rows(df, max_days)
        _batch_writer(late_dir)(late, batch_id)
        _batch_writer(fact_dir)(immigration_fact(on_time), batch_id)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows written per batch under ``root``, without the batch id."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return read_table(spark, root, full).drop("batch_id")


LATE_SCHEMA = T.StructType([
    T.StructField("cicid", T.DoubleType()), T.StructField("source_file", T.StringType()),
    T.StructField("arrival_date", T.DateType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("days_late", T.IntegerType()),
])


def _first_landed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row that landed first of each record id, among the rows of one task."""
    held, rows, limit = [], 0, REDUCE_ROWS
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        # waiting until the rows have doubled keeps the sorting in proportion to them
        if rows >= limit:
            held = _one_per_id(held)
            rows = sum(b.num_rows for b in held)
            limit = max(REDUCE_ROWS, 2 * rows)
    if held:
        yield from _one_per_id(held)


def _one_per_id(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    order = np.lexsort([rows[c].to_numpy() for c in ("landed_at", "cicid")])
    _, firsts = np.unique(rows["cicid"].to_numpy()[order], return_index=True)
    return rows.take(pa.array(order[firsts])).to_batches()


def stream_dedupe_records(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Emit only the first landed row of every record id; later copies are dropped.

    Each micro-batch is first reduced to its least-landed row per id, so the outcome does
    not depend on how rows are cut into batches.  The ids emitted so far are keyed state:
    a batch looks up its own ids alone, however many there are in all, and the state and
    the file sink's log bring a restarted job back to its last committed batch.
    """
    spark = stream.sparkSession
    # rows of one id meet in one task, so each id leaves this step once in a batch
    firsts = stream.where(F.col("cicid").isNotNull()).repartition("cicid").mapInArrow(_first_landed, stream.schema)
    writer = (
        firsts.dropDuplicates(["cicid"])
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    # RocksDB stores only the changes of the state after each batch
    with temporary_settings(spark, ROCKSDB):
        return _run(writer, available_now)


def read_deduped_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first landed row of every record id emitted so far."""
    return read_table(spark, out_dir, ARRIVAL_RECORDS_SCHEMA)


def stream_windowed_port_counts(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, watermark: str = "2 hours", available_now: bool = True
):
    """Hourly arrivals per port by landing time; a window closes once the watermark
    passes its end, and rows landing behind the watermark are dropped."""
    fact = immigration_fact(stream, columns=["port_of_entry"], extra=["landed_at"])
    counts = (
        fact.withWatermark("landed_at", watermark)
        .groupBy(F.window("landed_at", "1 hour"), "port_of_entry")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "port_of_entry", "arrivals")
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _run(writer, available_now)

