"""Streaming views of the open-order export as rows arrive.

Running aggregates use ``update`` output mode and a ``foreachBatch`` sink
that writes each micro-batch's changed keys under its batch id. A replayed
batch (after a crash before its commit) overwrites its own folder, so the
log is exactly-once; the current result is, per key, the row of the highest
batch. Only changed keys are written per trigger, so the sink cost follows
the arrival rate, not the size of the state.

The watermark variant closes each snapshot once event time has moved past it
by the lateness allowance, emits it once in ``append`` mode to a file sink
(exactly-once through its metadata log) and drops rows that arrive later.

Every batch loads and saves each partition of the state, however few keys it
holds, and a stream keeps the number of partitions that it started with. So
that number follows the rows that the stream is expected to bring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stocknet.functions.parsing import parse_locale_quantity
from stocknet.functions.rules import sum_quantity
from stocknet.operators.demand import ORDER_TEXT_COLUMNS
from stocknet.plans.reports import daily_open_demand

DEDUPE_KEY = ["snapshot_date", *ORDER_TEXT_COLUMNS]
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_STATE_PARTITION = 1_000_000


def order_stream(spark: SparkSession, source: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Open-order export files under ``source`` as a stream, oldest file first.

    Each micro-batch takes all files that arrived since the last one, so the
    number of batches follows the exports and not the files that hold them.
    ``files_per_trigger`` splits a backlog into smaller batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def running_demand(orders: DataFrame) -> DataFrame:
    """Open demand and row count per (snapshot, material) as rows arrive; the same
    aggregate as the batch daily demand, so a drained stream equals the batch result."""
    return daily_open_demand(orders)


def distinct_export_lines(orders: DataFrame) -> DataFrame:
    """One row per distinct export line (NULL equal to NULL) with its number of copies."""
    return orders.groupBy(*DEDUPE_KEY).agg(F.count(F.lit(1)).alias("n_copies"))


def state_partitions(spark: SparkSession, expected_rows: int) -> int:
    """Partitions for the state of a stream of so many rows: one for each core, more if those would grow too large."""
    return max(spark.sparkContext.defaultParallelism, -(-expected_rows // ROWS_PER_STATE_PARTITION))


def _start(spark: SparkSession, writer: DataStreamWriter, partitions: int | None) -> StreamingQuery:
    """Start a stream with its own number of state partitions; the session keeps its setting."""
    session_wide = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, partitions or session_wide)
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, session_wide)


def _update_log_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    return write


def start_update_log(result: DataFrame, checkpoint: str, output: str, available_now: bool = True,
                     partitions: int | None = None) -> StreamingQuery:
    """Run a streaming aggregate into an update log at ``output``; ``partitions`` (see ``state_partitions``) counts at its first start."""
    writer = (result.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_update_log_writer(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return _start(result.sparkSession, writer, partitions)


def read_update_log(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The current result of an update log: per key, the row of the latest batch."""
    log = spark.read.parquet(output).drop("batch")
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def daily_demand_with_watermark(orders: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Daily demand per (snapshot, material) that is final once the snapshot closes.

    Event time is the snapshot day; rows arriving after event time has passed
    the snapshot by more than ``lateness`` are dropped by the watermark.
    """
    timed = orders.withColumn("_event_time", F.col("snapshot_date").cast("timestamp"))
    return (timed.withWatermark("_event_time", lateness)
            .where(F.col("mat_number").isNotNull())
            .groupBy("_event_time", "snapshot_date", "mat_number")
            .agg(sum_quantity(parse_locale_quantity("orders_quantity")).alias("orders_quantity"),
                 F.count(F.lit(1)).alias("n_rows"))
            .drop("_event_time"))


def start_closed_days(result: DataFrame, checkpoint: str, output: str, partitions: int | None = None) -> StreamingQuery:
    """Append closed snapshots to Parquet at ``output`` and stop when the input is drained; ``partitions`` as in ``start_update_log``."""
    writer = (result.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output).trigger(availableNow=True))
    return _start(result.sparkSession, writer, partitions)
