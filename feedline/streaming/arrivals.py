"""Counts of deliveries as they arrive, however late or out of order.

Each micro-batch adds its own partial counts as one folder of a table, named
by the batch, so a replayed batch overwrites what it wrote before.  Readers add
the partial counts up by key.  No row depends on a watermark, so none is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.parsing import date_from_file_name, file_name_of
from feedline.streaming.ingest import feed_stream

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

ALERT_COUNTS = "file_path string, received_at timestamp, lines bigint"
WINDOW_COUNTS = "window_start timestamp, market string, file_path string, lines bigint"


def _count_batches(spark: SparkSession, source_dir: str, table: str, schema: str, checkpoint: str,
                   count: Callable[[DataFrame], DataFrame], files_per_trigger: int) -> None:
    """Write ``count`` of every new micro-batch to its own folder of ``table``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{table}/batch=-1")
    query = (feed_stream(spark, source_dir, files_per_trigger).writeStream
             .foreachBatch(lambda df, n: count(df).write.mode("overwrite").parquet(f"{table}/batch={n}"))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def late_file_alerts(spark: SparkSession, source_dir: str, state_root: str, files_per_trigger: int = 2) -> None:
    """Count the lines of each delivery; ``late_alerts_table`` tells which are late."""
    root = state_root.rstrip("/")
    _count_batches(spark, source_dir, f"{root}/deliveries", ALERT_COUNTS, f"{root}/_checkpoints/deliveries",
                   lambda df: df.groupBy("file_path", "received_at").agg(F.count(F.lit(1)).alias("lines")), files_per_trigger)


def late_alerts_table(spark: SparkSession, state_root: str, grace_hours: int = 48) -> DataFrame:
    """Deliveries that arrived later than ``grace_hours`` after the start of their report date."""
    counts = spark.read.schema(ALERT_COUNTS).parquet(f"{state_root.rstrip('/')}/deliveries")
    d = date_from_file_name(file_name_of("file_path"))
    after = F.unix_micros("received_at") - F.unix_date(d).cast("bigint") * MICROS_PER_DAY
    late = counts.where(d.isNotNull() & (after > F.lit(grace_hours) * MICROS_PER_HOUR))
    return late.groupBy("file_path", "received_at").agg(F.sum("lines").alias("lines")).select(
        "file_path", "received_at", d.alias("date_reported"),
        ((after - MICROS_PER_DAY) / MICROS_PER_HOUR).cast("bigint").alias("hours_late"), "lines")


def arrival_windows(spark: SparkSession, source_dir: str, state_root: str, files_per_trigger: int = 2) -> None:
    """Count the lines of each file per hour of arrival and market."""
    root = state_root.rstrip("/")
    _count_batches(spark, source_dir, f"{root}/arrivals", WINDOW_COUNTS, f"{root}/_checkpoints/arrivals",
                   lambda df: df.groupBy(F.date_trunc("hour", "received_at").alias("window_start"),
                                         F.substring("Distributor_code", 1, 3).alias("market"),
                                         "file_path").agg(F.count(F.lit(1)).alias("lines")), files_per_trigger)


def arrival_windows_table(spark: SparkSession, state_root: str) -> DataFrame:
    """Files and lines per hour of arrival and market."""
    counts = spark.read.schema(WINDOW_COUNTS).parquet(f"{state_root.rstrip('/')}/arrivals")
    per_file = counts.groupBy("window_start", "market", "file_path").agg(F.sum("lines").alias("lines"))
    return per_file.groupBy("window_start", "market").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))
