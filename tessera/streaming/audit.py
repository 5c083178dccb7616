"""Continuous delivery audit over log files arriving in a folder.

Lines are counted per (180 s window sliding by 60 s, message) with an event-time watermark, so
state is dropped once a window closes; closed windows are appended to a durable Parquet table by
the exactly-once file sink. A second query follows that table and reports a message once all its
windows have closed: those with exactly three lone windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.tables import RECEIPT_LOGS

WINDOW_COUNTS = "window_start timestamp, window_end timestamp, message string, n_lines bigint"


def start_audit_stream(spark: SparkSession, log_dir: str, table_dir: str, checkpoint_dir: str,
                       delay: str = "2 minutes", files_per_batch: int = 1) -> StreamingQuery:
    """Watch ``log_dir`` for CSV log files (message,timestamp,level) and append closed window counts."""
    lines = (spark.readStream.schema(RECEIPT_LOGS).option("maxFilesPerTrigger", files_per_batch)
             .option("header", "false").csv(log_dir))
    counts = (lines.withWatermark("timestamp", delay)
              .groupBy(F.window("timestamp", "180 seconds", "60 seconds").alias("w"), "message")
              .agg(F.count(F.lit(1)).alias("n_lines"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "message",
                      "n_lines"))
    return (counts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start(table_dir))


def closed_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The durable table of closed window counts."""
    return spark.read.parquet(table_dir)


def start_report_stream(spark: SparkSession, table_dir: str, report_dir: str, checkpoint_dir: str,
                        quiet: str = "30 minutes") -> StreamingQuery:
    """Follow the table of closed windows and report each message that is alone in exactly three of them.

    A message is judged once, when its last window closed ``quiet`` ago: so long may a line come late and
    still count. State is held for messages that wait for this, and closed windows are read only once.
    """
    windows = spark.readStream.schema(WINDOW_COUNTS).parquet(table_dir).withWatermark("window_end", "0 seconds")
    found = windows.groupBy(F.session_window("window_end", quiet), "message").agg(
        F.count_if(F.col("n_lines") == 1).alias("lone_windows")).where("lone_windows = 3")
    return (found.select("message", "lone_windows").writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(report_dir))


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The unpaired messages reported so far: message, lone_windows."""
    return spark.read.schema("message string, lone_windows bigint").parquet(report_dir)


def report_total(spark: SparkSession, report_dir: str) -> DataFrame:
    """How many messages were reported so far, as one row."""
    return read_report(spark, report_dir).agg(F.count(F.lit(1)).alias("unpaired_messages"))
