"""Receipt logging as a continuous job: one text line per transcript record read.

Lines are ``topic partition offset,yyyy-MM-dd HH:mm:ss,INFO``; each non-empty micro-batch becomes
one text file, and the file sink's checkpointed log means a restart neither skips nor repeats
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.radio import receipt_lines, receipt_text
from tessera.sources.tables import TRANSCRIPTS
from tessera.sources.topics import Source, read_topic


def start_receipt_stream(spark: SparkSession, source: Source, log_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1) -> StreamingQuery:
    """Start the query writing one receipt line per transcript record read.

    Lines are made by all tasks; only the short lines themselves meet in the batch's one file.
    """
    records = read_topic(spark, source, TRANSCRIPTS, files_per_batch=files_per_batch)
    return (receipt_text(receipt_lines(records)).repartition(1).writeStream.format("text")
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(log_dir))


def read_receipts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Parse written receipt lines back into (message, logged_at, level)."""
    parts = F.split(F.col("value"), ",")
    return spark.read.text(log_dir).select(
        parts[0].alias("message"), F.to_timestamp(parts[1], "yyyy-MM-dd HH:mm:ss").alias("logged_at"),
        parts[2].alias("level"))
