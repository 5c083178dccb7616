"""Delivery audit jobs over the receipt log: sliding counts, lone windows and unpaired messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.audit import lone_window_counts, sliding_counts, unpaired
from tessera.session import commit_run, latest_run, run_dir
from tessera.sources.tables import read_table


def sliding_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-log lines per message in 180 s windows sliding by 60 s."""
    return sliding_counts(read_table(spark, data_dir, "receipt_logs"))


def lone_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, its line count and the windows holding exactly one of its lines."""
    return lone_window_counts(sliding_counts(read_table(spark, data_dir, "receipt_logs")))


def delivery_audit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the lone-window table, then report from it the unpaired messages and their total.

    The lone-window table (windows holding one line of a message) is written first; the report is
    a separate read of that table, as a downstream reader would run it.
    """
    out = run_dir(spark, out_dir, "delivery_audit")
    counts = sliding_counts(read_table(spark, data_dir, "receipt_logs"))
    counts.where(F.col("n_lines") == 1).write.parquet(f"{out}/lone_windows")
    report = unpaired(spark.read.parquet(f"{out}/lone_windows"))
    report.write.parquet(f"{out}/unpaired")
    spark.read.parquet(f"{out}/unpaired").agg(F.count(F.lit(1)).alias("unpaired_messages")) \
        .write.parquet(f"{out}/total")
    commit_run(spark, out)
    return spark.read.parquet(f"{out}/unpaired")


def unpaired_total(spark: SparkSession, audit_dir: str) -> int:
    """The total written by the latest run of :func:`delivery_audit_job` into ``audit_dir``."""
    return spark.read.parquet(f"{latest_run(spark, audit_dir)}/total").first()["unpaired_messages"]


def receipt_gaps(audio: DataFrame, transcripts: DataFrame, logs: DataFrame) -> DataFrame:
    """source, message and n_lines of records with fewer than two log lines, and of logged messages
    without a record.

    A record's message is its topic, partition and offset. Records and lines meet in one aggregate,
    so copies and repeated lines are counted before the shuffle.
    """
    message = F.concat_ws(" ", "topic", "partition", "offset").alias("message")
    no, yes = F.lit(False), F.lit(True)
    rows = (audio.select(message, yes.alias("audio"), no.alias("transcript"), F.lit(0).alias("line"))
            .unionByName(transcripts.select(message, no.alias("audio"), yes.alias("transcript"), F.lit(0).alias("line")))
            .unionByName(logs.where("message IS NOT NULL").select(
                "message", no.alias("audio"), no.alias("transcript"), F.lit(1).alias("line"))))
    found = rows.groupBy("message").agg(
        F.max("audio").alias("audio"), F.max("transcript").alias("transcript"), F.sum("line").alias("n_lines"))
    short = F.col("n_lines") < 2
    sources = F.array_compact(F.array(
        F.when(F.col("audio") & short, "audio"), F.when(F.col("transcript") & short, "transcript"),
        F.when(~F.col("audio") & ~F.col("transcript"), "log")))
    return found.select(F.explode(sources).alias("source"), "message", "n_lines")


def stream_receipt_gaps_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the gaps between captured records and the delivery log, and their number per source."""
    out = run_dir(spark, out_dir, "receipt_gaps")
    receipt_gaps(*(read_table(spark, data_dir, t) for t in ("audio_chunks", "transcripts", "receipt_logs"))) \
        .write.parquet(f"{out}/gaps")
    gaps = spark.read.parquet(f"{out}/gaps")
    gaps.groupBy("source").agg(F.count(F.lit(1)).alias("n_gaps")).write.parquet(f"{out}/totals")
    commit_run(spark, out)
    return gaps


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating each result.

SLIDING_WINDOW_COUNTS_SQL = """
WITH l AS (SELECT message, epoch("timestamp")::BIGINT AS s FROM receipt_logs),
w AS (SELECT message, (s - (s % 60) - 60 * k) AS ws FROM l, range(0, 3) t(k))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 180) * 1000000) AS window_end,
       message, count(*) AS n_lines
FROM w GROUP BY ws, message
"""

LONE_WINDOW_COUNTS_SQL = """
WITH l AS (SELECT message, epoch("timestamp")::BIGINT AS s FROM receipt_logs),
w AS (SELECT message, (s - (s % 60) - 60 * k) AS ws FROM l, range(0, 3) t(k)),
c AS (SELECT ws, message, count(*) AS n FROM w GROUP BY ALL)
SELECT message, CAST(sum(n) / 3 AS BIGINT) AS n_lines, count(*) FILTER (WHERE n = 1) AS n_lone_windows
FROM c GROUP BY message
"""

DELIVERY_AUDIT_SQL = """
WITH l AS (SELECT message, epoch("timestamp")::BIGINT AS s FROM receipt_logs),
w AS (SELECT message, (s - (s % 60) - 60 * k) AS ws FROM l, range(0, 3) t(k)),
c AS (SELECT ws, message, count(*) AS n FROM w GROUP BY ALL)
SELECT message, count(*) AS lone_windows FROM c WHERE n = 1 GROUP BY message HAVING count(*) = 3
"""

STREAM_RECEIPT_GAPS_SQL = """
WITH r AS (SELECT DISTINCT 'audio' AS source, concat_ws(' ', topic, "partition", "offset") AS message FROM audio_chunks
           UNION ALL SELECT DISTINCT 'transcript', concat_ws(' ', topic, "partition", "offset") FROM transcripts),
l AS (SELECT message, count(*) AS n FROM receipt_logs WHERE message IS NOT NULL GROUP BY message)
SELECT source, message, coalesce(n, 0) AS n_lines FROM r LEFT JOIN l USING (message) WHERE coalesce(n, 0) < 2
UNION ALL SELECT 'log', message, n FROM l ANTI JOIN r USING (message)
"""
