"""What the radio topics hold: records captured, delivered again and lost, per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import labelled_union
from tessera.session import commit_run, latest_run, run_dir
from tessera.sources.tables import read_tables

PARTITION = ["source", "topic", "partition"]
BLOCK_OFFSETS = 1 << 15


def captured_offsets(records: DataFrame) -> DataFrame:
    """One row per captured offset: n_rows, n_bytes, first_ts, last_ts and ``missing``, the number of
    offsets that are absent right before it.

    Offsets are compared with their neighbours in blocks, and blocks with theirs by their last offsets,
    so a busy partition is spread over many tasks. The first offset of a partition misses nothing.
    """
    offsets = records.groupBy(*PARTITION, F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block"), "offset").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.length("value")).alias("n_bytes"), F.min("broker_ts").alias("first_ts"),
        F.max("broker_ts").alias("last_ts"))
    blocks = offsets.groupBy(*PARTITION, "block").agg(F.max("offset").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*PARTITION).orderBy("block"))  # one row per block
    blocks = blocks.select(*PARTITION, "block", before.alias("before"))
    neighbour = F.lag("offset").over(Window.partitionBy(*PARTITION, "block").orderBy("offset"))
    return offsets.join(blocks, [*PARTITION, "block"]).withColumn(
        "missing", F.coalesce(F.col("offset") - F.coalesce(neighbour, "before") - 1, F.lit(0))).drop("block", "before")


def missing_stretches(offsets: DataFrame) -> DataFrame:
    """Every stretch of neighbouring offsets that no record has: first_missing and last_missing."""
    return offsets.where("missing > 0").select(
        *PARTITION, (F.col("offset") - F.col("missing")).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"))


def capture_report(offsets: DataFrame) -> DataFrame:
    """Per partition: rows, distinct records, missing offsets and their longest stretch, bytes and times."""
    return offsets.groupBy(*PARTITION).agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_records"), F.sum("missing").alias("n_missing"),
        F.max("missing").alias("longest_missing"), F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def stream_capture_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report on the audio, speech and transcript captures together; the missing stretches are written beside it."""
    out = run_dir(spark, out_dir, "capture_report")
    names = {"audio": "audio_chunks", "speech": "speech_chunks", "transcript": "transcripts"}
    frames = read_tables(spark, data_dir, *names.values())
    stacked = labelled_union({n: f.withColumn("value", F.col("value").cast("binary")) for n, f in zip(names, frames)}, "source")
    captured_offsets(stacked).write.parquet(f"{out}/offsets")
    offsets = spark.read.parquet(f"{out}/offsets")
    missing_stretches(offsets).write.parquet(f"{out}/missing")
    capture_report(offsets).write.parquet(f"{out}/report")
    commit_run(spark, out)
    return spark.read.parquet(f"{out}/report")


def reported_gaps(spark: SparkSession, out_dir: str) -> DataFrame:
    """The missing stretches of the latest report under ``out_dir``."""
    return spark.read.parquet(f"{latest_run(spark, out_dir)}/missing")


STREAM_CAPTURE_REPORT_SQL = """
WITH s AS (SELECT 'audio' AS source, topic, "partition", "offset", octet_length(value) AS size, broker_ts FROM audio_chunks
           UNION ALL SELECT 'speech', topic, "partition", "offset", octet_length(value), broker_ts FROM speech_chunks
           UNION ALL SELECT 'transcript', topic, "partition", "offset", octet_length(encode(value)), broker_ts FROM transcripts),
o AS (SELECT source, topic, "partition", "offset", count(*) AS k, max(size) AS size, min(broker_ts) AS a, max(broker_ts) AS z
      FROM s GROUP BY ALL),
g AS (SELECT *, coalesce("offset" - lag("offset") OVER (PARTITION BY source, topic, "partition" ORDER BY "offset") - 1, 0) AS gap FROM o)
SELECT source, topic, "partition", CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS n_records, CAST(sum(gap) AS BIGINT) AS n_missing,
       max(gap) AS longest_missing, CAST(coalesce(sum(size), 0) AS BIGINT) AS n_bytes, min(a) AS first_ts, max(z) AS last_ts
FROM g GROUP BY source, topic, "partition"
"""
