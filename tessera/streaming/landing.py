"""Lands topics in one raw table that holds every record once, however often it is delivered.

A broker gives a record the same time at every delivery, so the table is laid out by stream and hour of
that time (see :mod:`tessera.streaming.upserts`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import work_dir
from tessera.sources.tables import AUDIO_CHUNKS, TRANSCRIPTS, table_path
from tessera.sources.topics import EARLIEST, read_topic
from tessera.streaming.upserts import add_missing, hour_of

RECORD_KEY = ["stream", "topic", "partition", "offset"]
COLUMNS = [*RECORD_KEY, "key", "value", "broker_ts"]
_SCHEMA = "topic string, partition int, offset bigint, key string, value binary, broker_ts timestamp, stream string, hour string"


def labelled(records: DataFrame, stream: str) -> DataFrame:
    """Topic records under the name of their stream, the value as bytes."""
    return records.withColumn("stream", F.lit(stream)).withColumn("value", F.col("value").cast("binary")).select(*COLUMNS)


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """All landed records."""
    return spark.read.schema(_SCHEMA).parquet(table_dir).select(*COLUMNS)


def landing(table_dir: str) -> Callable[[DataFrame, int], None]:
    """The step that adds one batch of labelled records to the table."""

    def land(batch: DataFrame, batch_id: int) -> None:
        add_missing(batch.withColumn("hour", hour_of("broker_ts")), table_dir, RECORD_KEY, ["stream", "hour"])

    return land


def start_landing(streams: Mapping[str, DataFrame], table_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Land several streams of topic records, by name, in one table.

    With ``available_now`` the query ends when it has read what is there; otherwise it goes on. One
    query at a time may write to a table.
    """
    records = reduce(DataFrame.unionByName, [labelled(records, name) for name, records in streams.items()])
    writer = records.writeStream.foreachBatch(landing(table_dir)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")).start()


def radio_topics_landing_job(spark: SparkSession, data_dir: str, audio: str | Mapping[str, str] | None = None,
                             transcripts: str | Mapping[str, str] | None = None, starting: str = EARLIEST,
                             root: str | None = None) -> DataFrame:
    """Land the audio and the transcript topic in one raw table and return it.

    Both are read from the tables under ``data_dir``, unless another folder or a broker subscription is
    given. Table, checkpoint and starting positions stay under ``root``; a run with the same root
    resumes where the last one stopped.
    """
    root = root or work_dir(spark, "radio_topics")
    # As a pattern, the path may also name a single file.
    sources = {"audio": (audio or table_path(data_dir, "audio_chunks") + "*", AUDIO_CHUNKS),
               "transcript": (transcripts or table_path(data_dir, "transcripts") + "*", TRANSCRIPTS)}
    streams = {name: read_topic(spark, source, schema, starting, f"{root}/start/{name}")
               for name, (source, schema) in sources.items()}
    start_landing(streams, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_landed(spark, f"{root}/table")


RADIO_TOPICS_LANDING_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") 'audio' AS stream, topic, "partition", "offset", key, value, broker_ts
FROM audio_chunks
UNION ALL
SELECT DISTINCT ON (topic, "partition", "offset") 'transcript', topic, "partition", "offset", key, encode(value), broker_ts
FROM transcripts
"""
