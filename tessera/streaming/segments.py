"""The anchored segmenter as a continuous, restartable job over the audio topic.

State per (topic, partition) is the open segment (its records' offsets, capture times and
values) and the highest offset applied; it is checkpointed with the query, so a stop and
restart resumes mid-segment. Records at or below the applied offset are replays and re-deliveries
and are skipped. Records with invalid keys are emitted as quarantine rows. Output goes to Spark's
file sink, whose checkpointed commit log makes each micro-batch visible exactly once, even when a
batch is retried after a failure; readers see only committed files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.operators.segments import PARTITION_KEY, SEGMENT_SCHEMA, SPAN_MS, segment_rows
from tessera.session import ship_package
from tessera.sources.tables import AUDIO_CHUNKS
from tessera.sources.topics import Source, read_topic

OUTPUT_SCHEMA = T.StructType(SEGMENT_SCHEMA.fields + [
    T.StructField("kind", T.StringType()), T.StructField("raw_key", T.StringType())])
STATE_SCHEMA = T.StructType([
    T.StructField("last_offset", T.LongType()), T.StructField("offsets", T.ArrayType(T.LongType())),
    T.StructField("capture", T.ArrayType(T.LongType())), T.StructField("values", T.ArrayType(T.BinaryType())),
])
_KEY = re.compile(r"[0-9]{1,18}")


def _segmenter(span_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        topic, part = key
        frame = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            last, offs, caps, vals = state.get
        else:
            last, offs, caps, vals = -1, [], [], []
        frame = frame[frame["offset"] > last].drop_duplicates("offset").sort_values("offset")
        if frame.empty:
            return
        ok = frame["key"].map(lambda k: isinstance(k, str) and _KEY.fullmatch(k) is not None)
        bad = frame[~ok]
        out = [(topic, int(part), int(o), None, None, None, None, None, "quarantine", k)
               for o, k in zip(bad["offset"], bad["key"])]
        good = frame[ok]
        tail = pd.DataFrame({"offset": pd.Series(offs, dtype="int64"), "capture_ms": pd.Series(caps, dtype="int64"),
                             "value": pd.Series(vals, dtype="object")})
        fresh = pd.DataFrame({"offset": good["offset"].astype("int64"),
                              "capture_ms": good["key"].astype("int64"), "value": good["value"]})
        full = pd.concat([tail, fresh], ignore_index=True)
        rows, rest = segment_rows(topic, part, full, span_ms)
        out += [r + ("segment", None) for r in rows]
        open_part = full.iloc[rest:]
        state.update((int(frame["offset"].max()), [int(x) for x in open_part["offset"]],
                      [int(x) for x in open_part["capture_ms"]], [bytes(v) for v in open_part["value"]]))
        if out:
            yield pd.DataFrame(out, columns=OUTPUT_SCHEMA.fieldNames())

    return step


def segment_stream(chunks: DataFrame, span_ms: int = SPAN_MS) -> DataFrame:
    """Streaming closed segments plus quarantine rows (column ``kind``) from a stream of audio records."""
    ship_package(chunks.sparkSession)
    return chunks.groupBy(*PARTITION_KEY).applyInPandasWithState(
        _segmenter(span_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_segment_stream(spark: SparkSession, source: Source, sink_dir: str, checkpoint_dir: str,
                         span_ms: int = SPAN_MS, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Run the segmenter over the records of an audio topic, from a folder or a broker."""
    chunks = read_topic(spark, source, AUDIO_CHUNKS, files_per_batch=files_per_batch)
    writer = (segment_stream(chunks, span_ms).writeStream.format("parquet").partitionBy("kind")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    return writer.start(sink_dir)


def read_segments(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Closed segments written by the segment stream."""
    return spark.read.parquet(sink_dir).where(F.col("kind") == "segment").select(*SEGMENT_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Records the segment stream quarantined for invalid keys."""
    return spark.read.parquet(sink_dir).where(F.col("kind") == "quarantine").select(
        "topic", "partition", F.col("first_offset").alias("offset"), F.col("raw_key").alias("key"))
