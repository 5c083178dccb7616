"""Continuous speech-to-text: from arriving audio records to transcripts on the transcript topic.

Three queries follow each other's tables: the first cuts records into segments, the second transcribes
them and keeps failures with their stage, the third publishes the transcripts. Each has a checkpoint and
shows its batches once, so the job can stop anywhere and loses or repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import encode_transcript_value
from tessera.operators.speech import framed, sample_decoder
from tessera.operators.transcribe import TRANSCRIPTION_SCHEMA, Recogniser, transcribe_segments
from tessera.sources.tables import AUDIO_CHUNKS
from tessera.sources.topics import Source, read_topic, write_topic
from tessera.streaming.receipts import start_receipt_stream
from tessera.streaming.segments import OUTPUT_SCHEMA, start_segment_stream

PUBLISHED = "topic string, partition int, first_offset bigint, start_ms bigint, key string, value string"


def transcript_records(spoken: DataFrame) -> DataFrame:
    """Successful transcripts as records: the station as key, time and words as compact JSON."""
    return spoken.where("error_stage IS NULL").select(
        "topic", "partition", "first_offset", "start_ms", F.regexp_replace("topic", "_pcm$", "").alias("key"),
        encode_transcript_value("start_ms", "transcript").alias("value"))


def run_speech_job(spark: SparkSession, source: Source, recogniser: Callable[[], Recogniser], root: str,
                   target: str | Mapping[str, str] | None = None, files_per_batch: int = 1) -> None:
    """Transcribe the speech that has arrived since the last run, and publish it to ``target``.

    Tables and checkpoints stay under ``root``: ``segments`` with the records of invalid keys,
    ``transcription`` with the failures, ``received`` and ``published`` with a line per record. Without
    ``target`` transcripts go to the folder ``topic`` there.
    """
    marks = f"{root}/_checkpoints"
    target = target or f"{root}/topic"
    speech = read_topic(spark, source, AUDIO_CHUNKS, files_per_batch=files_per_batch)
    received = [start_segment_stream(spark, speech.withColumn("value", framed(F.col("value"))), f"{root}/segments", f"{marks}/segments"),
                start_receipt_stream(spark, speech, f"{root}/received", f"{marks}/received")]
    for query in received:
        query.awaitTermination()
    segments = spark.readStream.schema(OUTPUT_SCHEMA).parquet(f"{root}/segments").where("kind = 'segment'")
    # Segments are dealt to tasks one by one, so a busy station is not left to one task.
    spoken = transcribe_segments(segments.repartition("topic", "partition", "first_offset"), sample_decoder, recogniser)
    write_topic(spoken, f"{root}/transcription", f"{marks}/transcription").awaitTermination()
    records = transcript_records(spark.readStream.schema(TRANSCRIPTION_SCHEMA).parquet(f"{root}/transcription"))
    published = [write_topic(records, target, f"{marks}/topic"),
                 start_receipt_stream(spark, records.withColumnRenamed("first_offset", "offset"), f"{root}/published", f"{marks}/published")]
    for query in published:
        query.awaitTermination()


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The transcripts published to the job's own folder."""
    return spark.read.schema(PUBLISHED).parquet(f"{root}/topic")
