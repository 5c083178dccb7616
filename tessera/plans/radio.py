"""Radio jobs over the captured audio topic: segments, re-chunking, transcription, the whole pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.documents import station_documents
from tessera.operators.numbering import add_group_rank
from tessera.operators.segments import SPAN_MS, anchored_segments, distinct_chunks, invalid_key_records, rechunk, with_capture_time
from tessera.operators.speech import framed, learn_words, sample_decoder, word_recogniser
from tessera.operators.transcribe import mpeg_frame_decoder, transcribe_segments, unavailable_recogniser
from tessera.plans.transcripts import decode, encode, valid
from tessera.session import commit_run, run_dir
from tessera.sources.tables import read_table


def receipt_lines(records: DataFrame, read_at: Column | None = None) -> DataFrame:
    """A receipt per record read: ``topic partition offset``, the read time and level INFO."""
    at = read_at if read_at is not None else F.current_timestamp()
    return records.select(F.concat_ws(" ", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
                          .alias("message"), at.alias("logged_at"), F.lit("INFO").alias("level"))


def receipt_text(receipts: DataFrame) -> DataFrame:
    """The written form: ``message,yyyy-MM-dd HH:mm:ss,level`` (times in the session time zone)."""
    return receipts.select(F.concat_ws(",", "message", F.date_format("logged_at", "yyyy-MM-dd HH:mm:ss"), "level")
                           .alias("value"))


def audio_segments_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write closed segments and, apart, the records quarantined for invalid keys; returns the segments."""
    out = run_dir(spark, out_dir, "audio_segments")
    chunks = read_table(spark, data_dir, "audio_chunks")
    invalid_key_records(chunks).write.parquet(f"{out}/quarantine")
    anchored_segments(chunks).write.parquet(f"{out}/segments")
    commit_run(spark, out)
    return spark.read.parquet(f"{out}/segments")


def segment_rechunk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed audio segment cut into ordered 1,024-byte chunks."""
    return rechunk(anchored_segments(read_table(spark, data_dir, "audio_chunks")))


def transcribe_speech(segments: DataFrame, chunks: DataFrame, captions: DataFrame) -> DataFrame:
    """Words of segments cut from ``framed`` speech records, known from the captioned ones among ``chunks``.

    Segments are dealt to tasks one by one, so a busy topic is not left to one task.
    """
    dealt = segments.repartition("topic", "partition", "first_offset")
    return transcribe_segments(dealt, sample_decoder, word_recogniser(learn_words(chunks, captions)))


def publish(spoken: DataFrame) -> DataFrame:
    """Transcripts as broker records (topic, partition, offset, key, value) of their stations.

    A transcript is known by its audio topic, partition and first offset.
    """
    return encode(spoken.select(
        F.concat(F.lit("transcripts/"), "topic").alias("topic"), "partition", F.col("first_offset").alias("offset"),
        F.regexp_replace("topic", "_(mp3|pcm)$", "").alias("station"), F.col("start_ms").alias("ts_ms"),
        F.col("transcript").alias("text")))


def segment_transcription_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transcribe every closed segment of recorded speech.

    Transcripts and failures (with stage) are written apart, as are the records quarantined for
    invalid keys and the transcripts as broker records.
    """
    out = run_dir(spark, out_dir, "transcription")
    chunks = read_table(spark, data_dir, "speech_chunks")
    invalid_key_records(chunks).write.parquet(f"{out}/quarantine")
    segments = anchored_segments(chunks.withColumn("value", framed(F.col("value"))))
    result = transcribe_speech(segments, chunks, read_table(spark, data_dir, "speech_captions"))
    result.withColumn("failed", F.col("error_stage").isNotNull()) \
        .write.partitionBy("failed").parquet(f"{out}/segments")
    written = spark.read.schema(result.schema).parquet(f"{out}/segments")
    publish(written.where("error_stage IS NULL")).write.parquet(f"{out}/published")
    commit_run(spark, out)
    return written.drop("error", "failed")


def radio_to_documents_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           decoder_factory=mpeg_frame_decoder, recogniser_factory=unavailable_recogniser) -> DataFrame:
    """The whole radio job in batch form.

    audio records -> closed segments -> transcription -> transcripts published as broker records
    (appended to the captured transcript topic) -> decoded -> per-station documents, with a
    receipt line for every transcript record read. Returns the documents.

    Recorded speech is transcribed with the words of its captions; compressed audio goes through the
    caller's decode and recognise steps.
    """
    out = run_dir(spark, out_dir, "radio")
    audio, speech = read_table(spark, data_dir, "audio_chunks"), read_table(spark, data_dir, "speech_chunks")
    anchored_segments(audio).write.parquet(f"{out}/segments/kind=audio")
    anchored_segments(speech.withColumn("value", framed(F.col("value")))).write.parquet(f"{out}/segments/kind=speech")
    segments = spark.read.parquet(f"{out}/segments")
    heard = transcribe_segments(segments.where("kind = 'audio'"), decoder_factory, recogniser_factory).unionByName(
        transcribe_speech(segments.where("kind = 'speech'"), speech, read_table(spark, data_dir, "speech_captions")))
    heard.write.parquet(f"{out}/transcription")
    published = publish(spark.read.parquet(f"{out}/transcription").where(F.col("error_stage").isNull()))
    # A transcript arrives when the segment's last record did.
    arrived = distinct_chunks(audio.unionByName(speech)).select(
        "topic", "partition", F.col("offset").alias("last_offset"), "broker_ts")
    ends = segments.join(arrived, ["topic", "partition", "last_offset"]).select(
        F.concat(F.lit("transcripts/"), "topic").alias("topic"), "partition", F.col("first_offset").alias("offset"), "broker_ts")
    new_records = published.join(ends, ["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", F.decode("key", "UTF-8").alias("key"), "value", "broker_ts")
    topic = read_table(spark, data_dir, "transcripts").unionByName(new_records)
    receipt_text(receipt_lines(topic)).write.text(f"{out}/receipts")
    docs = station_documents(valid(decode(topic)))
    docs.write.parquet(f"{out}/documents")
    commit_run(spark, out)
    return spark.read.parquet(f"{out}/documents")


def capture_gaps(chunks: DataFrame, min_gap_ms: int = SPAN_MS) -> DataFrame:
    """Pauses in capture: records whose capture time is at least ``min_gap_ms`` after the previous
    valid record of the same (topic, partition) in offset order.

    Such a record always closes the segment that is open before it. The previous record comes from
    per-partition ranks joined on (topic, partition, rank - 1), so a partition holding a large
    share of the records is spread over many tasks instead of one ``lag`` window.
    """
    valid = with_capture_time(distinct_chunks(chunks)).where("key_valid").select(
        "topic", "partition", "offset", "capture_ms")
    ranked = add_group_rank(valid, ["topic", "partition"], ["offset"], name="r")
    prev = ranked.select("topic", "partition", (F.col("r") + 1).alias("r"),
                         F.col("offset").alias("previous_offset"), F.col("capture_ms").alias("previous_ms"))
    gap = F.col("capture_ms") - F.col("previous_ms")
    return ranked.join(prev, ["topic", "partition", "r"], "inner").where(gap >= min_gap_ms).select(
        "topic", "partition", "previous_offset", "offset", gap.alias("gap_ms"))


def segment_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture pauses of at least one segment span per audio partition."""
    return capture_gaps(read_table(spark, data_dir, "audio_chunks"))


SEGMENT_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM audio_chunks),
v AS (SELECT topic, "partition", "offset", CAST(key AS BIGINT) AS capture_ms FROM d
      WHERE regexp_full_match(key, '[0-9]{1,18}')),
l AS (SELECT *, lag("offset") OVER w AS previous_offset, lag(capture_ms) OVER w AS previous_ms FROM v
      WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", previous_offset, "offset", capture_ms - previous_ms AS gap_ms
FROM l WHERE capture_ms - previous_ms >= 30000
"""
