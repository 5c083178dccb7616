"""Station documents as a continuous job from the transcript topic to a document store.

Each batch adds its new records to a table of decoded records and its malformed ones to a table of
rejects. The documents of the station windows it touches are then made again from all their records,
and added under the batch's number: the newest version of a document counts. So a late record takes its
place in its window, copies count once, and trying a batch again changes nothing. A second query writes
a receipt line for every record read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.documents import WINDOW, station_documents
from tessera.plans.transcripts import RECORD_KEY, decode, valid
from tessera.sources.tables import TRANSCRIPTS
from tessera.sources.topics import Source, read_topic
from tessera.streaming.receipts import start_receipt_stream
from tessera.streaming.upserts import add_missing, hour_of, touched_rows

DOCUMENT = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("timestamps", T.ArrayType(T.LongType())), T.StructField("raw_text", T.StringType()),
    T.StructField("tokenized_text", T.MapType(T.StringType(), T.IntegerType())), T.StructField("sentiment", T.IntegerType()),
])
_WINDOW_KEY = ["station", "window_start"]


def storing(root: str) -> Callable[[DataFrame, int], None]:
    """The step that brings records, rejects and documents under ``root`` up to date with one batch."""

    def store(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).withColumn("hour", hour_of("broker_ts"))
        rejects = decoded.where("reject_reason IS NOT NULL").select(*RECORD_KEY, "station", "reject_reason", "broker_ts", "hour")
        add_missing(rejects, f"{root}/rejects", RECORD_KEY, ["hour"])
        good = valid(decoded)
        add_missing(good, f"{root}/records", RECORD_KEY, ["hour"])
        held = touched_rows(good, f"{root}/records", good.schema, ["hour"])
        if held is None:
            return
        window = F.window("broker_ts", WINDOW)["start"].alias("window_start")  # never spans two hours
        touched = good.select("station", window).distinct()
        documents = station_documents(held.withColumn("window_start", window).join(touched, _WINDOW_KEY, "left_semi"))
        add_missing(documents.withColumn("hour", hour_of("window_start")).withColumn("batch", F.lit(batch_id)),
                    f"{root}/documents", [*_WINDOW_KEY, "batch"], ["hour"])

    return store


def start_document_job(spark: SparkSession, source: Source, root: str, files_per_batch: int = 1) -> list[StreamingQuery]:
    """The queries of the document job, with tables and checkpoints under ``root``."""
    records = read_topic(spark, source, TRANSCRIPTS, files_per_batch=files_per_batch)
    store = (records.writeStream.foreachBatch(storing(root)).option("checkpointLocation", f"{root}/_checkpoints/documents")
             .trigger(availableNow=True).start())
    return [store, start_receipt_stream(spark, source, f"{root}/receipts", f"{root}/_checkpoints/receipts", files_per_batch)]


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The document store: the newest version of each station window's document."""
    versions = spark.read.schema(T.StructType([*DOCUMENT, T.StructField("batch", T.LongType())])).parquet(f"{root}/documents")
    newest = versions.groupBy(*_WINDOW_KEY).agg(F.max("batch").alias("batch"))
    return versions.join(newest, [*_WINDOW_KEY, "batch"]).select(*DOCUMENT.fieldNames())


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The malformed records, each once, with the reason."""
    schema = "topic string, partition int, offset bigint, station string, reject_reason string, broker_ts timestamp"
    return spark.read.schema(schema).parquet(f"{root}/rejects")
