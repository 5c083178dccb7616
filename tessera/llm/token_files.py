"""Stores tokenised documents in ORC files that are read stripe by stripe and searched by document id.

A file holds the documents of one range of ids, in ascending order. ORC writes token ids with integer
run-length encoding; its row indexes and Bloom filters on ``doc_id`` let a reader skip stripes and
row groups that cannot hold the documents it asks for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.packing import pack_ids, word_ids
from tessera.llm.text import row_chunks
from tessera.session import shared_root, ship_package, work_dir

FILE_SCHEMA = "doc_id bigint, ids array<int>"


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Token ids of every document, closed by ``end_id``: doc_id, ids and the ids' checksum.

    A null or empty text has the closing id alone. Columns other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)
    end = pack_ids([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        for batch in batches:
            for rows in row_chunks(batch, "text"):
                ids = [x + end for x in words.encode(pc.fill_null(rows.column("text"), "").to_pylist())]
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                sums = pa.array([zlib.crc32(x) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, sums], ["doc_id", "ids", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"{FILE_SCHEMA}, ids_crc32 bigint")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2,
                      stripe_bytes: int = 32 << 20, index_rows: int = 1000) -> None:
    """Write all documents to new ORC files in ``folder``, in ascending order of doc_id.

    Documents are first dealt out by ranges of doc_id, so every file covers ids of its own and any
    number of tasks can write. Rows with the same doc_id stay separate and stand next to each other,
    the shorter first. A missing doc_id comes before all others. Each index entry covers
    ``index_rows`` documents.
    """
    placed = docs.select("doc_id", "text").repartitionByRange("doc_id")
    (tokenised(placed, tokenizer_file, end_id)
     .sortWithinPartitions("doc_id", F.size("ids"), "ids_crc32").drop("ids_crc32")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", index_rows)
     .option("orc.stripe.size", stripe_bytes).orc(folder))


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id and ids of all documents, or of those listed, for which only matching row groups are read."""
    rows = spark.read.schema(FILE_SCHEMA).orc(folder)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in the whole sequence of ids, as read back from the files.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32, the unsigned
    checksum of its ids as little-endian 32-bit integers. No files of documents give no rows.
    """
    ship_package(spark)
    shared_root(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            at = lists.offsets.to_numpy().astype(np.int64)
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                ["doc_id", "file", "n_tokens", "ids_crc32"])

    rows = (read_token_files(spark, folder).select("doc_id", "ids", F.col("_metadata.file_name").alias("file"))
            .mapInArrow(run, "doc_id bigint, file string, n_tokens bigint, ids_crc32 bigint").checkpoint())
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min(F.struct("doc_id")).alias("first"))
    before = F.sum("total").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))  # one row per file
    inside = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(files, "file").select(
        "doc_id", (F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents table as ids of the 49k word vocabulary and report each document's place.

    The vocabulary file is looked up in the folder that TOKENIZER_DIR names.
    """
    folder = work_dir(spark, "token_files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return token_positions(spark, folder)
