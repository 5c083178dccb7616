"""Exact top-k search by inner product: score histograms locate each query's k-th best score.

Every query is scored against every candidate, block by block. Each pass counts the scores in finer
bins around the k-th best, until a bin holds a single score. A last pass keeps what lies above it, and
of the candidates that tie with it those with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.blocks import cut_blocks
from tessera.llm.vectors import vector_rows
from tessera.session import shared_root

BINS = 256


def _matrix(payload: bytes, size: int) -> np.ndarray:
    return np.frombuffer(payload).reshape(size, -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in the fastest type that holds them."""
    most = np.abs(a).max() * np.abs(b).max() * a.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64 if most >= 2**31 else np.int32)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per pair of blocks: the query block's row, query and candidate ids, and their scores."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
            ids, others = np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["nodes_2"], np.int64)
            yield row, ids, others, _scores(_matrix(row["payload"], len(ids)), _matrix(row["payload_2"], len(others)))


def _histograms(span: int, width: int):
    """Counts of each query's scores in the ``span`` from its lower edge on, in bins of ``width``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"tile": [t for t, _ in held], "block": [b for _, b in held], "counts": [c.tobytes() for c in held.values()]})

        for row, ids, others, scores in _pairs(batches):
            low = np.frombuffer(row["low"], np.int64)
            above = scores - low[:, None]
            at = np.where((above >= 0) & (above < span), above // width, BINS)
            at[ids[:, None] == others] = BINS  # a query is no candidate of its own
            at += np.arange(len(ids))[:, None] * (BINS + 1)
            counts = np.bincount(at.ravel(), minlength=len(ids) * (BINS + 1)).astype(np.int64)
            key = row["tile"], row["block"]
            held[key] = held[key] + counts if key in held else counts
            if len(held) >= 32:
                yield rows()
                held.clear()
        if held:
            yield rows()

    return run


def _narrow(width: int):
    """Move each query's lower edge to the bin that holds its k-th best score."""

    def run(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts")).reshape(-1, BINS + 1)[:, :BINS]
        low, need = (np.frombuffer(table.column(n)[0].as_py(), np.int64) for n in ("low", "need"))
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
        enough = above >= need[:, None]
        best = np.where(enough.any(1), BINS - 1 - enough[:, ::-1].argmax(1), 0)  # fewer than k in all: keep every one
        rows = np.arange(len(best))
        need = need - (above[rows, best] - counts[rows, best])
        return pa.table({"tile": table.column("tile")[:1], "block": table.column("block")[:1],
                         "low": [(low + best * width).tobytes()], "need": [need.tobytes()]})

    return run


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates above each query's k-th best score, and its tied ones with the smallest ids."""
    for row, ids, others, scores in _pairs(batches):
        edge, need = (np.frombuffer(row[n], np.int64) for n in ("low", "need"))
        other = ids[:, None] != others
        tied = (scores == edge[:, None]) & other  # others are in order of id
        keep = (scores > edge[:, None]) & other | tied & (np.cumsum(tied, axis=1) <= need[:, None])
        i, j = np.nonzero(keep)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[i]), pa.array(others[j]), pa.array(scores[i, j].astype(np.int64))], ["query_id", "vec_id", "score"])


def _start(k: int):
    """Each query block's first state: an edge below every score, and k candidates to find."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = [np.full(n, -b, np.int64).tobytes() for n, b in zip(*(batch.column(c).to_pylist() for c in ("size", "bound")))]
            need = [np.full(n, k, np.int64).tobytes() for n in batch.column("size").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tile"), batch.column("block"), pa.array(low), pa.array(need)], ["tile", "block", "low", "need"])

    return run


def _norms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        most = [float(np.square(np.frombuffer(p.as_py())).reshape(n.as_py(), -1).sum(1).max())
                for p, n in zip(batch.column("payload"), batch.column("size"))]
        yield pa.RecordBatch.from_arrays([pa.array(most, pa.float64())], ["norm"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
          scale: float = 64.0, query_rows: int = 512, rows: int = 4096) -> DataFrame:
    """The k best candidates of every query: query_id, rank from 1, vec_id and score.

    Components count as floor(scale * x), scores are exact integers. A candidate with the query's own
    id is left out; ties go to the smaller id. Vectors that are null, empty or hold null or non-finite
    components take no part, and only vectors of equal length are compared. Of rows that repeat an id,
    the smallest vector counts.
    """
    shared_root(queries.sparkSession)

    def blocks(table: DataFrame, size: int) -> DataFrame:
        once = table.groupBy(key).agg(F.min(vector).alias(vector))
        return cut_blocks(vector_rows(once, key, vector, lambda m: np.floor(scale * m)), size).checkpoint()

    asked, known = blocks(queries, query_rows), blocks(candidates, rows)
    norms = [t.mapInArrow(_norms, "norm double").agg(F.max("norm")).first()[0] or 0 for t in (asked, known)]
    bound = int(np.sqrt(norms[0]) * np.sqrt(norms[1])) + 1  # no inner product is larger
    state = (asked.select("tile", "block", "size", F.lit(bound).cast("long").alias("bound"))
             .mapInArrow(_start(k), "tile long, block long, low binary, need binary"))
    parts = min(max(1, known.count()), 1000)
    dealt = known.select("tile", F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part"),
                         F.col("nodes").alias("nodes_2"), F.col("payload").alias("payload_2"))

    def pairs(state: DataFrame) -> DataFrame:
        sent = asked.join(state, ["tile", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return sent.join(dealt, ["tile", "part"]).drop("size", "part")

    width = 2 * bound + 1
    while width > 1:
        span, width = width, -(-width // BINS)
        counts = pairs(state).mapInArrow(_histograms(span, width), "tile long, block long, counts binary")
        state = (counts.join(state, ["tile", "block"]).groupBy("tile", "block")
                 .applyInArrow(_narrow(width), "tile long, block long, low binary, need binary").checkpoint())
    found = pairs(state).mapInArrow(_keep, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector id among all embeddings."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(table.where("vec_id % 20 = 0"), table)
