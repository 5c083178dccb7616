"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram's presence in a text is scaled by its naive Bayes log-count ratio between the two
classes before the weights are learnt, so that n-grams which mark a class count from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.text import row_chunks
from tessera.session import ship_package

BITS = 22
CHUNK_BYTES = 1 << 19  # of text at a time; its n-grams take a hundred times as much memory
ORDERS = (3, 4, 5)


def ngram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order, the hash bucket of every character n-gram of lower-cased texts, and each
    text's bounds in those arrays. An n-gram never spans two texts: those that would get bucket 0."""
    lowered = [x.lower() for x in texts]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lowered])]).astype(np.int64)
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    out = []
    rolled = chars.copy()
    for n in range(2, max(ORDERS) + 1):
        rolled *= np.uint32(0x01000193)
        rolled[: max(0, len(chars) - n + 1)] += chars[n - 1 :]
        if n in ORDERS:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * n)
            buckets = (mixed >> np.uint32(32 - BITS)).astype(np.int32)
            for k in range(1, n):
                buckets[np.maximum(bounds[1:] - k, bounds[:-1])[np.diff(bounds) > 0]] = 0
            out.append(buckets)
    return out, bounds


@dataclass
class Model:
    """Weight of each n-gram bucket, already scaled by its log-count ratio, and the intercept."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of the toxic class for each text."""
        orders, bounds = ngram_buckets(texts)
        known = []
        for buckets in orders:
            at = np.flatnonzero(self.weights[buckets])
            row = np.searchsorted(bounds, at, "right") - 1
            known.append(row << BITS | buckets[at])
        seen = np.unique(np.concatenate(known))  # an n-gram counts once in a text
        total = np.bincount(seen >> BITS, self.weights[seen & ((1 << BITS) - 1)], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def learn(rows: list[np.ndarray], labels: np.ndarray, steps: int = 150, ridge: float = 1e-4) -> Model:
    """Fit on each text's set of buckets.

    Buckets seen in fewer than five texts, or less than e times as common in one class as in the
    other, are left out: over a long text their small weights would add up. Empties ``rows``, which
    take more memory than what is kept of them.
    """
    size = 1 << BITS
    if not len(labels) or labels.min() == labels.max():  # nothing to tell apart
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return Model(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    seen = np.zeros((2, size), np.uint16 if len(labels) < 1 << 16 else np.int32)
    for r, y in zip(rows, labels):
        seen[int(y)][r] += 1  # a bucket stands once in a row
    # A bucket's share of each class, as a logarithm looked up by its count.
    shares = [np.log((np.arange(n + 1) + 1) / (n + 2)).astype(np.float32) for n in (len(labels) - int(labels.sum()), int(labels.sum()))]
    log_ratio = shares[1][seen[1]]
    log_ratio -= shares[0][seen[0]]
    useful = seen[0] + seen[1] >= 5
    useful &= (log_ratio >= 1) | (log_ratio <= -1)
    del seen
    useful[0] = False
    names = np.flatnonzero(useful)
    place = np.cumsum(useful, dtype=np.int32) - 1
    columns = []
    rows.reverse()
    while rows:
        r = rows.pop()
        columns.append(place[r[useful[r]]])
    row = np.repeat(np.arange(len(columns), dtype=np.int32), [len(c) for c in columns])
    column = np.concatenate(columns)
    # A million entries at a time: numpy makes wider copies of what it sums.
    parts = [(row[a : a + (1 << 20)], column[a : a + (1 << 20)]) for a in range(0, len(row), 1 << 20)]
    del columns, place
    ratio = log_ratio[names]
    weight, bias = np.zeros(len(names)), 0.0
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):  # Adam over all rows
        scaled = weight * ratio
        margin = sum((np.bincount(r, scaled[c], len(labels)) for r, c in parts), np.full(len(labels), bias))
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels) / len(labels)
        each = sum((np.bincount(c, error[r], len(names)) for r, c in parts), np.zeros(len(names)))
        slope = np.append(each * ratio + ridge * weight, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = 0.02 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weight -= move[:-1]
        bias -= move[-1]
    weights = np.zeros(size, np.float32)
    weights[names] = weight * ratio
    return Model(weights, float(bias))


def train(labelled: DataFrame, rows_per_class: int = 2500) -> Model:
    """Learn from rows (doc_id, text, toxic 0/1): of each class the ``rows_per_class`` whose hashed
    doc_id is smallest. Rows without a label are left out; null text counts as empty."""
    ship_package(labelled.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch, "text", CHUNK_BYTES):
                orders, bounds = ngram_buckets(pc.fill_null(rows.column("text"), "").to_pylist())
                sets = [np.unique(np.concatenate([o[a:b] for o in orders])).tobytes()
                        for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array(sets, pa.binary())], ["toxic", "seen"])

    known = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("toxic").cast("int").alias("toxic"))
    chosen = None
    for label in (0, 1):
        order = known.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
        part = order.limit(rows_per_class)
        chosen = part if chosen is None else chosen.union(part)
    # The chosen ids are bounded by the parameter, so they may be sent to every task.
    sample = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").where("toxic IN (0, 1)")
    rows = sample.select("text", "toxic").mapInArrow(run, "toxic int, seen binary").collect()
    toxic = np.array([r.toxic for r in rows], float)
    sets = [np.frombuffer(r.seen, np.int32) for r in rows]
    del rows
    return learn(sets, toxic)


def score(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and ``column``, the probability that its whole text is toxic. A column
    of that name in ``docs`` is replaced."""
    docs = docs.drop(column)
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed 16 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch, "text", CHUNK_BYTES):
                found = shared.value.score(pc.fill_null(rows.column("text"), "").to_pylist())
                yield rows.append_column(column, pa.array(found))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows whose texts are not toxic, with their own columns."""
    column = "toxicity" + "_" * max(map(len, docs.columns))
    return score(docs, model, column).where(F.col(column) < 0.5).select(docs.columns)


def held_out(folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that models must not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and toxic of the labelled documents outside the held-out fifth."""
    marks = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(marks, "doc_id").where(~held_out(5, 0))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted. A fifth of the labels is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
