"""Shows how quality filters act on each other: what each removes after others have run, in any order.

Documents are counted by the set of filters they fail. From these counts, a walk in Gray-code order
through all subsets of the filters switches one filter at a time and keeps the number of survivors up
to date. Every step of every order of the filters is then the difference of two subsets.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import flat_bytes, row_chunks, word_bounds, word_hashes
from tessera.session import shared_root, ship_package

#: A: too few words, B: repeats its words, C: many capitals, D: holds marks of code or tables, E: a copy.
FILTERS = "ABCDE"
_MARKS = np.isin(np.arange(256), list(b"#$%&*|"))
_STEPS = "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, " \
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"


def text_failures(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which of the filters A to D each text fails, as bits 0 to 3."""
    starts, ends, first = word_bounds(flat, bounds)
    words = np.diff(first)
    owner = np.repeat(np.arange(len(words)), words)
    hashes = word_hashes(flat, starts, ends)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    distinct = np.bincount(owner[new], minlength=len(words))

    def count(where: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(where), bounds))

    capitals, points = count((flat - np.uint8(65)) < 26), count((flat & 0xC0) != 0x80)
    failed = [words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * points, count(_MARKS[flat]) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def filter_outcomes(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per document: part, fails (a bit for each of FILTERS), good and toxic (0 or 1).

    A null text counts as empty, a null part as ''. Unlabelled documents are neither good nor toxic.
    Of identical texts, those with the smallest doc_id pass filter E; a row without doc_id passes it too.
    """
    ship_package(docs.sparkSession)
    shared_root(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch, "text"):
                flat, bounds = flat_bytes(rows.column("text"))
                view = memoryview(np.ascontiguousarray(flat))
                digests = [hashlib.sha256(view[a:b]).digest() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.array(text_failures(flat, bounds)), pa.array(digests, pa.binary())],
                    ["doc_id", "part", "fails", "digest"])

    # A few bytes per document, needed twice: the texts are read once.
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
            .mapInArrow(run, "doc_id bigint, part string, fails int, digest binary").checkpoint())
    first = rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("IF(quality = 1, 1, 0)")).alias("good"), F.max(F.expr("IF(toxic = 1, 1, 0)")).alias("toxic"))
    # The smallest id stands in the key, so a text with very many copies is spread over all tasks.
    return (rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").select(
        "part", F.expr("fails + IF(doc_id IS NOT NULL AND first IS NULL, 16, 0)").alias("fails"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left after each subset of filters; axis 1 of ``cells`` and of the result is a bit set.

    ``cells`` holds, on its last axis, totals of the rows that fail exactly one set of filters.
    """
    n = cells.shape[1]
    masks, active = np.arange(n), np.zeros(n, np.int64)
    left = cells.sum(1)
    out = np.empty_like(cells)
    out[:, 0] = left
    state = 0
    for turn in range(1, n):
        bit = turn & -turn
        state ^= bit
        touched = masks[masks & bit > 0]
        if state & bit:
            left = left - cells[:, touched[active[touched] == 0]].sum(1)
            active[touched] += 1
        else:
            active[touched] -= 1
            left = left + cells[:, touched[active[touched] == 0]].sum(1)
        out[:, state] = left
    return out


def audit(outcomes: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of each filter at each step of every order of the filters, per part.

    ``outcomes`` has the columns of :func:`filter_outcomes`. Returns per part, filter_order and step:
    kept (after the step), removed (by it), redundant (failing its filter, but gone before),
    unique_fails (failing no other filter), good_lost and toxic_lost (of those removed) and shapley
    (removed by the filter, summed over all orders). No documents give no rows.
    """
    ship_package(outcomes.sparkSession)
    size = 1 << len(filters)
    orders = np.array(list(itertools.permutations(range(len(filters)))))
    after = np.cumsum(1 << orders, axis=1)
    before = after - (1 << orders)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                cells = np.zeros((some.num_rows, size, 3), np.int64)
                for i, row in enumerate(some.column("cells").to_pylist()):
                    for c in row:
                        cells[i, c["fails"]] = c["docs"], c["good"], c["toxic"]
                left = survivors(cells)
                lost = left[:, before] - left[:, after]
                removed = lost[..., 0]
                bits = 1 << np.arange(len(filters))
                fails = left[:, :1, 0] - left[:, bits, 0]
                alone = left[:, size - 1 - bits, 0] - left[:, -1:, 0]
                shares = np.stack([removed[:, orders == f].sum(1) for f in range(len(filters))], 1)
                columns = [left[:, after, 0], removed, fails[:, orders] - removed, alone[:, orders],
                           lost[..., 1], lost[..., 2], shares[:, orders]]
                names = ["".join(filters[f] for f in o) for o in orders]
                parts = some.column("part").take(pa.array(np.repeat(np.arange(some.num_rows), orders.size)))
                yield pa.RecordBatch.from_arrays(
                    [parts, pa.array(np.tile(np.repeat(names, len(filters)), some.num_rows).tolist()),
                     pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), some.num_rows * len(orders))),
                     *(pa.array(c.ravel()) for c in columns)],
                    [f.split()[0] for f in _STEPS.split(", ")])

    cells = outcomes.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("good").cast("long").alias("good"), F.sum("toxic").cast("long").alias("toxic"))
    return (cells.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("cells"))
            .mapInArrow(run, _STEPS))


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five filters over the documents table, for each source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return audit(filter_outcomes(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
