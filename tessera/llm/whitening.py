"""Whitens embeddings: projects them on their leading principal directions, scaled to unit variance.

Blocks of distinct vectors are centred and reduced to triangles by QR. Triangles are merged, with a
row for the distance between their means, until one is left whose singular values and right singular
vectors are those of all centred vectors. No covariance matrix is formed, so small variances stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bidiagonal import leading_directions
from tessera.llm.vectors import vector_rows
from tessera.session import shared_root, ship_package

BLOCK_ROWS = 4096
_TRIANGLES = "tile bigint, n bigint, sums binary, triangle binary"

Summary = tuple[int, np.ndarray, np.ndarray]


def summarise(rows: np.ndarray) -> Summary:
    """Number of rows, their exact sums, and the triangle of the centred rows. Entries are whole numbers."""
    n, sums = len(rows), rows.astype(np.int64).sum(0)
    return n, sums, np.linalg.qr(rows - sums / n, mode="r")


def merge(a: Summary, b: Summary) -> Summary:
    """The summary of both sets of rows together."""
    apart = (a[1] / a[0] - b[1] / b[0]) * np.sqrt(a[0] / (a[0] + b[0]) * b[0])
    return a[0] + b[0], a[1] + b[1], np.linalg.qr(np.vstack([a[2], b[2], apart]), mode="r")


def _batch(held: dict[int, Summary]) -> pa.RecordBatch:
    rows = [(size, n, sums.tobytes(), np.ascontiguousarray(t).tobytes()) for size, (n, sums, t) in held.items()]
    columns = zip(*rows) if rows else [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["tile", "n", "sums", "triangle"])


def _read(size: int, n: int, sums: bytes, triangle: bytes) -> Summary:
    return n, np.frombuffer(sums, np.int64), np.frombuffer(triangle).reshape(-1, size)


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summary per vector length for all vectors of a partition."""
    held: dict[int, Summary] = {}
    for batch in batches:
        sizes = batch.column("tile").to_numpy()
        for size in np.unique(sizes).tolist():
            payloads = batch.column("payload").filter(pa.array(sizes == size))
            for at in range(0, len(payloads), BLOCK_ROWS):
                block = np.frombuffer(b"".join(payloads[at : at + BLOCK_ROWS].to_pylist())).reshape(-1, size)
                new = summarise(block)
                held[size] = merge(held[size], new) if size in held else new
    yield _batch(held)


def _merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, Summary] = {}
    for batch in batches:
        for row in batch.to_pylist():
            size, new = row["tile"], _read(*row.values())
            held[size] = merge(held[size], new) if size in held else new
    yield _batch(held)


def summaries(fit: DataFrame, fan_in: int = 16) -> dict[int, Summary]:
    """Summaries of all rows (tile, payload) by vector length; ``fan_in`` triangles are merged at a time."""
    parts = fit.mapInArrow(_reduce, _TRIANGLES).checkpoint()
    while (n := parts.count()) > fan_in * parts.select("tile").distinct().count():
        parts = parts.repartition(-(-n // fan_in)).mapInArrow(_merge_all, _TRIANGLES).checkpoint()
    held: dict[int, Summary] = {}
    for row in parts.collect():
        new = _read(*row)
        held[row.tile] = merge(held[row.tile], new) if row.tile in held else new
    return held


def whitened(table: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4, grid: int = 256) -> DataFrame:
    """Each vector's leading whitened components, one row each.

    Entries are first rounded down to multiples of 1 / ``grid``; the distinct vectors x of whole
    numbers that result are the ones that mean and covariance are taken over. Returns the key,
    component (from 1, by falling variance), n (vectors in the fit), deviation (the exact square of
    n times the distance to the mean), whitened, explained (the component's share of all variance)
    and identity_error (how far the covariance of whitened vectors lies from the identity).

    Vectors that are null, empty or hold null or non-finite entries, and rows without key, are left
    out. Repeated rows stay. Vectors of different lengths are fitted apart. Components without
    variance have no rows: fewer than ``components`` remain where the vectors span fewer dimensions,
    none for a single distinct vector or an empty table.
    """
    spark = table.sparkSession
    ship_package(spark)
    shared_root(spark)
    rows = vector_rows(table, key, vector, lambda x: np.floor(grid * x) + 0.0)
    models = {}
    for size, (n, sums, triangle) in summaries(rows.select("tile", "payload").distinct()).items():
        square = np.zeros((size, size))
        square[: len(triangle)] = triangle
        values, directions, total = leading_directions(square, components)
        turn = directions * np.sqrt(n / values)
        error = np.abs((square @ turn).T @ (square @ turn) / n - np.eye(len(values))).max(initial=0.0)
        models[size] = n, sums, turn, values / total if total else values, float(error)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("tile").to_numpy()
            for size in np.unique(sizes).tolist():
                n, sums, turn, explained, error = models[size]
                k = len(explained)
                some = batch.filter(pa.array(sizes == size))
                x = np.frombuffer(b"".join(some.column("payload").to_pylist())).reshape(-1, size)
                apart = n * x.astype(np.int64) - sums
                if float(np.abs(apart).max()) ** 2 * size < 2**62:
                    deviation = pa.array(np.square(apart).sum(1)).cast(pa.decimal128(38, 0))
                else:  # beyond 64 bits
                    deviation = pa.array([Decimal(int(d)) for d in np.square(apart.astype(object)).sum(1)], pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays(
                    [some.column("node").take(each),
                     pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, n)),
                     deviation.take(each), pa.array(((x - sums / n) @ turn).ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error))],
                    ["node", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, "node bigint, component int, n bigint, deviation decimal(38,0), whitened double, "
                                "explained double, identity_error double").withColumnRenamed("node", key)


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of the embeddings table."""
    out = whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return out.withColumn("deviation", F.col("deviation").cast("long"))
