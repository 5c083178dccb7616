"""Near-duplicate embeddings through an inverted multi-index.

Each half of the unit vectors has its own codebook; pairs of codewords form a grid of cells, and every
vector lies in the cell of its nearest codewords. From each vector, cells are visited from the nearest
on, as far as a calibrated reach that finds the target share of links. All vectors of the cells that
meet are then compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import components, cut_blocks, meet_blocks, spanning_links
from tessera.llm.vectors import vector_rows
from tessera.session import shared_root


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; a zero row turns into NaN."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt(np.square(rows).sum(1, keepdims=True))


def _distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every codeword."""
    return np.maximum(np.square(rows).sum(1)[:, None] - 2 * rows @ words.T + np.square(words).sum(1), 0)


def codebook(rows: np.ndarray, size: int, turns: int = 12) -> np.ndarray:
    """Codewords by k-means, started from distinct rows spread over the sample."""
    words = np.unique(rows, axis=0)
    words = words[np.random.default_rng(0).permutation(len(words))[:size]]
    for _ in range(turns):
        nearest = _distances(rows, words).argmin(1)
        count = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, rows)
        words = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], words)
    return words


@dataclass
class MultiIndex:
    """Two codebooks, and how much farther than its own a cell may be for a vector to visit it."""

    left: np.ndarray
    right: np.ndarray
    reach: float = 0.0

    def costs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return _distances(rows[:, :half], self.left), _distances(rows[:, half:], self.right)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        a, b = self.costs(rows)
        return a.argmin(1) * len(self.right) + b.argmin(1)

    def excess(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How much farther each row is from the given cell than from its own."""
        a, b = self.costs(rows)
        at = np.arange(len(rows))
        return a[at, cells // len(self.right)] - a.min(1) + b[at, cells % len(self.right)] - b.min(1)

    def visits(self, rows: np.ndarray) -> set[tuple[int, int]]:
        """(own cell, visited cell) of all rows, cells taken in order of their distance."""
        found = set()
        for a, b in zip(*self.costs(rows)):
            order_a, order_b = a.argsort().tolist(), b.argsort().tolist()
            a, b = (a - a.min()).tolist(), (b - b.min()).tolist()
            own = order_a[0] * len(b) + order_b[0]
            heap = [(0.0, 0, 0)]
            while heap:
                far, i, j = heapq.heappop(heap)
                if far > self.reach:
                    break
                found.add((own, order_a[i] * len(b) + order_b[j]))
                if j + 1 < len(b):
                    heapq.heappush(heap, (a[order_a[i]] + b[order_b[j + 1]], i, j + 1))
                if j == 0 and i + 1 < len(a):
                    heapq.heappush(heap, (a[order_a[i + 1]] + b[order_b[0]], i + 1, 0))
        return found


def fit(sample: np.ndarray, cells: int, cosine: float, recall: float) -> MultiIndex:
    """Codebooks for about ``cells`` cells, and the reach that finds the share ``recall`` of links.

    The reach is measured on links of the hardest kind: from sampled vectors to vectors at exactly
    the given cosine in random directions.
    """
    size, half = max(1, round(cells**0.5)), sample.shape[1] // 2
    index = MultiIndex(codebook(sample[:, :half], size), codebook(sample[:, half:], size))
    noise = np.random.default_rng(1).standard_normal(sample.shape)
    noise -= (noise * sample).sum(1, keepdims=True) * sample
    norm = np.sqrt(np.square(noise).sum(1, keepdims=True))
    other = cosine * sample + (1 - cosine**2) ** 0.5 * noise / np.maximum(norm, 1e-12)
    need = np.minimum(index.excess(sample, index.cells(other)), index.excess(other, index.cells(sample)))
    index.reach = float(np.quantile(need, recall, method="higher"))
    return index


def measured_recall(rows: DataFrame, index: MultiIndex, ids: np.ndarray, queries: np.ndarray, cosine: float) -> tuple[int, int]:
    """Of the links from the queries (ids and unit vectors) to all other rows, how many there are and how
    many the index finds. Every row is compared with every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = np.frombuffer(b"".join(batch.column("payload").to_pylist())).reshape(batch.num_rows, -1)
            i, j = np.nonzero((unit @ queries.T >= cosine) & (batch.column("node").to_numpy()[:, None] != ids))
            a, b = unit[i], queries[j]
            near = np.minimum(index.excess(a, index.cells(b)), index.excess(b, index.cells(a))) <= index.reach
            yield pa.RecordBatch.from_arrays([pa.array([len(i)]), pa.array([int(near.sum())])], ["links", "found"])

    links, found = rows.mapInArrow(run, "links long, found long").agg(F.sum("links"), F.sum("found")).first()
    return links or 0, found or 0


def _compare(cosine: float):
    """Per pair of blocks: link counts of their vectors (a, n), and a forest of the links (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {n: batch.column(n)[k].as_py() for n in batch.schema.names}
                same = row["block"] == row["block_2"]
                ids = [np.frombuffer(row[n], np.int64) for n in ("nodes", "nodes_2")]
                (a, size), (b, size_2) = (
                    (x[:, :-1], x[:, -1]) for x in (np.frombuffer(row[p]).reshape(len(i), -1) for p, i in zip(("payload", "payload_2"), ids)))
                hits = a @ b.T >= cosine
                if same:
                    np.fill_diagonal(hits, False)
                i, j = np.nonzero(hits)
                if not len(i):
                    continue
                near = [(ids[0], hits @ size_2)] + ([] if same else [(ids[1], size @ hits)])
                both = ids[0] if same else np.concatenate(ids)
                label = spanning_links(i, j if same else j + len(ids[0]), len(both))
                nodes = np.concatenate([n for n, _ in near])
                counts = np.concatenate([c for _, c in near]).astype(np.int64)
                keep = counts > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[keep]), pa.array(both[label][keep]), pa.array(counts[keep])], ["a", "b", "n"])

    return run


def _index(rows: DataFrame, size: int, cells: int, cosine: float, recall: float, sample_rows: int) -> MultiIndex | None:
    """An index that is seen to find 99 % of the links of 500 rows; None if no reach will do."""
    # Only ids are compared across partitions; then the chosen rows are fetched.
    chosen = rows.select("node").where("node IS NOT NULL").distinct().orderBy(F.xxhash64("node")).limit(sample_rows)
    fetched = sorted(rows.select("node", "payload").join(F.broadcast(chosen), "node", "left_semi").dropDuplicates(["node"]).collect())
    if not fetched:
        return None
    order = np.random.default_rng(3).permutation(len(fetched))
    sample = np.frombuffer(b"".join(fetched[i].payload for i in order)).reshape(-1, size)
    ids = np.array([fetched[i].node for i in order[:500]])
    index = fit(sample, cells, cosine, recall)
    for _ in range(8):
        links, found = measured_recall(rows, index, ids, sample[:500], cosine)
        if found >= 0.99 * links:
            return index
        index.reach *= 1.5
    return None


def linked_vectors(table: DataFrame, cosine: float = 0.95, recall: float = 0.999, key: str = "vec_id",
                   vector: str = "embedding", sample_rows: int = 20_000, cell_rows: int = 256) -> DataFrame:
    """Every row's links: vec_id, n_links (other vectors linked directly), component_id and kept.

    Vectors link at the given cosine or above, in double precision. The index is fitted on up to
    ``sample_rows`` distinct vectors and holds them all; if it cannot be made to find the links, all
    vectors are compared. Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, and so do vectors of different lengths with each
    other. Equal vectors are compared once and each counts. Rows without id have no component.
    """
    spark = table.sparkSession
    shared_root(spark)
    rows = vector_rows(table, key, vector, _unit).checkpoint()
    distinct = rows.groupBy("tile", "payload").agg(F.min("node").alias("node"), F.count("node").alias("copies")).checkpoint()
    parts = []
    for size, count in distinct.groupBy("tile").count().collect():  # one row per vector length
        own = distinct.where(F.col("tile") == size)
        index = _index(own, size, count // cell_rows, cosine, recall, sample_rows) if size > 1 else None
        parts.append(_links(own, index, cosine))
    result = table.select(F.col(key).cast("long").alias("vec_id"))
    if not parts:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                             F.col("vec_id").isNotNull().alias("kept"))
    links = parts[0]
    for part in parts[1:]:
        links = links.union(part)
    links = links.checkpoint()
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = components(links.select("a", "b"))
    known = (distinct.join(counts, "node", "left").join(groups, "node", "left")
             .select("tile", "payload", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    # A repeated id has one result, that of its most linked vector.
    found = (rows.join(known, ["tile", "payload"]).groupBy(F.col("node").alias("vec_id"))
             .agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    return result.join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"))


def _links(rows: DataFrame, index: MultiIndex | None, cosine: float) -> DataFrame:
    """Links of distinct vectors of one length: (a, b, n), b on a's side of the forest, n a's links."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = np.frombuffer(b"".join(batch.column("payload").to_pylist())).reshape(batch.num_rows, -1)
            cell = index.cells(unit) if index else np.zeros(batch.num_rows, np.int64)
            full = np.column_stack([unit, batch.column("copies").to_numpy()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), batch.column("node"), pa.array([r.tobytes() for r in full], pa.binary())], ["tile", "node", "payload"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = np.frombuffer(b"".join(batch.column("payload").to_pylist())).reshape(batch.num_rows, -1)
            pairs = {(min(p), max(p)) for p in index.visits(unit)} if index else {(0, 0)}
            both = np.array(sorted(pairs), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["tile", "tile_2"])

    blocks = cut_blocks(rows.mapInArrow(place, "tile long, node long, payload binary"), 1024).checkpoint()
    near = rows.mapInArrow(visit, "tile long, tile_2 long").distinct()
    return meet_blocks(blocks, near).mapInArrow(_compare(cosine), "a long, b long, n long")


def linked_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table at cosine 0.95."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
