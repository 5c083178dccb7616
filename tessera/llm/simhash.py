"""Near-duplicate documents by 64-bit SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import components, cut_blocks, pair_blocks, spanning_links
from tessera.llm.text import row_chunks
from tessera.session import shared_root, ship_package

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(texts: list[bytes], shingle: int = 3) -> np.ndarray:
    """One fingerprint per text: the bits set in more than half of its shingles' XXH64 values.

    Shingles are runs of ``shingle`` words, A-Z lowered, joined by spaces; a shorter text is one
    shingle, and a text without words has fingerprint zero.
    """
    out = np.zeros(len(texts), np.uint64)
    hashed: list[int] = []
    counts, rows = [], []
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        words = text.translate(_LOWER).split()
        if not words:
            continue
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[: max(0, len(words) - shingle)].tolist()]
        stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
        hashed += [digest(line[a:b], 42) for a, b in zip(starts, stops)]
        counts.append(len(stops))
        rows.append(i)
    if rows:
        bits = np.unpackbits(np.array(hashed, ">u8").view(np.uint8)).reshape(-1, 64)
        sizes = np.array(counts)
        ones = np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0, dtype=np.int64)
        out[rows] = np.packbits(2 * ones > sizes[:, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and its fingerprint as a signed long, one row per input row; null text counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch, "text"):
                texts = pc.fill_null(rows.column("text").cast(pa.binary()), b"").to_pylist()
                bits = fingerprint(texts, shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, bits long")


def _near_tiles(radius: int, parts: int = 4) -> list[int]:
    """Steps from a tile to those whose population counts differ by up to ``radius``, each direction once."""
    steps = (s for s in itertools.product(range(-radius, radius + 1), repeat=parts)
             if sum(map(abs, s)) <= radius and s >= (0,) * parts)
    return [sum(x << (8 * (parts - 1 - i)) for i, x in enumerate(s)) for s in steps]


def similar_fingerprints(distinct: DataFrame, radius: int = 3, block: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints (node, bits) differing in up to ``radius`` bits.

    A tile holds the fingerprints with the same population count in each 16-bit quarter. Two
    fingerprints differ in at least as many bits as those counts do, so only tiles within the radius
    are compared, bit by bit. Each pair of blocks returns a spanning forest of its links, not all.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("bits", s).bitwiseAND(F.lit(0xFFFF))) for s in (48, 32, 16, 0)]
    tile = sum((q.cast("long") * (1 << s) for q, s in zip(quarters, (24, 16, 8, 0))), F.lit(0).cast("long"))
    rows = distinct.select(tile.alias("tile"), "node", F.unhex(F.lpad(F.hex("bits"), 16, "0")).alias("payload"))
    shared_root(distinct.sparkSession)
    blocks = cut_blocks(rows, block).checkpoint()
    tiles = blocks.select("tile").distinct()
    around = F.array(*((F.col("tile") + F.lit(s)).cast("long") for s in _near_tiles(radius)))
    near = (tiles.select("tile", F.explode(around).alias("tile_2"))
            .join(tiles.withColumnRenamed("tile", "tile_2"), "tile_2", "left_semi"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for nodes, bits, nodes_2, bits_2 in zip(*(batch.column(i) for i in range(4))):
                a, b = (np.frombuffer(x.as_py(), ">u8").astype(np.uint64) for x in (bits, bits_2))
                step = max(1, (1 << 20) // len(b))
                ids = None
                for at in range(0, len(a), step):
                    i, j = np.nonzero(np.bitwise_count(a[at : at + step, None] ^ b) <= radius)
                    if len(i):
                        if ids is None:
                            ids = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in (nodes, nodes_2)])
                        label = spanning_links(i + at, j + len(a), len(ids))
                        linked = np.flatnonzero(label != np.arange(len(ids)))
                        found.append(np.stack([ids[linked], ids[label[linked]]], 1))
            pairs = np.concatenate(found)
            pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    pairs = pair_blocks(blocks, near).select("nodes", "payload", "nodes_2", "payload_2")
    return pairs.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every input row.

    Documents whose fingerprints differ in up to ``radius`` bits are linked; component_id is the
    smallest doc_id reachable over links. Rows with equal fingerprints, empty texts included, share
    a component. A row without doc_id gets its fingerprint and a component only if another row of
    that fingerprint has an id.
    """
    shared_root(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    found = components(similar_fingerprints(distinct.where("node IS NOT NULL"), radius))
    groups = distinct.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with all columns.

    Rows that repeat a doc_id count as copies of it. Rows without doc_id stay.
    """
    groups = near_duplicates(docs, shingle, radius)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    names = [f"c{i}" for i in range(len(docs.columns))]
    key = F.col(names[docs.columns.index("doc_id")])
    kept = docs.toDF(*names).join(others, key.cast("long") == F.col("copy_id"), "left_anti")
    return (kept.where(key.isNotNull()).dropDuplicates([names[docs.columns.index("doc_id")]])
            .union(kept.where(key.isNull())).toDF(*docs.columns))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: 3-word shingles, up to 3 differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
