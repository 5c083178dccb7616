"""Comparing rows in blocks, and turning the links found into connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_root, ship_package

BLOCK = "tile bigint, block bigint, size int, nodes binary, payload binary"


def cut_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack rows (tile long, node long, payload binary of one length) into blocks of up to ``size``
    rows of one tile. Nodes are unique. A large tile is spread over several tasks."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count, tile = 0, None

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            nodes = table.column("node").to_numpy()
            payload = b"".join(table.column("payload").to_pylist())
            return pa.RecordBatch.from_pydict(
                {"tile": [tile], "block": [int(nodes[0])], "size": pa.array([len(nodes)], pa.int32()),
                 "nodes": [nodes.tobytes()], "payload": [payload]})

        for batch in batches:
            tiles = batch.column("tile").to_numpy()
            at = 0
            while at < len(tiles):
                same = int(np.searchsorted(tiles, tiles[at], "right"))
                if count and (tiles[at] != tile or count == size):
                    yield block()
                    held, count = [], 0
                tile = int(tiles[at])
                end = min(same, at + size - count)
                held.append(batch.slice(at, end - at))
                count += end - at
                at = end
        if count:
            yield block()

    return (rows.select("tile", "node", "payload").repartitionByRange("tile", "node")
            .sortWithinPartitions("tile", "node").mapInArrow(run, BLOCK))


def pair_blocks(blocks: DataFrame, near: DataFrame) -> DataFrame:
    """Every pair of blocks to compare, once: both blocks' columns, the second's ending in _2.

    ``near`` (tile, tile_2) lists the tiles to compare, each unordered pair once; a tile is also
    compared with itself when it is listed with itself.
    """
    other = blocks.select(*(F.col(c).alias(f"{c}_2") for c in blocks.columns))
    return (blocks.join(near, "tile").join(other, "tile_2")
            .where("tile <> tile_2 OR block <= block_2"))


def meet_blocks(blocks: DataFrame, near: DataFrame) -> DataFrame:
    """The same pairs as :func:`pair_blocks`, for large payloads and tiles with many near ones.

    Blocks are dealt into groups, those of a large tile into many. Every two groups meet in one task, so a
    block is sent once for each group: with n shuffle partitions, about the square root of 2n times.
    """
    spark = blocks.sparkSession
    groups = 1
    while groups * (groups + 1) // 2 < int(spark.conf.get("spark.sql.shuffle.partitions")):
        groups += 1
    tasks = groups * (groups + 1) // 2
    # Meetings are named by numbers that Spark's own hash deals to one partition each.
    names = spark.range(32 * tasks).groupBy(F.pmod(F.hash("id"), F.lit(tasks)).alias("at")).agg(F.min("id").alias("name"))
    names = F.array(*(F.lit(r.name) for r in names.collect())).cast("array<long>")
    meeting = F.get(names, F.expr("group_2 * (group_2 + 1) div 2 + group") % F.size(names)).alias("meeting")
    group = F.pmod(F.xxhash64("tile", "block"), F.lit(groups))
    other = blocks.select(*(F.col(c).alias(f"{c}_2") for c in blocks.columns), group.alias("group_2"))
    both = near.select("tile", "tile_2").union(near.select("tile_2", "tile")).distinct()
    visits = both.join(other.select("tile_2", "group_2").distinct(), "tile_2").groupBy("tile", "group_2").agg(
        F.collect_set("tile_2").alias("near"))
    # The block of the smaller group comes first.
    first = (blocks.withColumn("group", group).join(visits, "tile").where("group <= group_2")
             .select(*blocks.columns, "near", (F.col("group") == F.col("group_2")).alias("same_group"), meeting))
    second = other.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), "group_2"))).select(
        *(f"{c}_2" for c in blocks.columns), meeting)
    # A fixed number of partitions: merging small ones would also merge their comparisons.
    return (first.repartition(tasks, "meeting").join(second.repartition(tasks, "meeting"), "meeting")
            .where("array_contains(near, tile_2) AND (NOT same_group OR tile < tile_2 OR tile = tile_2 AND block <= block_2)")
            .drop("meeting", "near", "same_group"))


def spanning_links(rows: np.ndarray, cols: np.ndarray, n: int) -> np.ndarray:
    """For links rows[i]-cols[i] among n items: the smallest item each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[rows], label[cols])
        new = label.copy()
        np.minimum.at(new, rows, low)
        np.minimum.at(new, cols, low)
        np.minimum.at(new, label[rows], low)
        np.minimum.at(new, label[cols], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (node, component) per linked node but the
    smallest of each component, which names it.

    Each turn links every node's neighbours to the smallest node around it, first the larger ones,
    then the smaller ones, until all links point at their component's smallest node. No node's
    neighbours are ever gathered in one place.
    """
    shared_root(links.sparkSession)

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges = links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a > b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.selectExpr("a AS node", "b AS component")
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where("b > a")
                 .selectExpr("b AS a", "least(a, low) AS b").distinct())
        lows = smallest(large)
        small = (large.join(lows, "a").where("b > low").selectExpr("b AS a", "low AS b")
                 .union(lows.selectExpr("a", "low AS b")).distinct())
        edges = small.checkpoint()
