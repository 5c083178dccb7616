"""Anchored audio segments and re-chunking.

Rule, per (topic, partition) in offset order: the first record opens a segment anchored at its
capture time; the first later record whose capture time is at least ``span_ms`` past the anchor
joins and closes it; the next record opens the next segment. Late records simply join. An
unclosed tail is withheld.

Each boundary depends on the previous one. The batch form works on blocks of neighbouring offsets all
the same: :mod:`tessera.operators.crossings` tells what each block does to a segment that reaches it, so
the segment open before every block is known before any is cut. Segments longer than a block are put
together from their pieces. No task holds more than one block or one segment. The streaming form keeps
the open segment in state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.crossings import NONE_OPEN, Crossing, cross, crossing, join
from tessera.session import shared_root, ship_package

SPAN_MS = 30_000
CHUNK_BYTES = 1024
BLOCK_OFFSETS = 1 << 15
FAN_IN = 64
KEY_DIGITS = r"^[0-9]{1,18}\z"
PARTITION_KEY = ["topic", "partition"]

PIECES = "topic string, partition int, first_offset bigint, start_ms bigint, block bigint, last_offset bigint, " \
         "n_chunks int, closed boolean, payload binary"
SEGMENT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()), T.StructField("last_offset", T.LongType()),
    T.StructField("start_ms", T.LongType()), T.StructField("n_chunks", T.IntegerType()),
    T.StructField("n_bytes", T.LongType()), T.StructField("payload", T.BinaryType()),
])


def cut(capture: np.ndarray, span_ms: int = SPAN_MS) -> tuple[list[tuple[int, int]], int]:
    """Closed segments as (first, last) index pairs, and the index where the open tail begins."""
    n = len(capture)
    out: list[tuple[int, int]] = []
    i = 0
    while i < n:
        target = capture[i] + span_ms
        lo, step, close = i + 1, 64, -1
        while lo < n:
            hi = min(n, lo + step)
            hits = np.flatnonzero(capture[lo:hi] >= target)
            if hits.size:
                close = lo + int(hits[0])
                break
            lo, step = hi, step * 2
        if close < 0:
            break
        out.append((i, close))
        i = close + 1
    return out, i


def segment_rows(topic: str, partition: int, frame: pd.DataFrame, span_ms: int) -> tuple[list[tuple], int]:
    """Closed segment rows of an offset-ordered frame (offset, capture_ms, value) and its tail start."""
    pairs, rest = cut(frame["capture_ms"].to_numpy(dtype=np.int64), span_ms)
    offsets = frame["offset"].to_numpy()
    values = frame["value"].tolist()
    rows = []
    for a, b in pairs:
        payload = b"".join(bytes(v) for v in values[a:b + 1])
        rows.append((topic, int(partition), int(offsets[a]), int(offsets[b]),
                     int(frame["capture_ms"].iat[a]), b - a + 1, len(payload), payload))
    return rows, rest


def with_capture_time(chunks: DataFrame) -> DataFrame:
    """Adds ``capture_ms`` from a key of 1 to 18 ASCII digits, and ``key_valid``."""
    ok = F.coalesce(F.col("key").rlike(KEY_DIGITS), F.lit(False))
    return chunks.withColumn("key_valid", ok).withColumn("capture_ms", F.when(ok, F.col("key").cast("bigint")))


def distinct_chunks(chunks: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once: re-delivered copies are identical."""
    return chunks.dropDuplicates(["topic", "partition", "offset"])


def _open_before(records: DataFrame, span_ms: int) -> DataFrame:
    """Per block of records, the segment that is open before it: the time it waits for and its first offset.

    Blocks are crossed side by side. Neighbouring crossings are joined, ``FAN_IN`` at a time, until every
    key has one; what is open is then handed down again, from the joined crossings to their parts.
    """
    shared_root(records.sparkSession)
    block = [*PARTITION_KEY, "block"]
    latest = records.groupBy(*block).agg(F.max("capture_ms").alias("latest"))
    before = F.max("latest").over(Window.partitionBy(*PARTITION_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    latest = latest.select(*block, before.alias("before"))  # one row per block

    def cross_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("offset")
        before = pdf["before"].iat[0]
        over = crossing(pdf["capture_ms"].to_numpy(), pdf["offset"].to_numpy(), span_ms, None if pd.isna(before) else int(before))
        return pd.DataFrame([(*pdf[block].iloc[0], *over)], columns=[*block, *Crossing._fields])

    def join_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        over = join(Crossing(*c) for c in pdf.sort_values("block")[[*Crossing._fields]].itertuples(index=False))
        return pd.DataFrame([(*pdf[[*PARTITION_KEY, "group"]].iloc[0], *over)], columns=[*block, *Crossing._fields])

    def hand_down(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block")
        wait, anchor = pdf[["wait", "anchor"]].iloc[0]
        rows = []
        for row in pdf[[*block, *Crossing._fields]].itertuples(index=False):
            rows.append((*row[:3], wait, anchor))
            (wait,), (anchor,) = cross(Crossing(*row[3:]), np.array([wait]), np.array([anchor]))
        return pd.DataFrame(rows, columns=[*block, "wait", "anchor"])

    keys = "topic string, partition int, block bigint"
    crossings = f"{keys}, breaks array<bigint>, waits array<bigint>, anchors array<bigint>"
    levels = [records.join(latest, block).groupBy(*block).applyInPandas(cross_block, crossings).checkpoint()]
    group = F.floor(F.col("block") / FAN_IN).alias("group")
    while (levels[-1].groupBy(*PARTITION_KEY).count().agg(F.max("count")).first()[0] or 0) > 1:
        levels.append(levels[-1].select("*", group).groupBy(*PARTITION_KEY, "group").applyInPandas(join_blocks, crossings).checkpoint())
    opened = levels.pop().select(*block, F.lit(NONE_OPEN).alias("wait"), F.lit(-1).cast("long").alias("anchor"))
    for level in reversed(levels):
        opened = (level.select("*", group).join(opened.withColumnRenamed("block", "group"), [*PARTITION_KEY, "group"])
                  .groupBy(*PARTITION_KEY, "group").applyInPandas(hand_down, f"{keys}, wait bigint, anchor bigint"))
    return opened


def _pieces(span_ms: int):
    """Cuts one block into its segments' pieces, given what is open before it."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("offset")
        capture, offsets, values = pdf["capture_ms"].to_numpy(), pdf["offset"].to_numpy(), pdf["value"].to_numpy()
        topic, part, block, wait, anchor = pdf[["topic", "partition", "block", "wait", "anchor"]].iloc[0]
        found, start = [], 0
        if wait != NONE_OPEN:
            hits = np.flatnonzero(capture >= wait)
            start = int(hits[0]) + 1 if hits.size else len(capture)
            found.append((anchor, wait - span_ms, 0, start, bool(hits.size)))
        pairs, rest = cut(capture[start:], span_ms)
        found += [(offsets[start + a], capture[start + a], start + a, start + z + 1, True) for a, z in pairs]
        if start + rest < len(capture):
            found.append((offsets[start + rest], capture[start + rest], start + rest, len(capture), False))
        rows = [(topic, part, first, ms, block, offsets[z - 1], z - a, closed, b"".join(values[a:z])) for first, ms, a, z, closed in found]
        return pd.DataFrame(rows, columns=[f.split()[0] for f in PIECES.split(", ")])

    return run


def anchored_segments(chunks: DataFrame, span_ms: int = SPAN_MS, block_offsets: int = BLOCK_OFFSETS,
                      flush: bool = False) -> DataFrame:
    """Closed segments of records with valid keys (see module rule); one row per segment.

    Each key is cut into blocks of ``block_offsets`` neighbouring offsets, whatever its size. With
    ``flush`` each key's unclosed tail is also emitted, as a last segment, for a final run over input
    that will not grow. A missing value counts as empty.
    """
    ship_package(chunks.sparkSession)
    records = with_capture_time(distinct_chunks(chunks)).where("key_valid").select(
        *PARTITION_KEY, F.floor(F.col("offset") / block_offsets).alias("block"), "offset", "capture_ms",
        F.coalesce("value", F.lit(bytearray())).alias("value"))
    opened = _open_before(records.drop("value"), span_ms)
    pieces = records.join(opened, [*PARTITION_KEY, "block"]).groupBy(*PARTITION_KEY, "block").applyInPandas(_pieces(span_ms), PIECES)
    segments = pieces.groupBy(*PARTITION_KEY, "first_offset").agg(
        F.max("last_offset").alias("last_offset"), F.min("start_ms").alias("start_ms"), F.sum("n_chunks").cast("int").alias("n_chunks"),
        F.bool_or("closed").alias("closed"), F.sort_array(F.collect_list(F.struct("block", "payload"))).alias("parts"))
    payload = F.aggregate("parts", F.lit(bytearray()), lambda done, part: F.concat(done, part["payload"]))
    segments = segments if flush else segments.where("closed")
    return segments.withColumn("payload", payload).withColumn("n_bytes", F.length("payload").cast("long")).select(*SEGMENT_SCHEMA.fieldNames())


def invalid_key_records(chunks: DataFrame) -> DataFrame:
    """Records whose key is not 1 to 18 digits: topic, partition, offset and the raw key."""
    return with_capture_time(distinct_chunks(chunks)).where(~F.col("key_valid")).select(
        "topic", "partition", "offset", "key")


def rechunk(segments: DataFrame, size: int = CHUNK_BYTES) -> DataFrame:
    """Cut each payload into ordered chunks of ``size`` bytes (the last may be short, none empty)."""
    n = F.length("payload")
    count = F.ceil(n / F.lit(size)).cast("int")
    numbered = segments.where(n > 0).select(
        "topic", "partition", "first_offset", "start_ms", "payload",
        F.explode(F.sequence(F.lit(1), count)).alias("chunk_no"))
    return numbered.select(
        "topic", "partition", "first_offset", "chunk_no", F.col("start_ms").alias("chunk_start_ms"),
        F.substring("payload", (F.col("chunk_no") - 1) * size + 1, size).alias("chunk"))
