"""Repeated passages across documents, found in enhanced suffix arrays.

Stretches of text that may repeat are dealt to shards by their smallest hash, so equal passages meet.
Each shard sorts its suffixes and scans the array with its common-prefix lengths for the intervals of
suffixes that share a prefix. An interval whose suffixes follow different bytes is a maximal repeat;
its occurrences are reported together with the smallest document that holds one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import flat_bytes, mix
from tessera.llm.windows import Runs, gather_spans, merged, spans_repeated_before, window_runs


def _byte_runs(texts: pa.Array, length: int, common: np.ndarray | None = None) -> Runs:
    flat, bounds = flat_bytes(texts)
    span = 24 if length >= 32 else 8
    if len(flat) < length:
        return window_runs(np.zeros(0, np.uint64), np.zeros(1, np.int64), span, length)
    word = np.empty(len(flat) // 8 * 8, np.uint64)  # the eight bytes from each byte on
    for i in range(8):
        part = flat[i : i + (len(flat) - i) // 8 * 8].view(np.uint64)
        word[i::8][: len(part)] = part
    hashes = word[: len(flat) - span + 1] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(8, span, 8):
        hashes ^= hashes >> np.uint64(29)
        hashes += word[at : at + len(hashes)]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return window_runs(hashes, bounds, span, length, common=common)


def suffix_array(flat: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes flat[starts[i]:stops[i]], and what each shares with the one before it."""
    sizes = stops - starts
    width = int(sizes.max())
    padded = np.concatenate([flat + np.uint8(1), np.zeros(width, np.uint8)])  # zero ends a suffix; UTF-8 has no 255
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    rows[np.arange(width) >= sizes[:, None]] = 0
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows = rows[order]
    shared = np.zeros(len(order), np.int64)
    differ = rows[1:] != rows[:-1]
    shared[1:] = np.where(differ.any(1), differ.argmax(1), width)
    return order, np.minimum(shared, np.minimum(sizes[order], np.append(0, sizes[order][:-1])))


def repeats(doc: list[int], before: list[int], shared: list[int], length: int) -> tuple[list[int], list[int]]:
    """Suffixes with an equal one in a smaller document, and how long the longest such repeat is.

    ``doc`` and ``before`` give each suffix's document and the byte before it in its slice (-1: none),
    in suffix order. The intervals of common prefixes are closed from the deepest up; each suffix is settled
    at the first one that holds a smaller document. Where all suffixes of an interval follow the same
    byte, the repeat is reported from that byte on, and here left out.
    """
    found: list[int] = []
    sizes: list[int] = []
    stack: list[list] = []  # depth, smallest document, byte before all (-2: they differ), [(document, suffixes)]

    def close(node: list) -> tuple:
        depth, low, byte, children = node
        same = []
        for document, members in children:
            if document == low:
                same.append(members)
            elif byte < 0:
                todo = [members]
                while todo:
                    for x in todo.pop():
                        if isinstance(x, int):
                            found.append(x)
                            sizes.append(depth)
                        else:
                            todo.append(x)
        return low, byte, same if len(same) > 1 else same[0]

    current = None
    for i, depth in enumerate([*shared[1:], 0]):
        current = (doc[i], before[i] if before[i] >= 0 else -2, (i,))
        while True:
            if stack and stack[-1][0] >= depth:
                top = stack[-1]
            elif depth >= length:
                stack.append([depth, current[0], current[1], [(current[0], current[2])]])
                break
            else:
                break
            top[1] = min(top[1], current[0])
            top[2] = top[2] if top[2] == current[1] else -2
            top[3].append((current[0], current[2]))
            if top[0] == depth:
                break
            current = close(stack.pop())
    return found, sizes


def _find_repeats(texts: pa.Array, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of a shard's distinct slices that a smaller document repeats: slice, first and stop byte."""
    flat, bounds = flat_bytes(texts)
    sizes = np.diff(bounds) - length + 1
    starts = np.repeat(bounds[:-1], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    piece = np.repeat(np.arange(len(sizes)), sizes)
    # Windows that occur once in the shard share no prefix long enough.
    window = np.zeros(len(starts), np.uint64)
    view = np.lib.stride_tricks.sliding_window_view(flat, 8)
    for step in [*range(0, length - 8, 8), length - 8]:
        window = mix(window + view[starts + step].view(np.uint64).ravel())
    _, inverse, count = np.unique(window, return_inverse=True, return_counts=True)
    keep = count[inverse] > 1
    starts, piece = starts[keep], piece[keep]
    if not len(starts):
        return piece, starts, starts
    order, shared = suffix_array(flat, starts, bounds[piece + 1])
    starts, piece = starts[order], piece[order]
    before = np.where(starts > bounds[piece], flat[np.maximum(starts - 1, 0)].astype(int), -1)
    hit, depth = repeats(doc[piece].tolist(), before.tolist(), shared.tolist(), length)
    first = starts[hit] - bounds[piece[hit]]
    return piece[hit], first, first + np.array(depth, np.int64)


def _bytes(texts: pa.Array, length: int, common: np.ndarray | None = None):
    flat, bounds = flat_bytes(texts)
    data = flat.tobytes()
    return _byte_runs(texts, length, common), bounds, lambda first, stop: data[first:stop]


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Bytes covered by a ``length``-byte string that also starts in a document with a smaller doc_id.

    Returns spans (doc_id, text_key, first, stop) that may overlap. Rows without doc_id take no part;
    rows with equal doc_id are one document.
    """
    return spans_repeated_before(docs, length, _bytes, _find_repeats, shard_runs=40_000)


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """All rows and columns of ``docs``, texts without the bytes that a smaller document repeats.

    A character that loses some of its bytes is removed whole. Null texts stay null.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index("text")
    spans = gather_spans(repeated_spans(docs.select("doc_id", "text"), length))
    keys = [F.col(names[docs.columns.index("doc_id")]).cast("long"), F.hash(names[at])]
    plain = docs.toDF(*names)
    joined = plain.join(spans, (keys[0] == F.col("doc_id")) & (keys[1] == F.col("text_key")), "left").select(*names, "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else _cut(t.encode(), merged(s)).decode(errors="ignore")
                     for t, s in zip(batch.column(at).to_pylist(), batch.column("spans"))]
            yield batch.select(names).set_column(at, names[at], pa.array(texts, pa.string()))

    return joined.mapInArrow(run, plain.schema).toDF(*docs.columns)


def repeat_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that are kept."""
    spans = gather_spans(repeated_spans(docs, length))
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), "text").join(
        spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist()
            spans = [merged(s) for s in batch.column("spans")]
            kept = [_cut(t, s) for t, s in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(map(len, texts)), pa.int64()),
                 pa.array([len(t) - len(k) for t, k in zip(texts, kept)], pa.int64()),
                 pa.array(list(map(len, spans)), pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeat_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 50-byte repeats takes from each document of the documents table."""
    return repeat_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
