"""Finding which stretches of text can hold a passage that another document repeats.

Each window of fixed length is represented by the smallest hash inside it. Equal windows have equal
smallest hashes, and neighbouring windows mostly share theirs, so a text falls into runs of windows
with one hash. A first pass counts those hashes over the whole corpus; only runs whose hash occurs
elsewhere are worth comparing, and runs of one hash are compared in one place.

A phrase shorter than a window can give its hash to windows of very many texts that differ otherwise.
Windows with such a common hash are represented by a hash of all they hold instead, each by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import mix, row_chunks
from tessera.session import ship_package

PARTS = 256
PART_BITS = 21  # the whole filter has at most 2^29 bits, 64 MB, whatever the size of the corpus
CHUNK_BYTES = 1 << 19  # text whose hashes stay in the processor's cache
BLOCK_BYTES = 32 << 20  # contents that a task holds before it packs them
ZSTD = pa.Codec("zstd", compression_level=1)


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring hashes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        done += step
    return hashes


@dataclass
class Runs:
    """Runs of windows: first window, one past the last, the text they are in and their hash."""

    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    key: np.ndarray

    def take(self, keep: np.ndarray) -> Runs:
        return Runs(self.first[keep], self.last[keep], self.row[keep], self.key[keep])


def window_runs(hashes: np.ndarray, bounds: np.ndarray, span: int, length: int, longest: int = 64,
                common: np.ndarray | None = None) -> Runs:
    """Runs over texts of items between ``bounds``; hashes[i] covers items i to i + span - 1.

    Windows have ``length`` items and stay inside one text. No run has more than ``longest`` windows.
    Windows whose hash is among the ``common`` ones make a run and a hash of their own.
    """
    long = np.flatnonzero(np.diff(bounds) >= length)
    if not len(long):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64))
    low = smallest(hashes, length - span + 1)
    change = np.zeros(len(low) + 1, np.int8)
    begin, end = bounds[long], bounds[long + 1] - length + 1
    change[begin] += 1
    change[end] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    key = mix(low[first])
    often = np.isin(_short_key(key), common) if common is not None and len(common) else np.zeros(1, bool)
    if often.any():
        alone = inside & often[np.maximum(np.cumsum(new) - 1, 0)]
        at = np.flatnonzero(alone)
        whole = np.zeros(len(at), np.uint64)
        for step in [*range(0, length - span, span), length - span]:
            whole = mix(whole + hashes[at + step])
        first = np.flatnonzero(new | alone)
        key = mix(low[first])
        key[alone[first]] = whole
    row = long[np.searchsorted(begin, first, "right") - 1]
    last = np.minimum(np.append(first[1:], len(low)), bounds[row + 1] - length + 1)
    pieces = -(-(last - first) // longest)
    if pieces.max() > 1:
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, row, stop, key = (np.repeat(x, pieces) for x in (first, row, last, key))
        first = first + part * longest
        last = np.minimum(first + longest, stop)
    return Runs(first, last, row, key)


def _short_key(keys: np.ndarray) -> np.ndarray:
    """The bits by which hashes are counted."""
    return keys >> np.uint64(24)


def _packed(keys: np.ndarray) -> bytes:
    """Rising 32-bit numbers as their differences, byte by byte: the upper bytes are zeros, which compress away."""
    return np.diff(keys, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def shared_keys(docs: DataFrame, runs_of: Callable[[pa.Array], Runs], often: int) -> tuple[Broadcast, int, np.ndarray]:
    """A filter of the hashes that occur more than once, about how many runs have one, and the hashes
    (as ``_short_key``) of more than ``often`` runs.

    The filter grows with the number of these hashes, up to 64 MB. Some other hashes pass it too; that
    costs time, never a match.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def parts() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held))
            heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            times = np.diff(np.append(heads, len(keys)))
            many, more = keys[heads[times > 2]], times[times > 2] - 2  # two of each are sent as they are
            keys = keys[np.append(True, keys[1:] != keys[:-1]) | np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]]
            edges = np.arange(PARTS, dtype=np.uint64) << np.uint64(56)
            cuts, turns = ([*np.searchsorted(x, edges).tolist(), len(x)] for x in (keys, many))
            low, many, more = _short_key(keys).astype(np.uint32), _short_key(many).astype(np.uint32), more.astype(np.uint32)
            rows = [(p, _packed(low[a:b]), many[c:d].tobytes(), more[c:d].tobytes())
                    for p, (a, b, c, d) in enumerate(zip(cuts[:-1], cuts[1:], turns[:-1], turns[1:])) if b > a]
            kinds = [pa.int32(), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                                              ["part", "keys", "many", "more"])

        for batch in batches:
            for rows in row_chunks(batch, "text", CHUNK_BYTES):
                held.append(runs_of(rows.column("text")).key)
                if sum(map(len, held)) > 4_000_000:
                    yield parts()
                    held.clear()
        if held:
            yield parts()

    def repeated(table: pa.Table) -> pa.Table:
        many, more = (np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column(c)]) for c in ("many", "more"))
        keys = np.sort(np.concatenate([_unpacked(x.as_py()) for x in table.column("keys")]))
        names, at = np.unique(many, return_inverse=True)
        times = np.bincount(at, more, len(names)) + np.searchsorted(keys, names, "right") - np.searchsorted(keys, names)
        twice = keys[1:][keys[1:] == keys[:-1]]
        size = min(PART_BITS, max(3, (8 * len(twice)).bit_length()))
        bits = np.zeros(1 << size, bool)
        bits[twice >> np.uint32(32 - size)] = True
        return pa.table({"part": table.column("part")[:1], "bits": [np.packbits(bits).tobytes()],
                         "runs": [2 * len(twice)], "common": [names[times > often].tobytes()]})

    counted = docs.select("text").mapInArrow(count, "part int, keys binary, many binary, more binary")
    rows = counted.groupBy("part").applyInArrow(repeated, "part int, bits binary, runs long, common binary").collect()
    bits = {r.part: bytes(r.bits) for r in rows}  # at most 256 rows of 256 KB
    common = [np.frombuffer(r.common, np.uint32).astype(np.uint64) | np.uint64(r.part << 32) for r in rows]
    return (docs.sparkSession.sparkContext.broadcast([bits.get(part, b"\0") for part in range(PARTS)]), sum(r.runs for r in rows),
            np.concatenate([np.zeros(0, np.uint64), *common]))


class Filter:
    """Tells which hashes may occur more than once, from each part's bits."""

    def __init__(self, parts: list[bytes]):
        sizes = np.array([len(p) for p in parts])
        self.bits = np.frombuffer(b"".join(parts), np.uint8)
        self.begin = (np.cumsum(sizes) - sizes).astype(np.uint64)
        self.shift = np.array([56 - (8 * n).bit_length() + 1 for n in sizes.tolist()], np.uint64)

    def passes(self, key: np.ndarray) -> np.ndarray:
        part = (key >> np.uint64(56)).astype(np.intp)
        at = (key & np.uint64((1 << 56) - 1)) >> self.shift[part]
        return (self.bits[self.begin[part] + (at >> np.uint64(3))] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0


PACKED = "part int, n int, places binary, contents binary"
PLACE = {"doc_id": "<i8", "text_key": "<i4", "first": "<i8", "size": "<i4", "shard": "<i4", "width": "<i4"}
SPANS = "doc_id bigint, text_key int, first bigint, stop bigint"


def spans_repeated_before(docs: DataFrame, length: int, items: Callable, find: Callable, shard_runs: int) -> DataFrame:
    """Spans (doc_id, text_key, first, stop) of the items whose windows a smaller document holds too.

    ``items(texts, length, common)`` gives the runs of windows, each text's bounds in items, and a function
    that returns the content of a stretch of items as bytes. ``find(contents, documents, length)``
    compares the distinct stretches of one shard. Equal stretches are settled without it: where they
    are read, so that a common passage reaches its shard once per chunk of text, and in the shard.
    Rows without doc_id take no part; text_key, a hash, tells rows with equal doc_id apart.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), "text").where(
        "doc_id IS NOT NULL")
    bits, runs, common = shared_keys(docs, lambda texts: items(texts, length, None)[0], shard_runs)
    if len(common):  # at most one for each shard
        bits, runs, _ = shared_keys(docs, lambda texts: items(texts, length, common)[0], shard_runs)
    shards = max(1, runs // shard_runs)
    parts = max(min(shards, 1024), shards // 32)  # shards travel together, as many small rows cost time and disk

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = Filter(bits.value)
        held: list[tuple] = []
        for batch in batches:
            for rows in row_chunks(batch, "text", CHUNK_BYTES):
                found, bounds, content = items(rows.column("text"), length, common)
                found = found.take(repeated.passes(found.key))
                doc, key = (rows.column(c).to_numpy()[found.row] for c in ("doc_id", "text_key"))
                stop = found.last + length - 1
                contents = pa.array(list(map(content, found.first.tolist(), stop.tolist())), pa.binary())
                shard = (found.key % np.uint64(shards)).astype(np.int32)
                held.append((contents, doc, key, found.first - bounds[found.row], (stop - found.first).astype(np.int32), shard))
                if sum(h[0].nbytes for h in held) > BLOCK_BYTES:
                    yield _packed_slices(held, parts)
                    held.clear()
        if held:
            yield _packed_slices(held, parts)

    def compare(table: pa.Table) -> pa.Table:
        known, rest = _unpacked_slices(table)
        spans = [known]
        shard = rest.column("shard").to_numpy()
        edges = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)]).tolist()
        for a, b in zip(edges, [*edges[1:], len(shard)]):
            spans.append(_shard_spans(rest.slice(a, b - a), length, find))
        return pa.concat_tables(spans)

    return docs.mapInArrow(pack, PACKED).groupBy("part").applyInArrow(compare, SPANS)


def _packed_slices(held: list[tuple], parts: int) -> pa.RecordBatch:
    """Stretches as compressed rows for the parts, those that a smaller document here holds too without
    their contents, as joined spans."""
    contents = pa.concat_arrays([h[0] for h in held])
    doc, key, first, size, shard = (np.concatenate(x) for x in list(zip(*held))[1:])
    code = contents.dictionary_encode().indices.to_numpy()
    low = np.full(len(code), np.iinfo(np.int64).max)
    np.minimum.at(low, code, doc)
    settled = doc > low[code]
    old = np.flatnonzero(settled)
    a, b = first[old], (first + size)[old]
    new = np.append(True, (a[1:] > b[:-1]) | (a[1:] < a[:-1]) | (doc[old][1:] != doc[old][:-1]) | (key[old][1:] != key[old][:-1]))[: len(old)]
    size[old[new]] = b[np.append(new[1:], True)[: len(old)]] - a[new]
    rows = []
    for pick, full in ((old[new], False), (np.flatnonzero(~settled), True)):
        pick = pick[np.argsort(shard[pick] % parts, kind="stable")]
        part = shard[pick] % parts
        texts = contents.take(pa.array(pick if full else pick[:0]))
        ends = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1] if full and len(pick) else np.zeros(len(pick) + 1, np.int32)
        columns = [x[pick].astype(t) for x, t in zip((doc, key, first, size, shard), PLACE.values())] + [np.diff(ends)]
        heads = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)]).tolist()
        for i, j in zip(heads, [*heads[1:], len(part)]):
            # Bytes of equal weight stand together: most are equal.
            places = b"".join(x[i:j].view(np.uint8).reshape(j - i, -1).T.tobytes() for x in columns)
            text = ZSTD.compress(texts.buffers()[2][int(ends[i]) : int(ends[j])], asbytes=True) if full else None
            rows.append((int(part[i]), j - i, ZSTD.compress(places, asbytes=True), text))
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["part", "n", "places", "contents"])


def _unpacked_slices(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The spans of one part that are known to repeat, and its other stretches by shard and document."""
    fields: list[list[np.ndarray]] = [[] for _ in PLACE]
    texts, known = [], []
    for n, places, text in zip(*(table.column(c).to_pylist() for c in ("n", "places", "contents"))):
        data = np.frombuffer(ZSTD.decompress(places, n * sum(int(t[2]) for t in PLACE.values())), np.uint8)
        for x, t in zip(fields, PLACE.values()):
            size = n * int(t[2])
            x.append(np.ascontiguousarray(data[:size].reshape(-1, n).T).view(t).ravel())
            data = data[size:]
        known.append(np.full(n, text is None))
        if text is not None:
            texts.append(ZSTD.decompress(text, int(fields[-1][-1].sum()), asbytes=True))
    column = {name: np.concatenate(x) for name, x in zip(PLACE, fields)}
    column["stop"] = column["first"] + column.pop("size")
    settled, width = np.concatenate(known), column.pop("width")
    spans = pa.table({name: column[name][settled] for name in ("doc_id", "text_key", "first", "stop")})
    rest = pa.table({name: x[~settled] for name, x in column.items()})
    ends = pa.array(np.append(0, np.cumsum(width[~settled])))
    contents = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, ends.buffers()[1], pa.py_buffer(b"".join(texts))])
    order = pa.array(np.lexsort((rest.column("doc_id").to_numpy(), rest.column("shard").to_numpy())))
    return spans, rest.append_column("content", contents).take(order)


def _shard_spans(table: pa.Table, length: int, find: Callable) -> pa.Table:
    """Spans of one shard's stretches, in order of doc_id, that a smaller document repeats."""
    text = table.column("content").combine_chunks().dictionary_encode()
    code = text.indices.to_numpy()
    doc, at = table.column("doc_id").to_numpy(), table.column("first").to_numpy()
    holder = np.full(len(text.dictionary), len(code))
    np.minimum.at(holder, code, np.arange(len(code)))  # each content's first row is its smallest document
    whole = np.flatnonzero(doc > doc[holder[code]])
    piece, first, stop = find(text.dictionary, doc[holder], length)
    # The smallest document may hold a content several times.
    same = np.flatnonzero(doc == doc[holder[code]])
    same = same[np.argsort(code[same], kind="stable")]
    begin = np.searchsorted(code[same], np.arange(len(holder) + 1))
    times = np.diff(begin)[piece]
    turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    rows = same[np.repeat(begin[piece], times) + turn]
    every = np.concatenate([whole, rows]).astype(np.int64)
    return pa.table({"doc_id": doc[every], "text_key": table.column("text_key").to_numpy()[every],
                     "first": np.concatenate([at[whole], at[rows] + np.repeat(first, times)]),
                     "stop": np.concatenate([table.column("stop").to_numpy()[whole], at[rows] + np.repeat(stop, times)])})


def gather_spans(spans: DataFrame) -> DataFrame:
    """One row per text with all its spans; their number is bounded by the text's length."""
    return spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "stop")).alias("spans"))


def merged(spans: pa.ListScalar | None) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    if spans is None or not spans.is_valid or not len(spans.values):
        return []
    first, stop = (spans.values.field(i).to_numpy() for i in (0, 1))
    order = np.argsort(first, kind="stable")
    first, stop = first[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.append(True, first[1:] > stop[:-1]))
    return list(zip(first[new].tolist(), stop[np.append(new[1:] - 1, len(stop) - 1)].tolist()))
