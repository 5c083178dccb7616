"""Scores texts with an interpolated modified Kneser-Ney model of word triples, counted in Spark.

Words are counted first and numbered by how often they occur, so that the numbers of most are small and
pack well. Tasks then count word triples and send them, by their first two words, to the parts of the
model. Each part tells the parts of the word pairs how many different words stand before a pair, and those
tell the parts of the single words how many stand before a word. A text's first word has only the start
before it, so it counts as a pair, as often as it occurs. A part is a few arrays in the shared folder.
Scoring tasks map those files into memory and look up their texts' words, so the model is never loaded
whole and never passes the driver.
"""

from __future__ import annotations

import functools
import io
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import flat_bytes, lower_ascii, mix, row_chunks, word_bounds, word_hashes
from tessera.session import ship_package, work_dir

KEY_BITS = 56  # of a word's hash; the first eight name its part
PARTS = 256
END = np.uint64(2)  # in place of a hash
# A word's number is its part, in the first 8 of 32 bits, and its place there, from 1. Place 0 is for these:
NONE, START, UNKNOWN = np.uint64(0), np.uint64(1 << 24), np.uint64(2 << 24)
HALF, LOW = np.uint64(32), np.uint64(2**32 - 1)
CODEC = pa.Codec("zstd")


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words (A-Z lowered), every text closed by the end token, and the bounds."""
    flat, bounds = flat_bytes(texts)
    flat = lower_ascii(flat)
    starts, ends, first = word_bounds(flat, bounds)
    out = np.full(len(starts) + len(texts), END, np.uint64)
    row = np.searchsorted(first[1:], np.arange(len(starts)), "right")
    out[np.arange(len(starts)) + row] = word_hashes(flat, starts, ends) >> np.uint64(64 - KEY_BITS)
    return out, first + np.arange(len(first))


def shifted(words: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
    """What stands before each word of a text; ``start`` before its first."""
    before = np.append(words[:1], words[:-1])[: len(words)]
    before[bounds[:-1]] = start
    return before


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: first the last byte of each, then the one before it."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    packed = [CODEC.compress(p, asbytes=True) if p.any() else b"" for p in planes]
    return np.array([len(values), width, *map(len, packed)], "<u4").tobytes() + b"".join(packed)


def _unpack(data: bytes) -> np.ndarray:
    size, width = np.frombuffer(data, "<u4", 2).tolist()
    out = np.zeros((size, 8), np.uint8)
    at = 8 + 4 * width
    for k, n in enumerate(np.frombuffer(data, "<u4", width, 8).tolist()):
        if n:
            out[:, k] = np.frombuffer(CODEC.decompress(data[at : at + n], size), np.uint8)
        at += n
    return out.view("<u8").ravel()


def _pack_rising(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _column(table: pa.Table, name: str, rising: bool = False) -> np.ndarray:
    """The numbers that the rows of a column hold, one row after another."""
    rows = [_unpack(x.as_py()) for x in table.column(name)]
    return np.concatenate([np.cumsum(x, dtype=np.uint64) for x in rows] if rising else rows)


def _heads(keys: np.ndarray) -> np.ndarray:
    """Where a new one of the sorted keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, sorted, where each stood, and the sums of their counts."""
    order = np.argsort(keys)
    heads = _heads(keys[order])
    return keys[order][heads], order[heads], np.add.reduceat(counts[order], heads) if len(heads) else counts


def _parts(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Each part that has some of the sorted keys, with where they begin and end."""
    cuts = np.searchsorted(keys, np.arange(PARTS, dtype=np.uint64) << np.uint64(bits - 8)).tolist() + [len(keys)]
    return [(part, i, j) for part, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)


def _token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of some millions of words at a time, and the texts' bounds."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def joined() -> tuple[np.ndarray, np.ndarray]:
        words, sizes = np.concatenate([w for w, _ in held]), np.concatenate([np.diff(b) for _, b in held])
        held.clear()
        return words, np.append(0, np.cumsum(sizes))

    for batch in batches:
        for rows in row_chunks(batch, "text"):
            held.append(tokens(rows.column("text")))
            if sum(len(w) for w, _ in held) > 3_000_000:
                yield joined()
    if held:
        yield joined()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, _ in _token_chunks(batches):
        words, counts = np.unique(words, return_counts=True)
        rest = words & np.uint64(2 ** (KEY_BITS - 8) - 1)
        yield _batch([(part, _pack_rising(rest[i:j]), _pack(counts[i:j] - 1)) for part, i, j in _parts(words, KEY_BITS)],
                     ["part", "word", "counts"])


def _count_triples(folder: str):
    """Count triples of word numbers. A text's first word has itself as its context, which spreads them over the parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, bounds in _token_chunks(batches):
            names, at = np.unique(words, return_inverse=True)
            word = _numbers(folder, names)[0][at]
            before = shifted(word, bounds, START)
            context = shifted(before, bounds, NONE) << HALF | before
            context[bounds[:-1]] = word[bounds[:-1]]
            part = (mix(context) >> np.uint64(56)).astype(np.uint8)
            order = np.argsort(part, kind="stable")
            rows = []
            for p, i, j in _parts(part[order].astype(np.uint64), 8):
                c, w = context[order[i:j]], word[order[i:j]]
                by = np.lexsort((w, c))
                c, w = c[by], w[by]
                heads = np.flatnonzero(np.append(True, (c[1:] != c[:-1]) | (w[1:] != w[:-1])))
                counts = np.diff(np.append(heads, len(c)))
                c, w = c[heads], w[heads]
                heads = _heads(c)
                rows.append((p, _pack_rising(c[heads] >> HALF), _pack(c[heads] & LOW), _pack(np.diff(np.append(heads, len(c))) - 1),
                             _pack(w), _pack(counts - 1)))
            yield _batch(rows, ["part", "first", "second", "sizes", "word", "counts"])

    return run


def _save(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays under a new name and move them into place, so that a repeated task does no harm."""
    store, path = fs.FileSystem.from_uri(folder)
    for key, values in arrays.items():
        data = io.BytesIO()
        np.save(data, values)
        spare = f"{path}/.{name}-{key}-{np.random.default_rng().integers(2**62)}"
        with store.open_output_stream(spare) as out:
            out.write(data.getbuffer())
        store.move(spare, f"{path}/{name}-{key}.npy")


def _index(name: str, keys: np.ndarray) -> dict[str, np.ndarray]:
    """Sorted hashes in four bytes each: their first bits are told by where they stand."""
    bits = max(len(keys) // 16, 2).bit_length() - 1
    starts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
    return {name: (keys << np.uint64(bits) >> HALF).astype(np.uint32), f"{name}_starts": starts.astype(np.uint32)}


def _search(known: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where an index has the keys, and whether it has them."""
    bits = len(starts).bit_length() - 1
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    rest = (keys << np.uint64(bits) >> HALF).astype(np.uint32)
    at, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    step = 1 << int((end - at).max(initial=0)).bit_length() >> 1
    while step:
        there = at + step
        at += step * ((there <= end) & (known[np.minimum(there, end) - 1] < rest))
        step >>= 1
    hit = at < end
    at[~hit] = 0
    return at, hit & (known[at] == rest)


def _coded(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """Rows of numbers that often recur, as places in a list of the different ones."""
    factors = mix(np.arange(1, 1 + values.shape[1], dtype=np.uint64)) | np.uint64(1)
    _, first, place = np.unique((values.astype(np.uint64) * factors).sum(1, dtype=np.uint64), return_index=True, return_inverse=True)
    return {name: place.astype(np.min_scalar_type(len(first))), f"{name}_values": values[first].astype(np.int64)}


def _counted(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Sorted keys with their counts. Most occur once, and need no count."""
    once = counts == 1
    return {**_index("once", keys[once]), **_index("more", keys[~once]), **_coded("counts", counts[~once][:, None]),
            "fours": np.array(_fours(counts))}


def _fours(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def _following(counts: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """What follows each context: the sum of its counts, and how many of them are 1, 2 and more."""
    if not len(heads):
        return np.zeros((0, 4), np.int64)
    return np.stack([np.add.reduceat(x, heads) for x in (counts, *((np.minimum(counts, 3) == c).astype(np.int64) for c in (1, 2, 3)))], 1)


def _triple_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context + word * np.uint64(0x9E3779B97F4A7C15))


def _store_words(folder: str):
    """Number one part's words, the most frequent first, and save them with their counts; return their totals."""

    def run(table: pa.Table) -> pa.Table:
        word, _, counts = _summed(_column(table, "word", rising=True), _column(table, "counts").astype(np.int64) + 1)
        place = np.empty(len(word), np.int64)
        place[np.argsort(-counts, kind="stable")] = np.arange(1, len(word) + 1)
        _save(folder, f"words{table.column('part')[0].as_py()}", **_index("word", word << np.uint64(72 - KEY_BITS)),
              place=place.astype(np.min_scalar_type(len(word))), **_coded("counts", counts[:, None]))
        return pa.table({"tokens": [int(counts.sum())], "words": [len(word)]})

    return run


def _store_triples(folder: str):
    """Save one part's triple counts and what follows each two words; pass on how many words precede each pair."""

    def run(table: pa.Table) -> pa.Table:
        context = np.repeat(_column(table, "first", rising=True) << HALF | _column(table, "second"), _column(table, "sizes").astype(np.int64) + 1)
        word, counts = _column(table, "word"), _column(table, "counts").astype(np.int64) + 1
        hashed = mix(context)
        key, at, counts = _summed(_triple_keys(hashed, word), counts)
        context, word, hashed = context[at], word[at], hashed[at]
        full = context > LOW
        order = np.flatnonzero(full)
        order = order[np.argsort(hashed[order])]
        heads = _heads(hashed[order])
        after = _following(counts[order], heads)
        contexts = hashed[order][heads] << np.uint64(8)
        lone = after[:, 0] == 1  # most contexts occur once, and need no numbers
        _save(folder, f"triples{table.column('part')[0].as_py()}", **_counted(key[full], counts[full]),
              **_index("lone", contexts[lone]), **_index("context", contexts[~lone]), **_coded("after", after[~lone]))
        pair, _, preceding = _summed(np.where(full, context, START) << HALF | word, np.where(full, 1, counts))
        rows = [(part, _pack_rising(pair[i:j] >> HALF & np.uint64(2**24 - 1)), _pack(pair[i:j] & LOW), _pack(preceding[i:j] - 1))
                for part, i, j in _parts(pair, 64)]
        return pa.Table.from_batches([_batch(rows, ["part", "first", "word", "counts"])])

    return run


def _store_pairs(folder: str):
    """Save one part's pair counts and what follows each first word; pass on how many words precede each second."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        pair = (_column(table, "first", rising=True) | np.uint64(part << 24)) << HALF | _column(table, "word")
        pair, _, counts = _summed(pair, _column(table, "counts").astype(np.int64) + 1)
        first = (pair >> HALF & np.uint64(2**24 - 1)).astype(np.int64)
        heads = _heads(first)
        after = np.zeros((first[-1] + 1, 4), np.int64)
        after[first[heads]] = _following(counts, heads)
        key = mix(pair)
        order = np.argsort(key)
        _save(folder, f"pairs{part}", **_counted(key[order], counts[order]), **_coded("after", after))
        word, contexts = np.unique(pair & LOW, return_counts=True)
        rows = [(p, _pack_rising(word[i:j] & np.uint64(2**24 - 1)), _pack(contexts[i:j] - 1)) for p, i, j in _parts(word, 32)]
        return pa.Table.from_batches([_batch(rows, ["part", "word", "contexts"])])

    return run


def _store_contexts(folder: str):
    """Save how many different words precede each word of one part; return the totals."""

    def run(table: pa.Table) -> pa.Table:
        word, _, contexts = _summed(_column(table, "word", rising=True), _column(table, "contexts").astype(np.int64) + 1)
        out = np.zeros(int(word[-1]) + 1, np.int64)
        out[word.astype(np.int64)] = contexts
        _save(folder, f"contexts{table.column('part')[0].as_py()}", **_coded("number", out[:, None]))
        return pa.table({"totals": pa.array([[int(contexts.sum()), *_fours(contexts)]], pa.list_(pa.int64()))})

    return run


def discounts(n: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(x, 1) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


@functools.lru_cache(maxsize=2)
def _mapped(folder: str) -> dict[str, dict[str, np.ndarray]]:
    """The arrays of each part, mapped into memory. Files that are not on a mounted path are copied first."""
    store, path = fs.FileSystem.from_uri(folder)
    if not isinstance(store, fs.LocalFileSystem):
        local = tempfile.mkdtemp()
        fs.copy_files(path, local, source_filesystem=store)
        path = local
    out: dict[str, dict[str, np.ndarray]] = {}
    for file in fs.LocalFileSystem().get_file_info(fs.FileSelector(path)):
        if file.base_name.endswith(".npy"):
            part, name = file.base_name[:-4].split("-")
            out.setdefault(part, {})[name] = np.asarray(np.load(file.path, mmap_mode="r"))
    return out


@functools.lru_cache(maxsize=4)
def _discounts(folder: str, kind: str) -> np.ndarray:
    return discounts(np.sum([x["fours"] for name, x in _mapped(folder).items() if name.startswith(kind)] or [[0] * 4], axis=0).tolist())


def _by_part(folder: str, kind: str, part: np.ndarray) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """The arrays of each part that is asked for, and which rows ask for it."""
    order = np.argsort(part.astype(np.uint8), kind="stable")
    for p, i, j in _parts(part[order].astype(np.uint64), 8):
        if arrays := _mapped(folder).get(f"{kind}{p}"):
            yield arrays, order[i:j]


def _numbers(folder: str, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and counts of words, given their hashes."""
    number, count = np.full(len(names), UNKNOWN), np.zeros(len(names), np.int64)
    part = names >> np.uint64(KEY_BITS - 8)
    for arrays, rows in _by_part(folder, "words", part):
        at, hit = _search(arrays["word"], arrays["word_starts"], names[rows] << np.uint64(72 - KEY_BITS))
        rows, at = rows[hit], at[hit]
        number[rows] = part[rows] << np.uint64(24) | arrays["place"][at].astype(np.uint64)
        count[rows] = arrays["counts_values"][arrays["counts"][at], 0]
    return number, count


class Model:
    """A counted model: its folders and the few numbers that hold for the whole corpus."""

    def __init__(self, words_folder: str, folder: str, tokens: int, words: int, totals: list[int]):
        self.words_folder, self.folder = words_folder, folder
        self.tokens, self.words, self.pairs = tokens, words, totals[0]
        self.word_discount = discounts(totals[1:])
        self.spare = float(self.word_discount[1:] @ [totals[1], totals[2], words - totals[1] - totals[2]])

    def _seen(self, kind: str, part: np.ndarray, key: np.ndarray) -> np.ndarray:
        """How often pairs or triples were counted."""
        out = np.zeros(len(key), np.int64)
        for arrays, rows in _by_part(self.folder, kind, part):
            wanted = key[rows]
            if len(arrays["once"]):
                out[rows] = _search(arrays["once"], arrays["once_starts"], wanted)[1]
            if len(arrays["more"]):
                at, hit = _search(arrays["more"], arrays["more_starts"], wanted)
                out[rows[hit]] = arrays["counts_values"][arrays["counts"][at[hit]], 0]
        return out

    def _after_words(self, number: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per word: how many different words precede it, the sum of the counts after it, and what they leave to others."""
        contexts, total, left = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64), np.zeros(len(number))
        part, place = number >> np.uint64(24), (number & np.uint64(2**24 - 1)).astype(np.int64)
        for arrays, rows in _by_part(self.folder, "contexts", part):
            rows = rows[place[rows] < len(arrays["number"])]
            contexts[rows] = arrays["number_values"][arrays["number"][place[rows]], 0]
        for arrays, rows in _by_part(self.folder, "pairs", part):
            rows = rows[place[rows] < len(arrays["after"])]
            after = arrays["after_values"]
            at = arrays["after"][place[rows]]
            total[rows], left[rows] = after[at, 0], (after[:, 1:] @ _discounts(self.folder, "pairs")[1:])[at]
        return contexts, total, left

    def _after_pairs(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per two words: the sum of the counts after them, and what they leave to others."""
        total, left = np.zeros(len(context), np.int64), np.zeros(len(context))
        taken = _discounts(self.folder, "triples")
        for arrays, rows in _by_part(self.folder, "triples", context >> np.uint64(56)):
            wanted = context[rows] << np.uint64(8)
            if len(arrays["lone"]):
                hit = _search(arrays["lone"], arrays["lone_starts"], wanted)[1]
                total[rows], left[rows] = hit, hit * taken[1]
            if len(arrays["context"]):
                at, hit = _search(arrays["context"], arrays["context_starts"], wanted)
                after, at = arrays["after_values"], arrays["after"][at[hit]]
                total[rows[hit]], left[rows[hit]] = after[at, 0], (after[:, 1:] @ taken[1:])[at]
        return total, left

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, and the log10 probabilities of the baseline and the model."""
        bounds, count, base, model = self.token_scores(texts)
        sums = [np.add.reduceat(x, bounds[:-1]) for x in ((count > 0).astype(np.int64), np.log10(base), np.log10(model))]
        return np.diff(bounds), *sums

    def token_scores(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """The texts' bounds in tokens, and per token its count and its probability by either model."""
        words, bounds = tokens(texts)
        names, at = np.unique(words, return_inverse=True)
        number, count = _numbers(self.words_folder, names)
        number = np.append(number, START)
        contexts, total, left = self._after_words(number)
        uniform = 1 / (self.words + 1)
        low = (contexts - self.word_discount[np.minimum(contexts, 3)] + self.spare * uniform) / max(self.pairs, 1)
        if not self.pairs:
            low = np.full(len(number), uniform)
        prev = shifted(at, bounds, len(names))
        word, before = number[at], number[prev]
        seen = self._seen("pairs", before >> np.uint64(24), mix(before << HALF | word))
        share = seen - _discounts(self.folder, "pairs")[np.minimum(seen, 3)] + left[prev] * low[at]
        model = np.where(total[prev] > 0, share / np.maximum(total[prev], 1), low[at])
        context = mix(shifted(before, bounds, NONE) << HALF | before)  # unknown for a text's first word
        total, left = self._after_pairs(context)
        seen = self._seen("triples", context >> np.uint64(56), _triple_keys(context, word))
        share = seen - _discounts(self.folder, "triples")[np.minimum(seen, 3)] + left * model
        model = np.where(total > 0, share / np.maximum(total, 1), model)
        return bounds, count[at], (count[at] + 1) / (self.tokens + self.words + 1), model


def _new_folder(spark: SparkSession, name: str) -> str:
    folder = work_dir(spark, name)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return folder


def train(docs: DataFrame) -> Model:
    """Count all word triples of the texts. A null text has only its end token."""
    spark = docs.sparkSession
    ship_package(spark)
    words_folder, folder = _new_folder(spark, "language-model-words"), _new_folder(spark, "language-model")
    texts = docs.select("text")
    words = texts.mapInArrow(_count_words, "part int, word binary, counts binary")
    sizes = words.groupBy("part").applyInArrow(_store_words(words_folder), "tokens long, words long").collect()  # at most 256 rows
    triples = texts.mapInArrow(_count_triples(words_folder), "part int, first binary, second binary, sizes binary, word binary, counts binary")
    pairs = triples.groupBy("part").applyInArrow(_store_triples(folder), "part int, first binary, word binary, counts binary")
    contexts = pairs.groupBy("part").applyInArrow(_store_pairs(folder), "part int, word binary, contexts binary")
    totals = contexts.groupBy("part").applyInArrow(_store_contexts(folder), "totals array<long>").collect()
    return Model(words_folder, folder, sum(r.tokens for r in sizes), sum(r.words for r in sizes),
                 np.sum([r.totals for r in totals] or [[0] * 5], axis=0).tolist())


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch, "text", 8 << 20):
                size, known, base, score = model.score(rows.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(size), pa.array(known), pa.array(np.full(len(size), model.tokens)),
                     pa.array(base), pa.array(score)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out() -> Column:
    """The seventh of the documents that the model does not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learnt from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = score_texts(docs, train(docs.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
