"""Repeated word passages across documents, found with suffix automata.

The corpus itself is the reference: a passage goes when a document with a smaller id holds it too.
Stretches that may repeat are dealt to shards by their smallest hash. Each shard streams its documents
in order of doc_id through a suffix automaton of all smaller ones. The automaton gives, at each word,
the length of the longest reference passage that ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import flat_bytes, mix, word_bounds, word_hashes
from tessera.llm.windows import gather_spans, merged, spans_repeated_before, window_runs


class SuffixAutomaton:
    """All passages of the word sequences added so far."""

    def __init__(self) -> None:
        self.steps: list[dict] = [{}]
        self.link = [-1]
        self.size = [0]

    def _split(self, state: int, word: bytes, to: int) -> int:
        """A copy of ``to`` that holds only the passages reached over ``state``."""
        new = len(self.size)
        self.steps.append(self.steps[to].copy())
        self.link.append(self.link[to])
        self.size.append(self.size[state] + 1)
        self.link[to] = new
        while state >= 0 and self.steps[state].get(word) == to:
            self.steps[state][word] = new
            state = self.link[state]
        return new

    def add(self, words: list[bytes]) -> None:
        steps, link, size = self.steps, self.link, self.size
        last = 0
        for word in words:
            to = steps[last].get(word)
            if to is not None:
                last = to if size[to] == size[last] + 1 else self._split(last, word, to)
                continue
            new = len(size)
            steps.append({})
            link.append(0)
            size.append(size[last] + 1)
            state = last
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = link[state]
            if state >= 0:
                to = steps[state][word]
                link[new] = to if size[to] == size[state] + 1 else self._split(state, word, to)
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, the length of the longest known passage that ends with it."""
        steps, link, size = self.steps, self.link, self.size
        state = length = 0
        out = []
        for word in words:
            to = steps[state].get(word)
            while to is None and state:
                state = link[state]
                length = size[state]
                to = steps[state].get(word)
            if to is not None:
                state = to
                length += 1
            out.append(length)
        return out


def _find_known(texts: pa.Array, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of a shard's distinct stretches that a smaller document holds: stretch, first and stop word."""
    known = SuffixAutomaton()
    waiting: list[list[bytes]] = []
    found = []
    current = None
    contents = texts.to_pylist()
    for i in np.argsort(doc, kind="stable").tolist():
        if doc[i] != current:
            for words in waiting:
                known.add(words)
            waiting, current = [], doc[i]
        words = contents[i].split()
        ends = [at for at, n in enumerate(known.matches(words), 1) if n >= length]
        found += [(i, at - length, at) for at in ends]
        waiting.append(words)
    rows = np.array(found, np.int64).reshape(-1, 3)
    return rows[:, 0], rows[:, 1], rows[:, 2]


def _words(texts: pa.Array, length: int, common: np.ndarray | None = None):
    flat, bounds = flat_bytes(texts)
    starts, ends, first = word_bounds(flat, bounds)
    span = min(5, length)
    words = word_hashes(flat, starts, ends)
    hashes = words[: max(0, len(words) - span + 1)]
    for i in range(1, span):
        hashes = mix(hashes) + words[i : i + len(hashes)]
    data = flat.tobytes()
    starts, ends = starts.tolist(), ends.tolist()
    return (window_runs(mix(hashes), first, span, length, longest=32, common=common), first,
            lambda a, b: b" ".join(data[starts[a] : ends[b - 1]].split()))


def repeated_words(docs: DataFrame, length: int = 13) -> DataFrame:
    """Words covered by ``length`` consecutive words that also start in a document with a smaller
    doc_id, as spans (doc_id, text_key, first, stop) that may overlap."""
    return spans_repeated_before(docs, length, _words, _find_known, shard_runs=10_000)


def keep_words(docs: DataFrame, length: int = 13) -> DataFrame:
    """Per row: doc_id, its number of words, how many go, and the words kept, joined by spaces.

    Words are runs of anything but ASCII white space. Null texts have none. Rows without doc_id lose
    nothing and count as no document's reference; rows with equal doc_id are one document.
    """
    spans = gather_spans(repeated_words(docs, length))
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), "text").join(
        spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, kept, texts = [], [], []
            for text, spans in zip(pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist(), batch.column("spans")):
                words = text.split()
                edges = [0, *(x for span in merged(spans) for x in span), len(words)]
                left = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                total.append(len(words))
                kept.append(len(words) - len(left))
                texts.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(kept, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def keep_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing 13-word repeats takes from each document, with the SHA-256 of the words kept."""
    return keep_words(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
