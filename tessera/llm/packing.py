"""Packs tokenised documents into as few fixed-length training sequences as possible.

Documents are tokenised where they are read; from then on only piece lengths move. Groups of pieces
are packed in parallel by best-fit decreasing. Dual feasible functions give a number of sequences
that no packing can undercut. While the packing lies above it, the groups exchange the pieces of
their unfilled sequences and pack those again.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import row_chunks
from tessera.session import shared_root, ship_package

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = PIECES + ", sequence_id bigint, offset bigint, free bigint"


class WordIds:
    """Token ids of whole texts, as little-endian 32-bit bytes, for a vocabulary of lower-case words.

    Such a tokenizer splits a text into runs of letters, single digits and runs of other marks, and
    encodes each by itself. So every distinct run is encoded once, and every distinct word looked up.
    Words with characters outside ASCII go to the tokenizer whole: it alone knows how it classes them.
    """

    #: How the vocabulary's tokenizer splits a text.
    RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, tokenizer_file: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content for t in self._whole.get_added_tokens_decoder().values()]
        self._merges = Tokenizer(self._whole.model)
        self._merges.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._ids: dict[str, bytes] = {}  # of words and of runs: a run by itself is encoded alike
        self._limit = limit

    def _words(self, text: str) -> list[str]:
        if any(t in text for t in self._special):  # these stand outside the usual rules
            self._ids[text] = pack_ids(self._whole.encode(text, add_special_tokens=False).ids)
            return [text]
        return (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        words = self._ids
        if len(words) > self._limit:  # rare entries make room; frequent ones return at once
            words.clear()
        split = [self._words(x) for x in texts]
        unseen = [w for w in set().union(*split) if w not in words]
        self._encode(self._whole, [w for w in unseen if not w.isascii()])
        new = {w: self.RUNS.findall(w.lower()) for w in unseen if w.isascii()}
        self._encode(self._merges, [r for r in set().union(*new.values()) if r not in words])
        for w, parts in new.items():
            words[w] = b"".join([words[r] for r in parts])
        return [b"".join(map(words.__getitem__, w)) for w in split]

    def _encode(self, tokenizer, texts: list[str]) -> None:
        for at in range(0, len(texts), 10_000):
            some = texts[at : at + 10_000]
            for t, e in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self._ids[t] = pack_ids(e.ids)


def pack_ids(ids: list[int]) -> bytes:
    """Ids as unsigned little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """Python workers live on between tasks, and so do the words they have seen."""
    return WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Length and checksum of every piece of every document: doc_id, piece, start, length, ids_crc32.

    A document's ids end with ``end_id``, so a null or empty text has one token. Only documents of
    more than ``capacity`` tokens are cut. Repeated rows stay separate; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    end = pack_ids([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_file)
        for batch in batches:
            for rows in row_chunks(batch, "text"):
                out = []
                texts = pc.fill_null(rows.column("text"), "").to_pylist()
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), words.encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def fewest_sequences(counts: np.ndarray) -> int:
    """A lower bound on the sequences that pieces need; ``counts[n]`` is the number of length n.

    For each threshold e up to half the capacity, the dual feasible function that takes lengths
    above capacity - e as whole sequences and lengths below e as nothing bounds the packing.
    """
    capacity = len(counts) - 1
    tokens = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1, dtype=np.int64))])
    pieces = np.concatenate([[0], np.cumsum(counts)])
    e = np.arange(capacity // 2 + 1)
    most = capacity - e
    total = (pieces[-1] - pieces[most + 1]) * capacity + tokens[most + 1] - tokens[e]
    return int(-(-total.max() // capacity))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset there, and each sequence's free room."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has r tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            seq = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, seq = capacity, len(free)
            free.append(capacity)
        where[i], offset[i] = seq, capacity - room
        free[seq] = room - n
        by_room[room - n].append(seq)
        rooms |= 1 << (room - n)
    return where, offset, np.array(free, np.int64)


def _length_counts(pieces: DataFrame, capacity: int) -> np.ndarray:
    """Pieces per length: at most ``capacity`` rows reach the driver."""
    counts = np.zeros(capacity + 1, np.int64)
    for n, c in pieces.groupBy("length").count().collect():
        counts[n] = c
    return counts


def _placer(capacity: int, turn: int):
    """The function that packs one group of pieces in round ``turn``."""

    def place(table: pa.Table) -> pa.Table:
        group = table.column("part")[0].as_py()
        where, offset, free = best_fit(table.column("length").to_numpy(), capacity)
        table = table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        for name, values in (("sequence_id", where + (group << 24) + (turn << 56)), ("offset", offset),
                             ("free", free[where])):
            table = table.append_column(name, pa.array(values))
        return table

    return place


def pack(pieces: DataFrame, capacity: int = 4096, group_sequences: int = 4096, max_rounds: int = 8) -> DataFrame:
    """Place every piece: the columns of :func:`token_pieces`, sequence_id and offset.

    Pieces are dealt at random into groups of about ``group_sequences`` sequences, each packed by
    one task. Packing ends when the number of sequences meets the lower bound, when an exchange
    saves none, or after ``max_rounds``. An empty table gives an empty result.
    """
    spark: SparkSession = pieces.sparkSession
    ship_package(spark)
    shared_root(spark)
    waiting = pieces.checkpoint()
    counts = _length_counts(waiting, capacity)
    least = fewest_sequences(counts)
    done: list[DataFrame] = []
    closed = used = 0
    left = int((counts * np.arange(capacity + 1)).sum())
    for turn in range(max_rounds):
        groups = -(-left // (capacity * group_sequences)) or 1

        dealt = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups))
        placed = (waiting.select("doc_id", "piece", "start", "length", "ids_crc32", dealt.alias("part"))
                  .groupBy("part").applyInArrow(_placer(capacity, turn), PLACED).checkpoint())
        full, some, rest = placed.agg(
            F.sum(F.expr("IF(offset = 0 AND free = 0, 1, 0)")), F.sum(F.expr("IF(offset = 0 AND free > 0, 1, 0)")),
            F.sum(F.expr("IF(free > 0, length, 0)"))).first()
        total = closed + (full or 0) + (some or 0)
        if turn and total >= used:
            break
        if turn:
            done.pop()
        used, closed = total, closed + (full or 0)
        done += [placed.where("free = 0"), placed.where("free > 0")]
        if used == least or not some:
            break
        waiting, left = done[-1].drop("sequence_id", "offset", "free"), rest
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("free")


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Tokenise and pack whole documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(token_pieces(docs, tokenizer_file, capacity), capacity)


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 4,096 tokens of the 49k word vocabulary.

    The vocabulary file is looked up in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
