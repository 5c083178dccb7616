"""The n best ways to cut texts into the pieces of a SentencePiece vocabulary, and back to text.

The pieces that match a stretch of text form a lattice. A forward Viterbi pass gives the best score up
to every position. It is an exact estimate for an A* search from the end backwards, which therefore
completes segmentations in order of their scores. No piece reaches across the start of a word, so each
distinct word is searched once, and a text's best segmentations combine those of its words.

Vocabularies learnt by merging pairs have whole numbers as scores. Their words are searched many at a time
with array operations, which keep the best ways to every position. Only words with equal totals among their
best, and the few longest, go through the A* search, which settles the order of equal segmentations.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import row_chunks
from tessera.session import ship_package

SPACE = "▁"  # stands for a space in pieces
WORD = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")  # a word without the first of the spaces before it
TOGETHER = 100_000  # characters of words searched at a time
LONGEST = 50  # words searched one by one, as arrays gain nothing where so few words are left
NONE = -(1 << 62)  # the total of a way that does not exist


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class Trie:
    """The beginnings of all pieces, to follow many stretches of text at a time by one character each."""

    def __init__(self, names: dict[str, int]):
        nodes = {"": 0}
        letters: dict[str, int] = {}
        steps = []
        for name in names:
            at = 0
            for n, letter in enumerate(name, 1):
                to = nodes.setdefault(name[:n], len(nodes))
                if to == len(nodes) - 1:
                    steps.append((at, letters.setdefault(letter, len(letters) + 1), to))
                at = to
        self.letter = np.zeros(0x110000, np.int32)  # by code point; 0: in no piece
        self.letter[[ord(x) for x in letters]] = list(letters.values())
        self.width = len(letters) + 1
        table = np.array(steps, np.int64)
        keys = table[:, 0] * self.width + table[:, 1]
        order = np.argsort(keys)
        self._keys, self._to = keys[order], table[order, 2]
        self.piece = np.full(len(nodes), -1)  # by node; -1: only the beginning of a piece
        self.piece[[nodes[name] for name in names]] = list(names.values())

    def follow(self, nodes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the nodes go on with their letter, and the nodes that these lead to."""
        keys = nodes * self.width + letters
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        on = np.flatnonzero(self._keys[at] == keys)
        return on, self._to[at[on]]


class Pieces:
    """A vocabulary with its scores. Characters it lacks are spelt in bytes, at a score below any piece's."""

    def __init__(self, model_file: str, best: int, limit: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        if any(SPACE in names[i].lstrip(SPACE) for i in usual):
            raise ValueError("the vocabulary has pieces that reach across the start of a word")
        self.best = best
        self.known = {names[i]: (i, model.get_score(i)) for i in usual}
        self.tails: dict[str, tuple | None] = {name[n:]: None for name in self.known for n in range(1, len(name))}
        self.tails |= {name: (score, self._packed([i])) for name, (i, score) in self.known.items()}  # None: only the end of a piece
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.spelt = min(s for _, s in self.known.values() if s > -1e8) - 10
        self.text = [b""] * len(names)
        for i in usual:
            self.text[i] = names[i].replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.text[i] = bytes([value])
        self._trie = Trie({name: i for name, (i, _) in self.known.items()})
        # Longer words are searched alone: a total and the number of an arc must fit in 64 bits.
        bits = (2 * TOGETHER * max(map(len, self.known)) * (best + 1)).bit_length()
        largest = max(abs(s) for s in (self.spelt, *(s for _, s in self.known.values())))
        self._longest = int((1 << 61) / largest) >> bits if all(s == int(s) for _, s in self.known.values()) else 0
        self._scores = np.array([model.get_score(i) for i in ids]).astype(np.int64)
        self._limit = limit
        self._forget()
        self._last: tuple[str, list, list] = ("", [0.0], [[]])  # the word searched last, with its lattice

    def _forget(self) -> None:
        self._words: dict[str, int] = {}  # the word's row in the next three
        self._totals = np.zeros((0, self.best))  # of each way to cut the word, the best first; -inf: no such way
        self._sizes = np.zeros((0, self.best), np.int32)
        self._starts = np.zeros((0, self.best), np.int64)  # where each way's ids start in the next
        self._ids = np.zeros(0, np.int32)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<i4").tobytes()

    def word(self, text: str) -> list[tuple[float, bytes]]:
        """Scores and ids (32-bit) of the best segmentations of one word, the best first."""
        find, n = self.tails.get, len(text)
        last, top, arcs = self._last  # by end: the best total, and arcs (total, start, score, ids)
        same = 0
        for x, y in zip(text, last):
            if x != y:
                break
            same += 1
        del top[same + 1 :], arcs[same + 1 :]
        for end in range(same + 1, n + 1):
            into = []
            if text[end - 1] not in self.known:
                spelt = self._packed([self.byte_ids[b] for b in text[end - 1].encode(errors="surrogatepass")])
                into.append((top[end - 1] + self.spelt, end - 1, self.spelt, spelt))
            for start in range(end - 1, -1, -1):
                piece = find(text[start:end], False)
                if piece:
                    score, ids = piece
                    into.append((top[start] + score, start, score, ids))
                elif piece is False:
                    break
            into.reverse()
            arcs.append(into)
            top.append(max(into)[0])
        self._last = (text, top, arcs)
        found = []
        queue: list[tuple] = []
        node = (-top[n], 0, n, 0.0, ())  # best total, order of arrival, position, score behind it, its pieces
        count = 1
        # Each node stands for other segmentations, so what is below the best few totals is never needed.
        totals, least, slack = [top[n]], float("-inf"), 1e-9 * abs(top[n])
        while True:
            _, _, at, behind, path = node
            if at:
                node = None
                for total, start, score, ids in arcs[at]:
                    total += behind
                    if total < least:
                        continue
                    other = (-total, count, start, behind + score, (ids, path))
                    count += 1
                    if node is None:
                        node = other
                        continue
                    if other < node:
                        node, other = other, node
                    heapq.heappush(queue, other)
                    heapq.heappush(totals, -other[0])
                    if len(totals) > self.best:
                        heapq.heappop(totals)
                    if len(totals) == self.best:
                        least = totals[0] - slack
                node = heapq.heappushpop(queue, node)  # mostly the same: the estimate is exact
                continue
            pieces = []
            while path:
                pieces.append(path[0])
                path = path[1]
            found.append((behind, b"".join(pieces)))
            if not queue or len(found) == self.best:
                return found
            node = heapq.heappop(queue)

    def _learn(self, words: set[str]) -> None:
        """Search words and keep their best segmentations."""
        texts = sorted([SPACE + w for w in words], key=len, reverse=True)
        alone = texts[: max(LONGEST, sum(len(t) > self._longest for t in texts))]
        texts = texts[len(alone) :]
        names, totals, sizes, ids = [], [self._totals], [self._sizes], [self._ids]
        parts = np.cumsum([len(t) for t in texts]) // TOGETHER
        for _, part in itertools.groupby(zip(parts.tolist(), texts), key=lambda x: x[0]):
            some = [t for _, t in part]
            tied, *found = self._together(some)
            names += itertools.compress(some, (~tied).tolist())
            alone += itertools.compress(some, tied.tolist())
            for kept, new in zip((totals, sizes, ids), found):
                kept.append(new)
        alone.sort()  # neighbours share the start of their lattice
        none = (float("-inf"), b"")
        ways = [way for t in alone for way in itertools.islice(itertools.chain(self.word(t), itertools.repeat(none)), self.best)]
        totals.append(np.array([s for s, _ in ways]).reshape(-1, self.best))
        sizes.append(np.array([len(i) // 4 for _, i in ways], np.int32).reshape(-1, self.best))
        ids.append(np.frombuffer(b"".join(i for _, i in ways), "<i4"))
        self._words.update(zip([t[1:] for t in names + alone], itertools.count(len(self._words))))
        self._totals, self._sizes, self._ids = map(np.concatenate, (totals, sizes, ids))
        self._starts = (np.cumsum(self._sizes, dtype=np.int64) - self._sizes.ravel()).reshape(-1, self.best)

    def _together(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Search words sorted by falling length: which have equal totals among their best segmentations,
        and for the others the totals, the numbers of ids and the ids.

        Positions are numbered by their distance from the start of the word, then by word, so that those of
        one distance lie side by side. One more way than asked is kept to each, to tell whether the last is tied.
        """
        n, keep = len(texts), self.best + 1
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes) - sizes
        code = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        left = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), side="right")  # words of at least so many characters
        base = np.append(0, np.cumsum(left))  # the first position at each distance
        code = np.concatenate([np.zeros(n, np.int64)] + [code[starts[:m] + i] for i, m in enumerate(left[1:])])  # before each position
        after = np.arange(base[-1]) + np.repeat(left, left)  # the next position in the word
        after[np.arange(base[-1]) - np.repeat(base[:-1], left) >= np.repeat(np.append(left[1:], 0), left)] = -1
        letter = self._trie.letter[code]

        # Arcs by the length of their piece, each list in order of the positions.
        source = np.flatnonzero(after >= 0)
        now, node = after[source], np.zeros(len(source), np.int64)
        arcs = []
        while len(source):
            on, node = self._trie.follow(node, letter[now])
            if not arcs:  # every character has an arc, spelt in bytes where it is no piece
                piece = -1 - code[now]
                piece[on] = np.where(self._trie.piece[node] >= 0, self._trie.piece[node], piece[on])
                arcs.append((source, now, piece))
                source, now = source[on], now[on]
            else:
                source, now = source[on], now[on]
                piece = self._trie.piece[node]
                whole = np.flatnonzero(piece >= 0)
                arcs.append((source[whole], now[whole], piece[whole]))
            now = after[now]
            on = np.flatnonzero(now >= 0)
            source, now, node = source[on], now[on], node[on]
        begin, _, pieces = (np.concatenate(x) for x in zip(*arcs))

        # A way is its total, and in the lower bits its last arc and its place among the ways to that arc's start.
        bits = int(len(begin) * keep).bit_length()
        low = (1 << bits) - 1
        gain = (np.where(pieces < 0, int(self.spelt), self._scores[np.maximum(pieces, 0)]) << bits) + np.arange(len(begin)) * keep
        ways = np.full((base[-1], keep), NONE)
        ways[:n, -1] = 0
        place = np.arange(keep)
        first = np.cumsum([0] + [len(a[0]) for a in arcs])
        bounds = [f + np.searchsorted(a[1], base) for f, a in zip(first, arcs)]
        ends = [a[1] for a in arcs]
        for far in range(1, len(left)):
            for f, to, bound in zip(first[:far], ends, bounds):
                a, b = bound[far], bound[far + 1]
                if a == b:
                    continue
                new = (ways[begin[a:b]] & ~low) + gain[a:b, None] + place
                if f == 0:
                    ways[base[far] : base[far + 1]] = new
                    continue
                at = to[a - f : b - f]
                new = np.concatenate([ways[at], new], axis=1)
                new.sort(axis=1)
                ways[at] = new[:, keep:]

        last = ways[base[sizes] + np.arange(n)][:, ::-1]
        total = last >> bits
        real = last > NONE // 2
        tied = ((total[:, 1:] == total[:, :-1]) & real[:, 1:]).any(axis=1)
        total, real, last = total[~tied, :-1], real[~tied, :-1], last[~tied, :-1]
        row = np.flatnonzero(real)
        way = last[real]
        rows, path = [row[:0]], [row[:0]]
        while len(row):
            arc, rank = np.divmod(way & low, keep)
            rows.append(row)
            path.append(pieces[arc])
            on = np.flatnonzero(begin[arc] >= n)
            row, way = row[on], ways[begin[arc[on]], rank[on]]
        rows, path = np.concatenate(rows[::-1]), np.concatenate(path[::-1])
        order = np.argsort(rows, kind="stable")
        rows, path = rows[order], path[order]
        spelt = np.flatnonzero(path < 0)
        if len(spelt):
            letters, which = np.unique(-1 - path[spelt], return_inverse=True)
            table = np.full((len(letters), 4), -1)
            for i, c in enumerate(letters.tolist()):
                ids = [self.byte_ids[b] for b in chr(c).encode(errors="surrogatepass")]
                table[i, : len(ids)] = ids
            wide = np.full((len(path), 4), -1)
            wide[:, 0] = path
            wide[spelt] = table[which]
            rows, path = np.repeat(rows, (wide >= 0).sum(axis=1)), wide[wide >= 0]
        sizes = np.bincount(rows, minlength=real.size).astype(np.int32)
        return tied, np.where(real, total, -np.inf), sizes.reshape(real.shape), path.astype(np.int32)

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        """Scores and ids of the best segmentations of a whole text, the best first."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[list[tuple[float, bytes]]]:
        """What ``encode`` returns for each text."""
        ways, scores, sizes, ids = self.segment(texts)
        ends = np.cumsum(sizes)
        found = iter([(s, ids[a:b].tobytes()) for s, a, b in zip(scores.tolist(), (ends - sizes).tolist(), ends.tolist())])
        return [list(itertools.islice(found, n)) for n in ways.tolist()]

    @staticmethod
    def _split(text: str) -> list[str]:
        if not text:
            return []
        if text[0] == " " or text[-1] == " " or "  " in text or SPACE in text:
            return WORD.findall(SPACE + text.replace(" ", SPACE))
        return text.split(" ")

    def segment(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of segmentations of each text, their scores and numbers of ids, and all ids in a row."""
        split = [self._split(t) for t in texts]
        words = list(itertools.chain.from_iterable(split))
        if len(self._words) > self._limit:  # rare words make room; frequent ones return at once
            self._forget()
        new = set(words).difference(self._words)
        if new:
            self._learn(new)
        word = np.fromiter(map(self._words.__getitem__, words), np.int64, len(words))
        counts = np.array([len(s) for s in split], np.int64)
        starts = np.cumsum(counts) - counts
        filled = np.flatnonzero(counts)
        score = np.zeros(len(texts))
        swaps: list[list[tuple[float, tuple]]] = [[(0.0, ())] for _ in texts]  # by text: losses, and words cut another way
        if len(filled):
            score[filled] = np.add.reduceat(self._totals[word, 0], starts[filled])
        if len(filled) and self.best > 1:
            # Only the words that lose least by a second choice can take part in the next best texts.
            second = self._totals[word, 1] - self._totals[word, 0]
            for _ in range(self.best - 1):
                least = np.maximum.reduceat(second, starts[filled])
                hits = np.flatnonzero(second == np.repeat(least, counts[filled]))
                at = hits[np.searchsorted(hits, starts[filled])][least > -np.inf]
                second[at] = -np.inf
                losses = self._totals[word[at]] - self._totals[word[at], :1]
                for text, place, loss in zip(filled[least > -np.inf].tolist(), at.tolist(), losses.tolist()):
                    options = [(lost + more, (*others, (place, k)) if k else others)
                               for lost, others in swaps[text] for k, more in enumerate(loss) if more > -np.inf]
                    swaps[text] = sorted(options, key=lambda x: -x[0])[: self.best]
        ways = np.array([len(s) for s in swaps], np.int64)
        text = np.repeat(np.arange(len(texts)), ways)
        flat = [way for s in swaps for way in s]
        cut = word[stretches(starts[text], counts[text])] * self.best  # by way and word: which of the word's ways it takes
        begin = np.cumsum(counts[text]) - counts[text]
        changes = [(i, place, k) for i, (_, others) in enumerate(flat) for place, k in others]
        if changes:
            way, place, k = np.array(changes).T
            cut[begin[way] + place - starts[text[way]]] += k
        sizes = self._sizes.ravel()[cut]
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
        return (ways, score[text] + np.array([loss for loss, _ in flat]), ends[begin + counts[text]] - ends[begin],
                self._ids[stretches(self._starts.ravel()[cut], sizes)])

    def decode(self, ids: list[int]) -> str:
        """The text that the ids spell, without the space that encoding puts before it."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode(errors="surrogatepass")


@functools.lru_cache(maxsize=1)
def pieces(model_file: str, best: int) -> Pieces:
    """Python workers live on between tasks, and so do the words they have searched."""
    return Pieces(model_file, best)


def encode(docs: DataFrame, model_file: str, best: int = 3) -> DataFrame:
    """The ``best`` segmentations of every text: doc_id, rank from 1, score, n_pieces and ids.

    Null and empty texts have one segmentation without pieces; short texts may have fewer than asked.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model_file, best)
        for batch in batches:
            for rows in row_chunks(batch, "text"):
                ways, scores, sizes, ids = vocabulary.segment(pc.fill_null(rows.column("text"), "").to_pylist())
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids))
                rank = np.arange(len(scores)) - np.repeat(np.cumsum(ways) - ways, ways) + 1
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(ways)), ways))), pa.array(rank.astype(np.int32)),
                     pa.array(scores), pa.array(sizes.astype(np.int32)), ids], ["doc_id", "rank", "score", "n_pieces", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, rank int, score double, n_pieces int, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows with ``text`` in place of ``ids``."""
    ship_package(encoded.sparkSession)
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model_file, 1)
        for batch in batches:
            texts = [vocabulary.decode(ids or []) for ids in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != "ids" else "text string" for f in encoded.schema)
    return encoded.mapInArrow(run, fields)


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document by the 32k piece vocabulary.

    The vocabulary file is looked up in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
