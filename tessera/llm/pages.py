"""Main text of web pages: a recurrent network labels every block, reading the page both ways.

A page is cut into blocks of text. Each block is described by the names on its tag path, its words and
a few measures, all hashed or scaled into one vector. A bidirectional LSTM reads the blocks in order,
so a label depends on the whole page.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import flat_bytes, row_chunks, word_bounds, word_hashes
from tessera.session import ship_package

PATH, WORDS, MEASURES = 256, 32, 6
INPUTS = PATH + WORDS + MEASURES

#: A comment, tag or declaration. As browsers read them, a quote matters right after an equals sign alone, and
#: what is never closed runs to the end of the page.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)
    |<[!?][^>]*+(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Tags inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Tags whose content is no text of the page.
HIDDEN = frozenset("head iframe math noscript object script style svg template textarea title".split())
#: Tags that end an open one of their kind.
SIBLINGS = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())

#: Elements nested deeper become siblings, as in browsers.
DEPTH = 512

#: Names that mark page furniture, and the tags or names of its usual containers, for training.
FURNITURE = ("nav", "menu", "header", "footer", "aside", "sidebar", "form", "ad", "ads", "advert", "banner", "promo", "cookie",
             "notice", "consent", "comment", "comments", "reply", "share", "social", "related", "breadcrumb", "login",
             "search", "newsletter", "subscribe", "widget", "pagination", "copyright", "popup", "modal", "toolbar")
ARTICLE = ("article", "main", "content", "post", "entry", "story", "body", "text", "articlebody")


@functools.lru_cache(maxsize=20_000)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words of its class, id, role and itemprop."""
    words = re.findall(r"[a-z]+", " ".join(NAMES.findall(attributes)).lower()) if "=" in attributes else []
    return (tag, *words)


@dataclass
class Block:
    path: tuple[tuple[str, ...], ...]
    text: str
    linked: int  # characters inside links


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, references decoded and white space collapsed."""
    out: list[Block] = []
    stack: list[tuple[str, ...]] = []
    parts: list[str] = []
    linked, in_link, at, end = 0, False, 0, len(page)
    head_ends = True

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(tuple(stack), text, linked))
        parts.clear()
        linked = 0

    while at < end:
        found = TOKEN.search(page, at)
        start = found.start() if found else end
        if start > at:
            parts.append(page[at:start])
            linked += (start - at) * in_link
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag in HIDDEN and not attributes.endswith("/"):
            if tag != "head":
                done = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = done.end() if done else end
            else:
                done = re.compile(r"</head\s*>|<body\b", re.I).search(page, at) if head_ends else None
                head_ends = done is not None
                at = at if not done else done.start() if page[done.start() + 1] != "/" else done.end()
        elif tag not in EMPTY and not attributes.endswith("/"):
            if len(stack) == DEPTH or tag in SIBLINGS and stack and stack[-1][0] == tag:
                stack.pop()
            stack.append(_names(tag, attributes))
    close()
    return out


@functools.lru_cache(maxsize=50_000)
def _path_columns(path: tuple[tuple[str, ...], ...]) -> tuple[int, ...]:
    return tuple({zlib.crc32(n.encode()) % PATH for names in path for n in names})


def vectors(found: list[Block]) -> np.ndarray:
    """One row per block: its tag path's names, its words, and six measures of length, links and marks."""
    out = np.zeros((len(found), INPUTS), np.float32)
    if not found:
        return out
    columns = [_path_columns(b.path) for b in found]
    rows = np.repeat(np.arange(len(found)), [len(c) for c in columns])
    out[rows, np.fromiter((x for c in columns for x in c), np.int64, len(rows))] = 1
    flat, bounds = flat_bytes(pa.array([b.text for b in found]))
    starts, ends, first = word_bounds(flat, bounds)
    row = np.searchsorted(first[1:], np.arange(len(starts)), "right")
    bucket = (word_hashes(flat, starts, ends) >> np.uint64(59)).astype(np.int64)
    words = np.bincount(row * WORDS + bucket, minlength=len(found) * WORDS).reshape(-1, WORDS)
    out[:, PATH : PATH + WORDS] = words / np.maximum(words.sum(1, keepdims=True), 1)
    sizes = np.diff(bounds)
    stops = np.concatenate([[0], np.cumsum((flat == 46) | (flat == 33) | (flat == 63))])
    out[:, PATH + WORDS :] = np.stack(
        [np.log1p(sizes) / 8, np.log1p(words.sum(1)) / 6, np.array([b.linked for b in found]) / np.maximum(sizes, 1),
         np.minimum((stops[bounds[1:]] - stops[bounds[:-1]]) / 5, 1), sizes < 40, np.ones(len(found))], 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output per block, in float32."""

    def __init__(self, hidden: int = 16):
        rng = np.random.default_rng(5)
        self.hidden = hidden
        self.weights = []
        for _ in range(2):
            self.weights += [rng.normal(0, 0.15, (INPUTS, 4 * hidden)), rng.normal(0, 0.2, (hidden, 4 * hidden))]
        self.weights = [w.astype(np.float32) for w in [*self.weights, rng.normal(0, 0.2, (2 * hidden, 1)), np.zeros((1, 1))]]

    def _read(self, x: np.ndarray, mask: np.ndarray, into: np.ndarray, back: np.ndarray) -> tuple:
        """States of one direction over x (time, page, inputs); padding keeps the state."""
        n = self.hidden
        h, c = (np.zeros((x.shape[1], n), np.float32) for _ in range(2))
        drive = x @ into
        states, memory = np.zeros((*x.shape[:2], n), np.float32), []
        for t in range(len(x)):
            z = drive[t] + h @ back
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            m = mask[t][:, None]
            cell = np.where(m, f * c + i * new, c)
            memory.append((h, c, i, f, o, new, cell))
            h, c = np.where(m, o * np.tanh(cell), h), cell
            states[t] = h
        return states, memory

    def forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        ahead, one = self._read(x, mask, *self.weights[:2])
        behind, two = self._read(x[::-1], mask[::-1], *self.weights[2:4])
        states = np.concatenate([ahead, behind[::-1]], 2)
        return _sigmoid(states @ self.weights[4] + self.weights[5])[..., 0], (states, one, two)

    def _unread(self, x, mask, into, back, memory, error) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of one direction's weights from the errors at its states."""
        n = self.hidden
        to_drive, to_back = np.zeros((*x.shape[:2], 4 * n), np.float32), np.zeros_like(back)
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, new, cell = memory[t]
            m = mask[t][:, None]
            dh = dh + error[t]
            bent = np.tanh(cell)
            inner = np.where(m, dh * o * (1 - bent**2) + dc, 0)
            dz = np.concatenate([inner * new * i * (1 - i), inner * c * f * (1 - f), np.where(m, dh * bent * o * (1 - o), 0),
                                 inner * i * (1 - new**2)], 1)
            to_drive[t] = dz
            to_back += h.T @ dz
            dh, dc = np.where(m, 0, dh) + dz @ back.T, np.where(m, inner * f, dc)
        return np.einsum("tbi,tbj->ij", x, to_drive, optimize=True), to_back

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        chance, (states, one, two) = self.forward(x, mask)
        count = mask.sum()
        loss = -np.log(np.maximum(np.where(labels, chance, 1 - chance), 1e-7))[mask].sum() / count
        error = np.where(mask, chance - labels, 0)[..., None].astype(np.float32) / count
        into = error @ self.weights[4].T
        n = self.hidden
        first = self._unread(x, mask, *self.weights[:2], one, into[..., :n])
        second = self._unread(x[::-1], mask[::-1], *self.weights[2:4], two, into[::-1, :, n:])
        return loss, [*first, *second, np.einsum("tbi,tbj->ij", states, error), error.sum((0, 1))[None]]

    def label(self, pages: list[list[Block]], most: int = 60_000) -> list[np.ndarray]:
        """Probability of every block to be main text. Pages of similar length are read together."""
        out: list = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            size = max(1, min(len(order), 256, most // len(pages[order[-1]])))
            group, order = order[-size:], order[:-size]
            x, mask = padded([vectors(pages[i]) for i in group])
            chance, _ = self.forward(x, mask)
            for k, i in enumerate(group):
                out[i] = chance[: len(pages[i]), k]
        return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side (time, page, inputs), and where they hold blocks."""
    longest = max(map(len, rows))
    x, mask = np.zeros((longest, len(rows), INPUTS), np.float32), np.zeros((longest, len(rows)), bool)
    for k, r in enumerate(rows):
        x[: len(r), k], mask[: len(r), k] = r, True
    return x, mask


def made_up_layout(texts: list[str], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A page invented for training: an article among furniture, its texts drawn from real pages."""
    page: list[tuple[Block, bool]] = []

    def some(low: int, high: int, longest: int) -> list[str]:
        picked = [texts[i] for i in rng.integers(0, len(texts), rng.integers(low, high))]
        return [t if len(t) <= longest else " ".join(t[:longest].split()[:-1]) or t[:longest] for t in picked]

    def wrap(name: str) -> tuple[str, ...]:
        return (name,) if rng.random() < 0.4 else (str(rng.choice(["div", "section", "ul", "td"])), name)

    def furniture() -> None:
        outer = wrap(str(rng.choice(FURNITURE)))
        short = rng.random() < 0.6
        inner = (("ul",), ("li",)) if short else (("p",),) if rng.random() < 0.7 else ()
        for text in some(1, 8, 40 if short else 400):
            page.append((Block((("html",), ("body",), outer, *inner), text, len(text) * int(short and rng.random() < 0.8)), False))

    for _ in range(rng.integers(0, 4)):
        furniture()
    outer = wrap(str(rng.choice(ARTICLE)))
    for k, text in enumerate(some(1, 25, 3000)):
        inner = ("h1",) if not k and rng.random() < 0.5 else ("p",) if rng.random() < 0.85 else ("h2",) if rng.random() < 0.5 else ("li",)
        page.append((Block((("html",), ("body",), outer, inner), text, 0), True))
        if rng.random() < 0.04:
            inside = wrap(str(rng.choice(FURNITURE)))
            page += [(Block((("html",), ("body",), outer, inside), t, 0), False) for t in some(1, 3, 200)]
    for _ in range(rng.integers(0, 4)):
        furniture()
    return [b for b, _ in page], [y for _, y in page]


def marked(page: list[Block]) -> list[bool] | None:
    """Labels of a page that says itself which part is the article, else None."""
    names = [[n for step in b.path for n in step] for b in page]
    if not any(n in ("article", "main", "articlebody") for path in names for n in path):
        return None
    return [any(n in ("article", "main", "articlebody") for n in path) and not any(n in FURNITURE for n in path) for path in names]


def train(pages: DataFrame, sample_pages: int = 400, steps: int = 200, batch: int = 24, longest: int = 48) -> Labeller:
    """Learn from the ``sample_pages`` pages with the smallest hashed page ids.

    Half of what the network sees are pages that mark their article; the other half are invented
    layouts under many names, so that it also knows pages that are built differently.
    """
    known = pages.where("html IS NOT NULL AND page_id IS NOT NULL")
    # Only ids are compared across partitions. Those chosen are few, and so are the pages that are fetched.
    chosen = known.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)
    rows = known.select("page_id", "html").join(F.broadcast(chosen), "page_id", "left_semi").dropDuplicates(["page_id"]).collect()
    real = [blocks(r.html) for r in sorted(rows)]
    texts = [b.text for p in real for b in p] or ["Text"]
    known = [(p, y) for p in real if p and (y := marked(p))]
    rng = np.random.default_rng(11)
    model = Labeller()
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, steps + 1):
        chosen = []
        for _ in range(batch):
            page, labels = known[rng.integers(len(known))] if known and rng.random() < 0.5 else made_up_layout(texts, rng)
            at = int(rng.integers(0, max(1, len(page) - longest + 1)))
            chosen.append((vectors(page[at : at + longest]), labels[at : at + longest]))
        x, mask = padded([v for v, _ in chosen])
        y = np.zeros(mask.shape, bool)
        for k, (_, labels) in enumerate(chosen):
            y[: len(labels), k] = labels
        _, slopes = model.gradients(x, mask, y)
        for k, slope in enumerate(slopes):  # Adam
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
            model.weights[k] = (model.weights[k] - 0.01 * move).astype(np.float32)
    return model


def main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """page_id, url, text and n_chars of every row, repeated rows included.

    A null or empty page has an empty text. Broken markup is read as browsers do: see :data:`TOKEN`.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_chunks(batch, "html"):
                found = [blocks(p) for p in pc.fill_null(rows.column("html"), "").to_pylist()]
                texts = ["\n\n".join(b.text for b, y in zip(page, chance) if y >= 0.5) for page, chance in zip(found, model.label(found))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_text(pages, train(pages))
