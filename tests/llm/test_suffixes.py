"""Repeat removal against a search of every window, on small texts with planted repeats."""

from __future__ import annotations

import hashlib
import random

import pytest

from tessera.llm.suffixes import remove_repeats, repeat_report

SCHEMA = "doc_id long, text string, spans string, text_key string"


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts with shared passages, copies, near copies and periodic stretches."""
    rng = random.Random(seed)
    parts = ["la", "mé", "to ", "ri", "ßu", "ne ", "\n", "oo", "x\t", "q. "]

    def text(n):
        return "".join(rng.choice(parts) for _ in range(n))

    shared = [text(n) for n in (20, 30, 45, 80)]
    texts = [None, "", "short", "ab" * 200, "b" + "ab" * 90, "a" * 51, "a" * 49, "a" * 300]
    for _ in range(40):
        texts.append("".join(text(rng.randrange(60)) + rng.choice([*shared, ""]) for _ in range(3)))
    texts += [texts[-1], texts[-1][:90] + "Z" + texts[-1][90:], texts[-2]]
    return texts


def plain(rows: list[tuple], length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, t in data:
        for a in range(len(t) - length + 1):
            w = t[a : a + length]
            first[w] = min(first.get(w, i), i)
    out = []
    for i, t in data:
        gone = bytearray(len(t))
        for a in range(len(t) - length + 1):
            if first[t[a : a + length]] < i:
                gone[a : a + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(g and not (a and gone[a - 1]) for a, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_every_window(spark, seed):
    rows = list(enumerate(made_up_texts(seed)))
    random.Random(seed).shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in repeat_report(docs).collect())
    assert got == sorted(plain(rows, 50))


def test_texts_keep_their_columns(spark):
    passage = "the same sixty bytes of text stand in all of these documents"
    docs = spark.createDataFrame(
        [(1, "one " + passage, "a", None), (2, passage + " two", "b", "k"), (2, passage + " two", "b", "k"), (None, passage, "c", "")], SCHEMA)
    rows = remove_repeats(docs)
    assert rows.columns == docs.columns
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [(1, "one " + passage, "a", None), (2, " two", "b", "k"), (2, " two", "b", "k"), (None, passage, "c", "")], key=str)


def test_no_documents(spark):
    assert repeat_report(spark.createDataFrame([], SCHEMA)).count() == 0
