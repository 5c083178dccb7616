"""Segmentations against a list of all of them, and exact round trips."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from tessera.llm.segmentation import SPACE, Pieces, decode, encode

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no vocabulary file")


def every_score(vocabulary: Pieces, text: str) -> list[float]:
    if not text:
        return [0.0]
    out = [] if text[0] in vocabulary.known else [vocabulary.spelt + s for s in every_score(vocabulary, text[1:])]
    for n in range(1, len(text) + 1):
        if text[:n] in vocabulary.known:
            out += [vocabulary.known[text[:n]][1] + s for s in every_score(vocabulary, text[n:])]
    return out


@pytest.mark.parametrize("text", ["a", "at", "the cat", "  a b", "in in it", "né 丁\U0001f9ff", "x\ny "])
def test_best_scores(text):
    vocabulary = Pieces(MODEL, 5)
    found = vocabulary.encode(text)
    assert [s for s, _ in found] == pytest.approx(sorted(every_score(vocabulary, SPACE + text.replace(" ", SPACE)), reverse=True)[:5])
    assert len({ids for _, ids in found}) == len(found)
    for score, ids in found:
        assert vocabulary.decode(np.frombuffer(ids, "<i4").tolist()) == text


def test_words_searched_together():
    """Words that begin alike are searched one after another, with the results of a search by itself."""
    texts = ["the then there", "them né ne", "", "then  the nés", "theremin"]
    together = Pieces(MODEL, 3).encode_all(texts)
    assert together == [Pieces(MODEL, 3).encode(t) for t in texts]


@pytest.mark.parametrize("best", [1, 3, 6])
def test_many_words_are_searched_at_a_time(monkeypatch, best):
    """Arrays give what a search by itself gives, also for equal totals, unknown characters and long words."""
    parts = ["on", "the", "in", "$", "é", "丁\U0001f9ff\n", "ation", "X"]  # made-up words
    words = ["".join(p) for p in itertools.product(parts, repeat=3)] + ["ab" * 200, "thein" * 20, ""]
    texts = [*words, " ".join(words), "  ".join(words[::7])]
    single = Pieces(MODEL, best)
    expected = [single.encode(t) for t in texts[: len(words)]]
    alone = []
    search = Pieces.word
    monkeypatch.setattr(Pieces, "word", lambda self, text: alone.append(text) or search(self, text))
    found = Pieces(MODEL, best).encode_all(texts)
    assert found[: len(words)] == expected
    assert found[len(words) :] == [single.encode(t) for t in texts[len(words) :]]
    assert len(set(alone)) < len(words) / 4


def test_only_words_with_equal_totals():
    words = ["on" * n for n in range(10, 60)] + ["A$$$"]  # made-up words; the longest 50 are searched alone
    single = Pieces(MODEL, 3)
    assert Pieces(MODEL, 3).encode_all(words) == [single.encode(t) for t in words]


def test_round_trip(spark):
    texts = [None, "", " ", "Two  words.", "Zoë\t 丁 <s> <0x41>", "long" * 3000, "a b " * 2000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = decode(encode(docs, MODEL), MODEL).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert all(r.n_pieces == 0 for r in rows if r.doc_id < 2)
    assert encode(docs.limit(0), MODEL).count() == 0
