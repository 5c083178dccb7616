"""Removal of repeated words against a search of every window, and matching statistics."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.automata import SuffixAutomaton, keep_words

SCHEMA = "doc_id long, text string, spans string, kept string"


def plain(rows: list[tuple], length: int) -> list[tuple]:
    data = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, w in data:
        for a in range(len(w) - length + 1):
            key = tuple(w[a : a + length])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in data:
        gone = [False] * len(w)
        for a in range(len(w) - length + 1):
            if first[tuple(w[a : a + length])] < i:
                gone[a : a + length] = [True] * length
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        out.append((i, len(w), sum(gone), hashlib.sha256(kept).hexdigest()))
    return out


def test_every_window(spark):
    """Invented texts with shared passages, copies and periodic stretches."""
    rng = random.Random(5)

    def text(n):
        return "".join(rng.choice("abcdé") + rng.choice(["", "x"]) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(n))

    shared = [text(n) for n in (10, 13, 14, 40)]
    texts = [None, "", " ", "one", "a b " * 70, "b " + "a b " * 60, "a " * 12, "a " * 13, "a " * 200]
    texts += ["".join(text(rng.randrange(30)) + rng.choice([*shared, ""]) for _ in range(3)) for _ in range(60)]
    texts += [texts[-1], texts[-2]]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    got = [(r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in keep_words(docs).collect()]
    assert sorted(got) == sorted(plain(rows, 13))
    assert keep_words(docs.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", max_size=9), max_size=5), st.text("abc", max_size=12))
def test_matching_statistics(known, text):
    automaton = SuffixAutomaton()
    for k in known:
        automaton.add(list(k))
    want = [max(n for n in range(i + 1) if not n or any(text[i - n : i] in k for k in known)) for i in range(1, len(text) + 1)]
    assert automaton.matches(list(text)) == want
