"""Phrases shorter than a window that very many texts share."""

from __future__ import annotations

import random

import pytest

from tessera.llm.automata import _find_known, _words
from tessera.llm.suffixes import _bytes, _find_repeats, repeated_spans
from tessera.llm.windows import gather_spans, merged, spans_repeated_before


def made_up_texts() -> list[str]:
    """Invented texts that hold one phrase amid different words; some also share a longer passage."""
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    phrase, passage = "all of these hold the same nine words here".split(), words(9)
    return [" ".join([*words(12), *phrase, *(passage if i % 50 == 0 else words(9)), *words(5)]) for i in range(400)]


@pytest.mark.parametrize("length,items,find,split", [(13, _words, _find_known, str.split), (50, _bytes, _find_repeats, list)])
def test_common_phrase_is_not_compared_in_one_place(spark, length, items, find, split):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)

    def find_few(texts, doc, size):
        if len(texts) > 150:
            raise ValueError(f"{len(texts)} stretches in one place")
        return find(texts, doc, size)

    found = gather_spans(spans_repeated_before(docs, length, items, find_few, shard_runs=60)).toArrow()
    got = {(d, i) for d, spans in zip(found["doc_id"].to_pylist(), found["spans"]) for a, b in merged(spans) for i in range(a, b)}
    first: dict[tuple, int] = {}
    want = set()
    for doc, text in rows:
        parts = split(text)
        for i in range(len(parts) - length + 1):
            if first.setdefault(tuple(parts[i : i + length]), doc) < doc:
                want |= {(doc, j) for j in range(i, i + length)}
    assert got == want and want


def test_stretches_travel_compressed(spark):
    """Each invented text stands twice; its overlapping stretches take little more room than the texts."""
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["the", "of", "tion", "er", "and", "on"]) + rng.choice("aeiou") * rng.randrange(3) for _ in range(400)) for _ in range(500)]
    rows = list(enumerate([*texts, *(f"{t[:700]}|{t[700:]}" for t in texts)]))
    spans = repeated_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(2))
    assert len(spans.collect()) >= 500
    leaves = spans._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves()
    shuffles = [leaves.apply(i).shuffle().metrics() for i in range(leaves.size())]
    assert 0 < sum(m.apply("shuffleBytesWritten").value() for m in shuffles) < 1.6 * sum(len(t) for _, t in rows)
