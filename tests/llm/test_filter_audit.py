"""Filter audit: each order is replayed document by document."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.filter_audit import audit, filter_outcomes, survivors

DOCS = "doc_id long, text string, source string, fails string, good string"
LABELS = "doc_id long, quality int, toxic int"


def failed(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, bad in zip("ABCDE", [
        len(words) < 50, 100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text), is_copy]) if bad}


def replayed(docs, labels):
    marks = {d: (int(q == 1), int(t == 1)) for d, q, t in labels}
    first = {}
    for d, text, *_ in docs:
        first[text or ""] = min(d, first.get(text or "", d))
    parts = defaultdict(list)
    for d, text, source, *_ in docs:
        parts[source or ""].append((failed(text or "", first[text or ""] < d), marks.get(d, (0, 0))))
    out = set()
    for part, rows in parts.items():
        lost, steps = defaultdict(int), []
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                lost[f] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone), sum(f in r[0] for r in rows) - len(gone),
                              sum(r[0] == {f} for r in rows), sum(r[1][0] for r in gone), sum(r[1][1] for r in gone), f))
        out |= {(*s[:-1], lost[s[-1]]) for s in steps}
    return out


def test_every_order_matches_a_replay(spark):
    rng = random.Random(3)
    words = ["river", "Stone", "LOUD", "été", "a|b", "50%", " x", "tree"] + [f"w{i}" for i in range(60)]
    texts = [None, "", " \t\n"] + [" ".join(rng.choices(words[: rng.choice([6, 68])], k=rng.choice([3, 49, 50, 60, 2000]))) for _ in range(60)]
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", "", None]), "x", "y") for i in range(300)]
    docs += docs[:3]  # repeated rows
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 250, 2)]
    got = audit(filter_outcomes(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == 3 * 600 and set(rows) == replayed(docs, labels)


def test_no_documents(spark):
    none = filter_outcomes(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert audit(none).count() == 0


def test_a_row_without_id_is_no_copy(spark):
    docs = spark.createDataFrame([(None, "same", "a", "", ""), (2, "same", "a", "", ""), (5, "same", "a", "", "")], DOCS)
    fails = filter_outcomes(docs, spark.createDataFrame([], LABELS)).collect()
    assert sorted(r.fails for r in fails) == [1, 1, 17]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=8, max_size=8))
def test_walk_equals_a_count_per_subset(cells):
    left = survivors(np.array(cells).reshape(1, 8, 1))
    assert left[0, :, 0].tolist() == [sum(c for m, c in enumerate(cells) if not m & s) for s in range(8)]
