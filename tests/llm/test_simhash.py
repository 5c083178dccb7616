"""SimHash groups against a comparison of all pairs, and components against a search."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tessera.llm.blocks import components
from tessera.llm.simhash import near_duplicates, similar_fingerprints

SCHEMA = "doc_id long, text string, bits string, component string"


def plain_fingerprint(text: str | None) -> int:
    words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
    if not words:
        return 0
    values = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def reach(nodes: dict[int, int], radius: int) -> dict[int, int]:
    """The smallest id reachable from each id over links of up to ``radius`` differing bits."""
    group = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for i in nodes:
            for j in nodes:
                if group[j] < group[i] and (nodes[i] ^ nodes[j]).bit_count() <= radius:
                    group[i] = group[j]
                    changed = True
    return group


def test_documents_match_all_pairs(spark):
    rng = random.Random(4)
    base = [rng.choice("ab cd ef gh ij kl mn op".split()) + str(rng.randrange(30)) for _ in range(400)]
    texts = [None, "", " \t", "One", "one", "One two", "one  TWO", "Été Été x", "ÉTÉ été x"]
    for _ in range(12):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(400)] = "new"
        texts.append(" ".join(words))
    rows = near_duplicates(spark.createDataFrame([(3 * i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)).collect()
    want = {3 * i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == want
    assert {r.doc_id: r.component_id for r in rows} == reach(want, 3)


def test_fingerprints_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = bits[rng.integers(0, 40, 200)] ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64))
    values = np.unique(np.concatenate([bits, near, near ^ np.uint64(3), np.array([0, 2**64 - 1], np.uint64)]))
    nodes = {i: int(v) for i, v in enumerate(values)}
    rows = spark.createDataFrame([(i, int(np.uint64(v).view(np.int64))) for i, v in nodes.items()], "node long, bits long")
    found = {r.node: r.component for r in components(similar_fingerprints(rows, block=16)).collect()}
    assert {i: found.get(i, i) for i in nodes} == reach(nodes, 3)


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("(id * 7) % 300 AS a", "((id + 1) * 7) % 300 AS b")
    rows = components(links).collect()
    assert len({r.component for r in rows}) == 1 and len({r.node for r in rows}) == len(rows)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
