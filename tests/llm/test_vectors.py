"""Vector search and near-duplicate vectors against comparisons of all pairs."""

from __future__ import annotations

import math

import numpy as np

from tessera.llm.embedding_dedup import linked_vectors
from tessera.llm.topk import top_k

SCHEMA = "vec_id long, embedding array<float>, node string, payload string"


def made_up_rows(n: int, seed: int = 3) -> list[tuple]:
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((n // 3, 8))
    near = base[rng.integers(0, len(base), n - len(base) - 20)]
    near = near + rng.standard_normal(near.shape) * rng.choice([0.05, 0.15, 0.3], (len(near), 1))
    full = np.concatenate([base, near, np.repeat(base[:1], 20, axis=0)])
    full = (full / np.linalg.norm(full, axis=1, keepdims=True)).astype(np.float32)
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] * 8, [1.0, 2.0], [2.0, 4.0]]
    return [(i, v, "x", None) for i, v in enumerate([*full.tolist(), *odd])]


def test_top_k_matches_a_full_sort(spark):
    rows = made_up_rows(300)
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in top_k(table.where("vec_id % 7 = 0 OR vec_id > 297"), table, k=20, query_rows=16, rows=50).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    valid = {i: [math.floor(64 * x) for x in v] for i, v, *_ in rows if v and None not in v and all(map(math.isfinite, v))}
    want = {}
    for q, a in valid.items():
        if q % 7 == 0 or q > 297:
            scores = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in valid.items() if i != q and len(a) == len(b)]
            want[q] = [(r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:20], 1)]
    assert {q: sorted(v) for q, v in got.items()} == want
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_links_match_all_pairs(spark):
    rows = made_up_rows(900)
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, SCHEMA), cell_rows=16).collect()}
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, *_ in rows
            if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    near = {i: {j for j, b in unit.items() if j != i and len(a) == len(b) and a @ b >= 0.95} for i, a in unit.items()}
    links = sum(map(len, near.values()))
    assert len(got) == len(rows)
    assert all(got[i].n_links <= len(near.get(i, ())) for i in got)
    assert sum(r.n_links for r in got.values()) >= 0.99 * links
    group = {i: i for i in got}
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in near.get(i, ()))]) for i in group}
    assert sum(got[i].component_id != group[i] for i in got) <= 0.01 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_fetches_only_its_sample(spark, small_results):
    """40 partitions hold more sample vectors than may be sent to the driver."""
    table = spark.range(16_000).selectExpr("id AS vec_id", "transform(sequence(1, 32), i -> sin(id * i)) AS embedding").repartition(40)
    assert linked_vectors(table, sample_rows=2000).count() == 16_000


def test_a_large_group_of_near_copies_is_compared_in_many_tasks(spark):
    from pyspark.sql import functions as F

    from tessera.llm.blocks import cut_blocks, meet_blocks

    rows = spark.range(4000).selectExpr("0L AS tile", "id AS node", "CAST('x' AS BINARY) AS payload")
    pairs = meet_blocks(cut_blocks(rows, 50), spark.createDataFrame([(0, 0)], "tile long, tile_2 long"))
    tasks = pairs.groupBy(F.spark_partition_id()).count().collect()
    blocks = cut_blocks(rows, 50).count()
    assert sum(r["count"] for r in tasks) == blocks * (blocks + 1) // 2
    assert len(tasks) >= 6 and max(r["count"] for r in tasks) < 0.4 * sum(r["count"] for r in tasks)


def test_a_block_is_sent_to_few_of_the_tasks(spark):
    from pyspark.sql import functions as F

    from tessera.llm.blocks import cut_blocks, meet_blocks

    rows = spark.range(2000).selectExpr("id % 2 AS tile", "id AS node", "CAST('x' AS BINARY) AS payload")
    near = spark.createDataFrame([(0, 0), (0, 1), (1, 1)], "tile long, tile_2 long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "55")
    try:
        blocks = cut_blocks(rows, 10).checkpoint()
        pairs = meet_blocks(blocks, near).select("block", "block_2", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    n = blocks.count()
    assert len(pairs) == len({frozenset((p.block, p.block_2)) for p in pairs}) == n * (n + 1) // 2
    tasks = {}
    for p in pairs:
        tasks.setdefault(p.block, set()).add(p.task)
        tasks.setdefault(p.block_2, set()).add(p.task)
    assert max(map(len, tasks.values())) <= 10
