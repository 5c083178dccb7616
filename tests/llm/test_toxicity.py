"""The toxicity model on made-up texts: accuracy on texts it has not seen, and odd rows."""

from __future__ import annotations

import random

from tessera.llm.toxicity import labelled_documents, ngram_buckets, score, train, without_toxic

SCHEMA = "doc_id long, text string, toxicity string, score string"


def made_up(n: int) -> list[tuple]:
    """Invented texts; those with an odd id hold an inflected form of an invented insult."""
    rng = random.Random(7)
    parts = "mo ra li tes un ke so da vi ner".split()

    def word() -> str:
        return "".join(rng.choice(parts) for _ in range(rng.randint(1, 4)))

    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(3, 300))]
        if i % 2:
            words.insert(rng.randrange(len(words)), rng.choice(["zorgub", "Wexify"]) + word())
        rows.append((i, " ".join(words), "a", "b"))
    return rows


def test_unseen_texts(spark):
    docs = spark.createDataFrame([*made_up(600), (600, None, None, None), (601, "", "x", "x")], SCHEMA)
    labels = spark.range(602).selectExpr("id AS doc_id", "IF(id < 600, CAST(id % 2 AS INT), NULL) AS toxic", "'q' AS text")
    model = train(labelled_documents(docs, labels))
    rows = score(docs.drop("toxicity"), model).where("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0").collect()
    wrong = [r.doc_id for r in rows if r.doc_id < 600 and (r.toxicity >= 0.5) != bool(r.doc_id % 2)]
    assert len(rows) > 90 and len(wrong) <= 3
    assert all(0 <= r.toxicity <= 1 for r in rows)
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {600, 601} <= {r.doc_id for r in kept.collect()}


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = train(none.selectExpr("doc_id", "text", "1 AS toxic"))
    assert score(none, model).count() == 0
    assert 0 <= model.score(["", "ab", "abc"])[0] <= 1


def test_a_single_short_text(spark):
    model = train(spark.createDataFrame([], SCHEMA).selectExpr("doc_id", "text", "1 AS toxic"))
    for text in ("", "a", "ab", "abc", "abcd"):
        rows = score(spark.createDataFrame([(1, text, "", "")], SCHEMA), model).collect()
        assert len(rows) == 1 and 0 <= rows[0].toxicity <= 1


def test_ngrams_stay_inside_their_text():
    together, bounds = ngram_buckets(["abcdef", "", "xy", "ABCdef"])
    alone, _ = ngram_buckets(["abcdef"])
    for a, b in zip(together, alone):
        assert a[bounds[0] : bounds[1]].tolist() == b.tolist() == a[bounds[3] : bounds[4]].tolist()
        assert not a[bounds[2] : bounds[3]].any()
