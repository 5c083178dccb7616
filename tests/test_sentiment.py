"""Word sentiment against the exact solution of its rules, and on words kept off the list."""

from __future__ import annotations

import numpy as np
import pytest
import regex

from tessera.operators.sentiment import word_scores
from tessera.plans.transcripts import decode, sentiment_word_scores_job, valid


def solved(texts, weights):
    """Scores by solving the rules as one system of equations."""
    texts = [t for t in ({w.lower() for w in regex.findall(r"\p{L}+", t)} for t in texts) if t]
    words = sorted(set().union(*texts))
    at = {w: i for i, w in enumerate(words)}
    uses = np.zeros((len(texts), len(words)))
    for i, text in enumerate(texts):
        uses[i, [at[w] for w in text]] = 1
    matrix = np.eye(len(words)) - 0.8 * (uses / uses.sum(0)).T @ (uses / uses.sum(1, keepdims=True))
    right = np.full(len(words), 0.4)
    for w in set(words) & set(weights):
        matrix[at[w]] = np.eye(len(words))[at[w]]
        right[at[w]] = 2 + np.mean(weights[w])
    return dict(zip(words, zip(np.linalg.solve(matrix, right), uses.sum(0))))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_whole_table_matches_the_exact_solution(spark, request, data):
    data = request.getfixturevalue(data)
    weights = {}
    for r in spark.read.parquet(f"{data}/sentiment_words.parquet").collect():
        weights.setdefault(r.word.lower(), []).append(r.weight)
    texts = [r.transcript for r in valid(decode(spark.read.parquet(f"{data}/transcripts.parquet"))).collect()]
    want = solved(texts, weights)
    got = sentiment_word_scores_job(spark, data).collect()
    assert {r.word: r.n_texts for r in got} == {w: n for w, (_, n) in want.items()}
    assert {r.word for r in got if r.is_listed} == set(want) & set(weights)
    assert max(abs(r.score / want[r.word][0] - 1) for r in got) < 1e-6


def test_words_off_the_list_take_the_side_of_their_company(spark):
    rng = np.random.default_rng(1)
    moods = [[f"{mood}{chr(97 + i)}" for i in range(20)] for mood in ("glad", "grim")]
    texts = [" ".join([*rng.choice(moods[i % 2], 5), *rng.choice(["the", "a", "road", "town"], 3)]) for i in range(400)]
    table = spark.createDataFrame([(t,) for t in texts] + [(None,), ("",), ("12 !",)], "text string")
    listed = spark.createDataFrame([(w.upper(), 2 - 4 * m) for m in (0, 1) for w in moods[m][:5]], "word string, weight int")
    score = {r.word: r.score for r in word_scores(table, "text", listed).collect()}
    assert all((score[w] > 2) == (m == 0) for m in (0, 1) for w in moods[m][5:])


def test_without_a_list_all_is_neutral(spark):
    table = spark.createDataFrame([("one two",), ("two Three",)], "text string")
    rows = word_scores(table, "text", spark.createDataFrame([], "word string, weight int")).collect()
    assert {r.word: (round(r.score, 9), r.is_listed, r.n_texts) for r in rows} == {
        "one": (2.0, False, 1), "two": (2.0, False, 2), "three": (2.0, False, 1)}
