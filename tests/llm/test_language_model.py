"""The language model against counts made word by word, and as a probability distribution."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyarrow import fs

from tessera.llm.language_model import score_texts, train

SCHEMA = "doc_id long, text string, score string"


def made_up_texts(n: int, seed: int) -> list[str | None]:
    """Invented texts in which each word suggests the next."""
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " \t", "Été ÉTÉ a A"]
    for _ in range(n):
        word, words = 0, []
        for _ in range(rng.randrange(60)):
            word = (3 * word + rng.choice([1, 1, 1, 2, 5])) % 40
            words.append(rng.choice(["w", "W"]) + str(word))
        out.append(rng.choice([" ", "\n"]).join(words))
    return out


def test_counts_and_held_out_scores(spark):
    texts, others = made_up_texts(300, 1), made_up_texts(60, 2) + ["unknown words only"]
    model = train(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA).repartition(3))
    rows = {r.doc_id: r for r in score_texts(spark.createDataFrame([(i, t, "") for i, t in enumerate(others)], SCHEMA), model).collect()}

    def split(text):
        return [*bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split(), None]

    counts = Counter(w for t in texts for w in split(t))
    total = sum(counts.values())
    assert len(rows) == len(others)
    for i, text in enumerate(others):
        words = split(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[i].base_score == pytest.approx(base)
    assert sum(r.score for r in rows.values()) > 0.7 * sum(r.base_score for r in rows.values())
    # After any word, the probabilities of all words, the end and one unknown word add up to one.
    for word in ("w1", "été", "unknown", ""):
        following = [f"{word} {w.decode()}" for w in counts if w] + [f"{word} never", word]
        bounds, _, _, chance = model.token_scores(pa.array(following))
        at = bounds[:-1] + (1 if word else 0)
        assert chance[at].sum() == pytest.approx(1)


def test_two_words_of_context(spark):
    """Made-up phrases: the word after "x" depends on the word before it."""
    texts = ["a x b", "c x d"] * 20 + [f"{w} {v}" for w in "efgh" for v in "ijkl"]
    model = train(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA).repartition(3))
    bounds, _, _, chance = model.token_scores(pa.array(["a x b", "a x d", "c x d", "c x b"]))
    right, wrong, also_right, also_wrong = chance[bounds[:-1] + 2]
    assert min(right, also_right) > 5 * max(wrong, also_wrong) > 0


def test_model_is_small(spark):
    """Made-up texts of 400,000 words, few of which repeat a triple: all counts are kept, in few bytes each."""
    rng = random.Random(3)
    texts = [" ".join(f"w{int(50_000 ** rng.random())}" for _ in range(1000)) for _ in range(400)]
    model = train(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA).repartition(3))
    store, path = fs.FileSystem.from_uri(model.folder)
    assert sum(f.size for f in store.get_file_info(fs.FileSelector(path)) if f.is_file) < 18 * 400_000


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = train(none)
    assert score_texts(none, model).count() == 0
    assert model.score(pa.array(["a b"]))[0][0] == 3
