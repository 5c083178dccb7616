"""Packing: tokens survive, sequences are gapless, and small cases reach the true minimum."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.packing import best_fit, fewest_sequences, pack, packed_documents

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, sequence_id string, length string"


def fewest_by_trial(lengths, capacity):
    best = len(lengths)
    for where in itertools.product(range(len(lengths)), repeat=len(lengths)):
        loads = np.bincount(where, weights=lengths)
        if loads.max() <= capacity:
            best = min(best, len(set(where)))
    return best


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 10), min_size=1, max_size=5))
def test_bound_never_exceeds_the_true_minimum(lengths):
    counts = np.bincount(lengths, minlength=11)
    fewest = fewest_by_trial(lengths, 10)
    assert fewest_sequences(counts) <= fewest <= len(best_fit(np.array(lengths), 10)[2])


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_documents_keep_their_tokens(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "One two, THREE.", "été Ω ΣΑΣ İ don't 12 ½", "word " * 40, "One two, THREE.", "<|endoftext|> x"]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA)
    rows = packed_documents(docs, VOCABULARY, capacity=16).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    by_doc = {i: sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece) for i in range(len(texts))}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert sum(r.length for r in by_doc[i]) == len(ids)
        for r in by_doc[i]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
            assert r.length == 16 or r.piece == len(by_doc[i]) - 1
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= 16


def test_groups_exchange_pieces_until_the_bound(spark):
    pieces = spark.range(400).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "1 + id % 7 AS length", "0L AS ids_crc32")
    placed = pack(pieces, capacity=20, group_sequences=5)
    total = sum(1 + i % 7 for i in range(400))
    assert placed.count() == 400
    assert placed.select("sequence_id").distinct().count() == -(-total // 20)


def test_no_documents(spark):
    assert packed_documents(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
