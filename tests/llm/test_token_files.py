"""Token files: every document's ids survive the round trip, and lookups read only matching row groups."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from tessera.llm.packing import WordIds
from tessera.llm.token_files import read_token_files, token_positions, write_token_files
from tessera.session import work_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string, file string"
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")


def encoded(text):
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4")


def test_documents_return_in_order_of_their_ids(spark):
    texts = [None, "", "One two, THREE.", "été Ω ΣΑΣ İ don't 12 ½", "word " * 3000, "One two, THREE.", "<|endoftext|> x"]
    docs = spark.createDataFrame([((i * 37) % 101 - 20, t, "x", "y") for i, t in enumerate(texts * 6)], SCHEMA).repartition(5)
    folder = work_dir(spark, "token_file_test")
    write_token_files(docs, VOCABULARY, folder)
    got = sorted(token_positions(spark, folder).collect())
    want, start = [], 0
    for doc_id, text in sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: r[0]):
        ids = encoded(text)
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_repeated_and_missing_document_ids_keep_a_gapless_order(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (7, "long " * 9), (7, "d"), (7, "d"), (3, None)], "doc_id long, text string")
    folder = work_dir(spark, "token_file_test")
    write_token_files(docs, VOCABULARY, folder)
    rows = sorted(token_positions(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 3, 7, 7, 7]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_lookup_by_document_uses_the_index(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    folder = work_dir(spark, "token_file_test")
    write_token_files(docs, VOCABULARY, folder, index_rows=1000)
    found = read_token_files(spark, folder, [17, 4321, 9999])
    assert {r.doc_id: r.ids for r in found.collect()} == {i: encoded(f"text number {i}").tolist() for i in (17, 4321)}
    assert "PushedFilters: [In(doc_id, [17,4321,9999])]" in found._jdf.queryExecution().toString()


def test_no_documents(spark):
    folder = work_dir(spark, "token_file_test")
    write_token_files(spark.createDataFrame([], SCHEMA), VOCABULARY, folder)
    assert token_positions(spark, folder).count() == 0


def test_words_outside_ascii_match_the_tokenizer():
    texts = ["՘֋", "xꟋ y", "Σ Σας ΣΑΣ", "é̀   ١2", "İ's 'LL don't"]  # classed differently between libraries
    assert [np.frombuffer(b, "<u4").tolist() for b in WordIds(VOCABULARY).encode(texts)] == [encoded(t)[:-1].tolist() for t in texts]
