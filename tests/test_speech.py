"""Recorded speech: words learnt from some captions are heard in other utterances, and reach the documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.speech import caption_words, framed, learn_words, sample_decoder, word_recogniser
from tessera.plans import radio as RA


def test_words_of_withheld_captions(spark, sf001):
    chunks = spark.read.parquet(f"{sf001}/speech_chunks.parquet")
    captions = spark.read.parquet(f"{sf001}/speech_captions.parquet")
    recognise = word_recogniser(learn_words(chunks, captions.where("caption_id % 2 = 0")))()
    records = {(r.topic, r.partition, r.offset): bytes(r.framed)
               for r in chunks.select("*", framed(F.col("value")).alias("framed")).collect()}
    right = total = 0
    for r in captions.where("caption_id % 2 = 1").collect():
        payload = b"".join(records[r.topic, r.partition, i] for i in range(r.first_offset, r.last_offset + 1))
        try:
            heard = recognise(sample_decoder()(payload)).split()
        except ValueError:
            continue
        words = caption_words(r.caption)
        assert len(heard) == len(words)
        right += sum(a == b for a, b in zip(heard, words))
        total += len(words)
    assert total > 50 and right >= 0.95 * total


def test_segments_are_transcribed(spark, sf001, odd):
    for data in (sf001, odd):
        chunks = spark.read.parquet(f"{data}/speech_chunks.parquet").dropDuplicates(["topic", "partition", "offset"])
        spans = RA.anchored_segments(chunks).drop("payload").collect()
        valid = chunks.where(F.col("key").rlike("^[0-9]{1,18}$")).select("topic", "partition", "offset", F.length("value").alias("n")).collect()
        whole = {(r.topic, r.partition, r.offset) for r in valid}
        # An utterance with a quarantined record is not heard in full.
        captions = [c for c in spark.read.parquet(f"{data}/speech_captions.parquet").collect()
                    if all((c.topic, c.partition, i) in whole for i in range(c.first_offset, c.last_offset + 1))]
        rows = {(r.topic, r.partition, r.first_offset): r for r in RA.segment_transcription_job(spark, data).collect()}
        assert len(rows) == len(spans) > 0
        for s in spans:
            row = rows[s.topic, s.partition, s.first_offset]
            cut = any(r.n % 2 for r in valid if (r.topic, r.partition) == (s.topic, s.partition)
                      and s.first_offset <= r.offset <= s.last_offset)
            assert (row.error_stage, row.transcript is None) == (("decode", True) if cut else (None, False))
            inside = [c for c in captions if (c.topic, c.partition) == (s.topic, s.partition)
                      and s.first_offset <= c.first_offset and c.last_offset <= s.last_offset]
            if not cut:
                assert all(" ".join(caption_words(c.caption)) in row.transcript for c in inside)


def test_speech_reaches_documents(spark, sf001):
    heard = [r.transcript for r in RA.segment_transcription_job(spark, sf001).where("transcript != ''").collect()]
    texts = [r.raw_text for r in RA.radio_to_documents_job(spark, sf001).collect()]
    assert heard and all(any(t in text for text in texts) for t in heard)


def test_silence_has_no_words():
    recognise = word_recogniser({"word": np.ones(12 * 17)})()
    assert recognise(np.random.default_rng(1).normal(0, 100, 16_000)) == ""
    assert recognise(np.zeros(0)) == ""
