"""Audio segments against a record-by-record brute-force statement, re-chunking laws and transcription failures."""

from __future__ import annotations

import re

import pytest

from tessera.operators.segments import anchored_segments, rechunk
from tessera.operators.transcribe import transcribe_segments
from tessera.plans import radio as RA

SCHEMA = "topic string, partition int, offset bigint, key string, value binary, broker_ts timestamp"


def brute_force_segments(rows, span=30_000):
    """Record-by-record statement of the segment rule, for comparison."""
    seen, by_key = set(), {}
    for topic, part, offset, key, value, _ in rows:
        if (topic, part, offset) in seen:
            continue
        seen.add((topic, part, offset))
        if key is None or not re.fullmatch(r"[0-9]{1,18}", key):
            continue
        by_key.setdefault((topic, part), []).append((offset, int(key), bytes(value)))
    out = set()
    for (topic, part), recs in by_key.items():
        recs.sort()
        anchor = None
        for offset, ms, value in recs:
            if anchor is None:
                anchor, first, buf, n = ms, offset, value, 1
                continue
            buf, n = buf + value, n + 1
            if ms >= anchor + span:
                out.add((topic, part, first, offset, anchor, n, len(buf), buf))
                anchor = None
    return out


def test_segments_match_brute_force(spark, sf001):
    chunks = spark.read.parquet(f"{sf001}/audio_chunks.parquet")
    got = {tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
           for r in anchored_segments(chunks).collect()}
    assert got == brute_force_segments(chunks.collect())
    assert got


def test_segments_match_brute_force_odd(spark, odd):
    chunks = spark.read.parquet(f"{odd}/audio_chunks.parquet")
    got = {tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
           for r in anchored_segments(chunks.repartition(5)).collect()}
    assert got == brute_force_segments(chunks.collect())


def test_boundaries_and_bad_first_key(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    # made-up audio records for the test, including malformed keys
    rows = [("a_mp3", 0, 1, "NaN", b"x", t), ("a_mp3", 0, 2, "1000", b"ab", t), ("a_mp3", 0, 3, "30999", b"c", t),
            ("a_mp3", 0, 4, "31000", b"d", t), ("a_mp3", 0, 5, "31001", b"e", t), ("a_mp3", 0, 6, "500", b"f", t),
            ("a_mp3", 0, 6, "500", b"f", t), ("a_mp3", 0, 7, "61001", b"g", t), ("a_mp3", 0, 8, "70000", b"h", t),
            ("b_mp3", 0, 1, "0", b"z", t), ("b_mp3", 0, 2, "1e5", b"y", t)]
    got = sorted(tuple(r) for r in anchored_segments(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("a_mp3", 0, 2, 4, 1000, 3, 4, b"abcd"), ("a_mp3", 0, 5, 7, 31001, 3, 3, b"efg")]


def test_rechunk_law(spark, sf001):
    segs = anchored_segments(spark.read.parquet(f"{sf001}/audio_chunks.parquet"))
    payloads = {(r.topic, r.partition, r.first_offset): bytes(r.payload) for r in segs.collect()}
    parts = {}
    for r in rechunk(segs, 1000).collect():
        assert 0 < len(r.chunk) <= 1000
        parts.setdefault((r.topic, r.partition, r.first_offset), []).append((r.chunk_no, bytes(r.chunk)))
    for key, payload in payloads.items():
        chunks = sorted(parts[key])
        assert [c[0] for c in chunks] == list(range(1, len(chunks) + 1))
        assert b"".join(c[1] for c in chunks) == payload


def test_transcription_records_stage(spark):
    segs = spark.createDataFrame(
        [("s_mp3", 0, 1, 10, b"\xff\xfb\x90\x00rest"), ("s_mp3", 0, 5, 20, b"noise"), ("s_mp3", 0, 9, 30, b"\xff\xe0")],
        "topic string, partition int, first_offset bigint, start_ms bigint, payload binary")

    def decoder():
        def decode(b):
            if not b.startswith(b"\xff"):
                raise ValueError("not audio")
            return b
        return decode

    def recogniser():
        def recognise(a):  # made-up stand-in model for the test
            if len(a) < 3:
                raise RuntimeError("too short")
            return f"{len(a)} bytes"
        return recognise

    got = {r.first_offset: (r.transcript, r.error_stage) for r in transcribe_segments(segs, decoder, recogniser).collect()}
    assert got == {1: ("8 bytes", None), 5: (None, "decode"), 9: (None, "recognise")}


@pytest.mark.parametrize("job", [RA.audio_segments_job, RA.segment_transcription_job, RA.radio_to_documents_job])
def test_jobs_run(spark, sf001, job):
    assert job(spark, sf001).count() >= 0


def test_every_transcript_reaches_one_document(spark, sf001):
    """With a made-up recogniser that hears one unique word per segment; topics share offsets."""
    import hashlib

    def decoder():
        return lambda payload: payload

    def recogniser():
        return lambda audio: "heard" + hashlib.sha256(audio).hexdigest()

    segments = RA.segment_rechunk_job(spark, sf001).select("topic", "partition", "first_offset").distinct().count()
    docs = RA.radio_to_documents_job(spark, sf001, decoder_factory=decoder, recogniser_factory=recogniser).collect()
    words = [w for r in docs for w, n in r.tokenized_text.items() if w.startswith("heard") for _ in range(n)]
    assert segments > 0 and len(words) == segments
    assert len({r.window_start for r in docs if "heard" in r.raw_text}) > 1


def test_segment_gap_report(spark, sf001, duck_sf001, odd, duck_odd):
    from tests.compare import assert_same

    for data, con in ((sf001, duck_sf001), (odd, duck_odd)):
        assert_same(RA.segment_gap_report_job(spark, data), con, RA.SEGMENT_GAP_REPORT_SQL)


@pytest.mark.parametrize("block_offsets", [8, 50])
def test_segments_longer_than_a_block_match_brute_force(spark, sf001, odd, block_offsets):
    for data in (sf001, odd):
        chunks = spark.read.parquet(f"{data}/audio_chunks.parquet")
        got = {tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
               for r in anchored_segments(chunks, block_offsets=block_offsets).collect()}
        assert got == brute_force_segments(chunks.collect())


def test_segments_over_several_blocks_and_levels(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    # records 1 s apart: a 30 s segment spans 31 records, about eight blocks of 4
    dense = [("d_mp3", 0, i, str(1_000 * i), bytes([i % 256]), t) for i in range(400)]
    # records a minute apart: every pair of records is a segment
    sparse = [("s_mp3", 0, i, str(60_000 * i), bytes([i % 256]), t) for i in range(40)]
    chunks = spark.createDataFrame(dense + sparse, SCHEMA)
    got = {tuple(r) for r in anchored_segments(chunks, block_offsets=4).collect()}
    assert got == brute_force_segments(dense + sparse)
