"""Transcript decoding, encoding and text jobs compared with reference SQL and hand-built cases."""

from __future__ import annotations

import json

import pytest

from tests.compare import assert_same
from tessera.plans import transcripts as TR

CASES = [
    (TR.station_hourly_sentiment_job, TR.STATION_HOURLY_SENTIMENT_SQL),
    (TR.transcript_decode_job, TR.TRANSCRIPT_DECODE_SQL),
    (TR.transcript_text_stats_job, TR.TRANSCRIPT_TEXT_STATS_SQL),
    (TR.station_term_frequencies_job, TR.STATION_TERM_FREQUENCIES_SQL),
    (TR.transcript_case_counts_job, TR.TRANSCRIPT_CASE_COUNTS_SQL),
    (TR.station_word_lookup_job, TR.STATION_WORD_LOOKUP_SQL),
    (TR.merged_station_vocab_job, TR.MERGED_STATION_VOCAB_SQL),
    (TR.rare_station_words_job, TR.RARE_STATION_WORDS_SQL),
    (TR.station_timestamp_dedupe_job, TR.STATION_TIMESTAMP_DEDUPE_SQL),
    (TR.document_corpus_metrics_job, TR.DOCUMENT_CORPUS_METRICS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


SCHEMA = "topic string, partition int, offset bigint, key string, value string, broker_ts timestamp"


def test_reject_reasons(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 6, 0, 0)
    # made-up broker records for the test, several deliberately malformed
    rows = [
        ("t", 0, 1, None, '{"timestamp": "1", "transcript": "a"}', t),
        ("t", 0, 2, "s", "not json", t),
        ("t", 0, 3, "s", '["a"]', t),
        ("t", 0, 4, "s", '{"timestamp": "1"}', t),
        ("t", 0, 5, "s", '{"timestamp": 12, "transcript": "a"}', t),
        ("t", 0, 6, "s", '{"timestamp": "1.5", "transcript": "a"}', t),
        ("t", 0, 7, "s", '{"timestamp": "11111", "transcript": "it\'s caf\\u00e9. ok"}', t),
        ("t", 0, 7, "s", '{"timestamp": "11111", "transcript": "it\'s caf\\u00e9. ok"}', t),
        ("t", 0, 8, "s", '{"timestamp": "22", "transcript": ""}', t),
    ]
    got = {r.offset: (r.reject_reason, r.ts_ms, r.text)
           for r in TR.decode(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        1: ("null_key", None, None), 2: ("bad_json", None, None), 3: ("bad_json", None, None),
        4: ("missing_field", None, None), 5: ("missing_field", None, None), 6: ("bad_timestamp", None, None),
        7: (None, 11111, "its café ok"), 8: (None, 22, ""),
    }


def test_encode_round_trip(spark):
    import datetime as dt

    text = 'quote " back \\ tab \t é ünïcode'
    rows = [("t", 0, 1, "stätion", json.dumps({"timestamp": "5", "transcript": text}), dt.datetime(2026, 1, 1))]
    enc = TR.encode(TR.valid(TR.decode(spark.createDataFrame(rows, SCHEMA)))).collect()[0]
    assert bytes(enc.key).decode("utf-8") == "stätion"
    assert json.loads(enc.value) == {"timestamp": "5", "transcript": text}
    assert "é" in enc.value and ", " not in enc.value.replace(text, "")


def test_text_metrics_unicode_space(spark):
    from pyspark.sql import functions as F

    from tessera.functions.text import text_metrics

    df = spark.createDataFrame([("a1 b  c2d　e",), ("",)], "t string")
    m = text_metrics("t")
    row = df.agg(*[F.sum(c).alias(k) for k, c in m.items()]).collect()[0]
    assert (row.words, row.characters, row.digit_words) == (4, 7, 2)


def test_station_documents_against_python(spark, sf001):
    from collections import Counter, defaultdict

    docs = {(r.station, r.window_start): r for r in TR.station_documents_job(spark, sf001).collect()}
    recs = TR.valid(TR.decode(spark.read.parquet(f"{sf001}/transcripts.parquet"))).collect()
    groups = defaultdict(list)
    for r in recs:
        ts = r.broker_ts.timestamp()
        start = ts - (ts % 3)
        import datetime as dt

        key = (r.station, dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None))
        groups[key].append(r)
    assert set(groups) == set(docs)
    for key, rs in groups.items():
        rs.sort(key=lambda r: (r.ts_ms, r.offset))
        d = docs[key]
        assert d.timestamps == [r.ts_ms for r in rs]
        assert d.raw_text == " ".join(r.text for r in rs)
        assert dict(d.tokenized_text) == dict(Counter(t for r in rs for t in r.text.split(" ") if t))
        assert d.sentiment is None or 0 <= d.sentiment <= 4


def test_sentiment_classes(spark):
    from pyspark.sql import functions as F

    from tessera.operators.documents import sentiment_score

    df = spark.createDataFrame([("great win. bad loss.",), ("good good",), ("",), ("storm",)], "t string")
    got = [r.s for r in df.select(sentiment_score(F.col("t")).alias("s")).collect()]
    assert got == [2, 4, None, 0]


def test_station_daily_summary(spark, sf001, duck_sf001, odd, duck_odd):
    for data, con in ((sf001, duck_sf001), (odd, duck_odd)):
        assert_same(TR.station_daily_summary_job(spark, data), con, TR.STATION_DAILY_SUMMARY_SQL)


def test_encode_round_trip_whole_table(spark, sf001, odd):
    for data in (sf001, odd):
        valid = {(r.topic, r.partition, r.offset): (r.station, r.ts_ms, r.text)
                 for r in TR.valid(TR.decode(spark.read.parquet(f"{data}/transcripts.parquet"))).collect()}
        enc = TR.transcript_encode_job(spark, data).collect()
        back = {(r.topic, r.partition, r.offset): (bytes(r.key).decode("utf-8"), int(json.loads(r.value)["timestamp"]),
                                                   json.loads(r.value)["transcript"]) for r in enc}
        assert back == valid
        assert all(list(json.loads(r.value)) == ["timestamp", "transcript"] for r in enc)


def test_the_last_of_repeated_keys_counts(spark):
    value = '{"timestamp": "5", "transcript": "a", "timestamp": "6", "more": {"x": 1, "x": 2}}'
    row = TR.decode(spark.createDataFrame([("t", 0, 1, "s", value, None)], SCHEMA)).first()
    assert (row.ts_ms, row.text, row.reject_reason) == (6, "a", None)
