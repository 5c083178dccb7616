"""Capture report against SQL, and missing stretches across blocks of offsets."""

from __future__ import annotations

import datetime as dt

from tessera.plans.captures import STREAM_CAPTURE_REPORT_SQL, capture_report, captured_offsets, missing_stretches, reported_gaps, stream_capture_report_job
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 2)


def test_report_matches_sql(spark, sf001, duck_sf001, odd, duck_odd, tmp_path):
    assert_same(stream_capture_report_job(spark, sf001, str(tmp_path)), duck_sf001, STREAM_CAPTURE_REPORT_SQL)
    report = spark.read.parquet(f"{tmp_path}/v1/report").agg({"n_missing": "sum"}).first()[0]
    assert reported_gaps(spark, str(tmp_path)).selectExpr("sum(last_missing - first_missing + 1)").first()[0] == (report or None)
    assert_same(stream_capture_report_job(spark, odd), duck_odd, STREAM_CAPTURE_REPORT_SQL)


def test_stretches_over_blocks(spark):
    offsets = [5, 5, 6, 9, 32767, 32768, 200_000]
    records = spark.createDataFrame([("a", "t", 0, o, b"xy", T0) for o in offsets],
                                    "source string, topic string, partition int, offset long, value binary, broker_ts timestamp")
    found = captured_offsets(records)
    assert sorted((r.first_missing, r.last_missing) for r in missing_stretches(found).collect()) == [(7, 8), (10, 32766), (32769, 199_999)]
    row = capture_report(found).first()
    assert (row.n_rows, row.n_records, row.n_missing, row.longest_missing, row.n_bytes) == (7, 6, 200_000 - 5 + 1 - 6, 167_231, 12)
