"""Delivery audit: reference SQL and the hand-checked lone-window cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tessera.operators.audit import lone_window_counts, sliding_counts, unpaired
from tessera.plans import audit as AU

CASES = [
    (AU.sliding_window_counts_job, AU.SLIDING_WINDOW_COUNTS_SQL),
    (AU.lone_window_counts_job, AU.LONE_WINDOW_COUNTS_SQL),
    (AU.delivery_audit_job, AU.DELIVERY_AUDIT_SQL),
    (AU.stream_receipt_gaps_job, AU.STREAM_RECEIPT_GAPS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_lone_windows_by_gap(spark):
    t0 = dt.datetime(2026, 3, 2, 6, 0, 10)
    m = dt.timedelta(minutes=1)
    rows = [("alone", t0), ("same", t0), ("same", t0 + dt.timedelta(seconds=30))]
    for gap in (1, 2, 3):
        rows += [(f"gap{gap}", t0), (f"gap{gap}", t0 + gap * m)]
    logs = spark.createDataFrame(rows, "message string, timestamp timestamp")
    counts = sliding_counts(logs)
    got = {r.message: r.n_lone_windows for r in lone_window_counts(counts).collect()}
    assert got == {"alone": 3, "same": 0, "gap1": 2, "gap2": 4, "gap3": 6}
    assert [r.message for r in unpaired(counts).collect()] == ["alone"]


def test_total_is_written(spark, sf001, tmp_path):
    out = str(tmp_path / "audit")
    report = AU.delivery_audit_job(spark, sf001, out)
    assert AU.unpaired_total(spark, out) == report.count()
