"""Validators and playlist resolution."""

from __future__ import annotations

from tests.compare import assert_same
from tessera.functions.validation import grid_status, isbn10_valid, password_ok
from tessera.plans import quality as QU


def test_password_sql(spark, sf001, duck_sf001):
    assert_same(QU.password_policy_check_job(spark, sf001), duck_sf001, QU.PASSWORD_POLICY_CHECK_SQL)


def test_password_rules(spark):
    # made-up candidate passwords for the test
    df = spark.createDataFrame([("Ab1$xy",), ("Ab1$x",), ("ab1$xyz",), ("AB1$XYZ",), ("Abc$xyz",), ("Ab1xyzz",),
                                ("Ab1#" + "x" * 12,), ("Ab1#" + "x" * 13,), (None,)], "p string")
    assert [r.v for r in df.select(password_ok("p").alias("v")).collect()] == [
        True, False, False, False, False, False, True, False, False]


def test_isbn_rules(spark):
    df = spark.createDataFrame([("0-306-40615-2",), ("0306406152",), ("0306406153",), ("080442957X",),
                                ("08044295X7",), ("12345",), (None,), ("0-306-40615-2x",)], "c string")
    assert [r.v for r in df.select(isbn10_valid("c").alias("v")).collect()] == [
        True, True, False, True, False, False, False, False]


def test_grid_status_priority(spark):
    ok = "\n".join(",".join(str((r * 3 + r // 3 + c) % 9 + 1) for c in range(9)) for r in range(9))
    short = ok.rsplit("\n", 1)[0]
    bad = ok.replace("1", " 1", 1)
    both = short.replace("2", "x", 1)
    df = spark.createDataFrame([(ok,), (short,), (bad,), (both,), ("",)], "t string")
    assert [r.s for r in df.select(grid_status("t").alias("s")).collect()] == [
        "ok", "wrong_size", "unparseable", "unparseable", "unparseable"]


def test_stream_url_resolve(spark):
    pages = spark.createDataFrame([
        (1, "http://x/a.pls", "[playlist]\nNumberOfEntries=1\nFile1= http://s/live.mp3 \nFile1=http://other\n"),
        (2, "http://x/b.pls", "[playlist]\nTitle1=none\n"),
        (3, "http://x/c.m3u", "  http://s/c.mp3\n"),
        (4, "http://x/d.mp3", "ignored"),
        (5, "http://x/e.PLS", "File1=http://s/e"),
        (6, None, "File1=x"),
        (7, "http://x/page.html", "<html></html>"),
    ], "page_id bigint, url string, html string")
    got = {r.page_id: (r.stream_url, r.error) for r in QU.resolve_stream_urls(pages).collect()}
    assert got == {1: ("http://s/live.mp3", None), 2: (None, "no_file1"), 3: ("http://s/c.mp3", None),
                   4: ("http://x/d.mp3", None), 5: (None, "unsupported"), 6: (None, "unsupported"),
                   7: (None, "unsupported")}


def test_url_job_runs(spark, sf001):
    assert QU.stream_url_resolve_job(spark, sf001).count() == spark.read.parquet(f"{sf001}/pages.parquet").count()


def test_grid_status_property(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    field = st.sampled_from(["1", "9", "-3", "+4", "07", "", " 1", "x", "12"])
    line = st.lists(field, min_size=0, max_size=10).map(",".join)
    text = st.lists(line, min_size=1, max_size=10).map("\n".join)

    def direct(t):
        rows = [ln.split(",") for ln in t.split("\n")]
        if any(not re.fullmatch(r"[+-]?[0-9]+", f) for r in rows for f in r):
            return "unparseable"
        return "ok" if len(rows) == 9 and all(len(r) == 9 for r in rows) else "wrong_size"

    @settings(max_examples=1, deadline=None)
    @given(st.lists(text, min_size=40, max_size=40))
    def check(texts):
        texts = texts + ["\n".join(",".join(str((r + c) % 9 + 1) for c in range(9)) for r in range(9))]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r.s for r in df.select(grid_status("t").alias("s")).collect()]
        assert got == [direct(t) for t in texts]

    check()
