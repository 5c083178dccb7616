"""Column functions and sources on small rows built here, including awkward values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.collections import array_dedupe, array_select, filter_map_first_last, map_get, map_merge, map_select
from tessera.functions.dates import date_parts, parse_day_first_time, whole_days_between
from tessera.functions.text import match_pattern, parse_number
from tessera.operators.relational import band, labelled_union, natural_join
from tessera.sources.delimited import parse_fields, read_delimited, read_export, read_lookup, split_whitespace, write_delimited
from tessera.sources.tables import VIEWERS


def test_parse_number_conventions(spark):
    df = spark.createDataFrame([("27,85",), ("1,600",), (" 12 ",), ("1,600,000.5",), ("n/a",), (None,), ("1,60",)], "s string")
    dec = [r.v for r in df.select(parse_number("s").alias("v")).collect()]
    thou = [r.v for r in df.select(parse_number("s", "thousands").alias("v")).collect()]
    assert dec == [27.85, 1.6, 12.0, None, None, None, 1.6]
    assert thou == [None, 1600.0, 12.0, 1600000.5, None, None, None]


def test_match_pattern(spark):
    df = spark.createDataFrame([("call 555-1234 now",), ("none",), (None,)], "s string")
    got = [tuple(r) for r in df.select(*match_pattern("s", r"[0-9]{3}-[0-9]{4}")).collect()]
    assert got == [(True, "555-1234"), (False, None), (None, None)]


def test_strict_bands_keep_gaps(spark):
    df = spark.createDataFrame([(9.0,), (10.0,), (15.0,), (20.0,), (30.0,), (31.0,)], "a double")
    labels = ["lo", "mid", "high", "top"]
    loose = [r.b for r in df.select(band("a", [10, 20, 30], labels).alias("b")).collect()]
    strict = [r.b for r in df.select(band("a", [10, 20, 30], labels, strict=True).alias("b")).collect()]
    assert loose == ["lo", "mid", "mid", "high", "top", "top"]
    assert strict == ["lo", None, "mid", None, None, "top"]


def test_day_first_time_and_parts(spark):
    df = spark.createDataFrame([("29/2/2000 23:59",), ("29/2/1900 1:00",), ("10/8/1989 24:00",), ("1/13/2001 1:00",)], "s string")
    ts = [r.t for r in df.select(parse_day_first_time("s").alias("t")).collect()]
    assert ts == [dt.datetime(2000, 2, 29, 23, 59), None, None, None]
    parts = df.limit(1).select(*[c.alias(k) for k, c in date_parts(parse_day_first_time("s")).items()]).collect()[0]
    assert (parts.year, parts.month, parts.day, parts.hour, parts.weekday, parts.is_leap_year) == (2000, 2, 29, 23, 1, True)


def test_whole_days(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 12, 30, 23, 0), dt.datetime(2020, 1, 1))], "a timestamp, b timestamp")
    assert df.select(whole_days_between("a", "b").alias("d")).first().d == 1


def test_collections(spark):
    df = spark.createDataFrame([([3, 1, 3, 2, 1], {"a": 1, "b": 2}, {"b": 5, "c": 6})],
                               "xs array<int>, m1 map<string,int>, m2 map<string,int>")
    r = df.select(
        array_dedupe("xs").alias("d"),
        array_select("xs", lambda x: x % 3 == 0, lambda x: x * x).alias("s"),
        filter_map_first_last("xs").alias("fl"),
        map_merge(F.col("m1"), F.col("m2")).alias("mm"),
        map_get("m1", "A", lower_key=True).alias("g"),
        map_select("m2", lambda k, v: v < 6).alias("ms"),
    ).first()
    assert r.d == [3, 1, 2] and r.s == [9, 9] and r.fl is False
    assert dict(r.mm) == {"a": 1, "b": 5, "c": 6} and r.g == 1 and [tuple(x) for x in r.ms] == [("b", 5)]


def test_natural_join_null_keys(spark):
    a = spark.createDataFrame([("x", None, 1), ("y", "p", 2)], "name string, home string, v int")
    b = spark.createDataFrame([("x", None, "s1"), ("y", "q", "s2")], "name string, home string, w string")
    assert [tuple(r) for r in natural_join(a, b).collect()] == [("x", None, 1, "s1")]


def test_labelled_union(spark):
    a = spark.createDataFrame([(1,), (1,)], "v int")
    b = spark.createDataFrame([(2,)], "v int")
    got = sorted(tuple(r) for r in labelled_union({"child": a, "adult": b}).collect())
    assert got == [(1, "child"), (1, "child"), (2, "adult")]


def test_delimited_round_trip_and_readers(spark, tmp_path):
    # made-up viewer rows with a quote, an accent and a zip code with a leading zero
    rows = [(1, 24, "M", 'te"ch', "02134"), (2, None, "F", "écrivain", "K1A0B1"), (3, 30, "", None, None),
            (4, 40, " F ", "  lead", "tail  ")]
    df = spark.createDataFrame(rows, VIEWERS)
    path = str(tmp_path / "viewers")
    write_delimited(df, path, sep="|", encoding="ISO-8859-1")
    back = sorted(tuple(r) for r in read_delimited(spark, path, VIEWERS, encoding="ISO-8859-1").collect())
    assert back == [(1, 24, "M", 'te"ch', "02134"), (2, None, "F", "écrivain", "K1A0B1"), (3, 30, None, None, None),
                    (4, 40, " F ", "  lead", "tail  ")]
    lines = spark.createDataFrame([("1|x|5|874965758",), ("2|y|bad|",), ("3",)], "value string")
    parsed = parse_fields(lines, {1: ("id", "int"), 3: ("n", "int"), 4: ("at", "epoch_seconds")}).collect()
    dated = spark.createDataFrame([("7|01-Jan-1995",), ("8|31-Feb-1995",)], "value string")
    assert [r.d for r in parse_fields(dated, {2: ("d", "date:dd-MMM-yyyy")}).collect()] == [dt.date(1995, 1, 1), None]
    assert [tuple(r) for r in parsed] == [(1, 5, dt.datetime.fromtimestamp(874965758, dt.timezone.utc).replace(tzinfo=None)), (2, None, None), (3, None, None)]
    ws = split_whitespace(spark.createDataFrame([("  7\t8   9 ",)], "value string"),
                          VIEWERS.__class__(VIEWERS.fields[:2])).collect()
    assert tuple(ws[0]) == (7, 8)
    (tmp_path / "genres.txt").write_text("unknown|0\naction|1\n\nbad line\n")
    assert sorted(tuple(r) for r in read_lookup(spark, str(tmp_path / "genres.txt"), id_first=False).collect()) == [
        (0, "unknown"), (1, "action")]
    (tmp_path / "export.csv").write_text("name,age\nann,3.5\nbob,\n")
    assert [tuple(r) for r in read_export(spark, str(tmp_path / "export.csv")).collect()] == [("ann", 3.5), ("bob", None)]


def test_transcript_must_be_one_json_object(spark):
    """Made-up malformed values: text around the object, several objects."""
    from tessera.functions.text import decode_transcript_value

    good = '{"timestamp": "5", "transcript": "a"}'
    bad = [good + " x", good + good, f"{good},{good}", f"{good}}}{{", f"{good}],[{good}", f'{good},"w":1', "[1]", ""]
    rows = spark.createDataFrame([(v,) for v in [good, f" {good}\n", *bad]], "value string")
    reasons = [r[0] for r in rows.select(decode_transcript_value(F.lit("k"), "value")["reject_reason"]).collect()]
    assert reasons == [None, None] + ["bad_json"] * len(bad)


def test_utc_parts_in_any_time_zone(spark):
    from tessera.functions.dates import date_parts, utc_day

    seconds = [1383458400, 1383460200, 1383462000, 1383463800, -1, 0]  # around a repeated autumn hour
    times = spark.createDataFrame([(s,) for s in seconds], "s long").select(F.timestamp_seconds("s").alias("t"))
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append([tuple(r) for r in times.select(*date_parts("t").values(), utc_day("t").cast("string")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    assert found[0][1][3:5] == (6, 30) and found[0][4][:6] == (1969, 12, 31, 23, 59, 59)
