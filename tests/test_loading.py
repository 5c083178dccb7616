"""Loading, export, split and title jobs: reference SQL, round trips and split properties."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, spark_rows
from tessera.plans import catalogue as C
from tessera.plans import loading as LD
from tessera.sources.delimited import write_text_export


def test_keyed_load_batches_and_reload(spark, sf001, duck_sf001, tmp_path):
    from pyspark.sql import functions as F

    from tessera.operators.keyed import load_keyed_ratings

    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    whole = LD.rating_keyed_load_job(spark, sf001, str(tmp_path / "whole"))
    assert_same(whole.drop("id"), duck_sf001, LD.RATING_KEYED_LOAD_SQL)
    target = str(tmp_path / "batched")
    for lo, hi in [(0, 10_000), (10_000, 10**18)]:
        load_keyed_ratings(spark, ratings.where(F.col("seq").between(lo, hi - 1)), target)
    again = load_keyed_ratings(spark, ratings, target)
    assert spark_rows(again) == spark_rows(whole)
    assert whole.select("id").distinct().count() == whole.count()


def test_film_keys_repeat(spark, sf001, tmp_path):
    first = spark_rows(LD.film_keyed_load_job(spark, sf001, str(tmp_path / "a")))
    rerun = LD.film_keyed_load_job(spark, sf001, str(tmp_path / "a"))
    assert spark_rows(rerun) == first
    ids = [r.id for r in rerun.collect()]
    assert len(set(ids)) == len(ids)
    assert all(len(i) == 36 and i.count("-") == 4 and i == i.lower() for i in ids)


def test_title_transforms(spark):
    df = spark.createDataFrame([(1, "Straße é"), (2, None)], "film_id bigint, title string")
    got = {r.film_id: (r.upper_title, r.reversed_title) for r in C.title_transforms(df).collect()}
    assert got == {1: ("STRASSE É", "é eßartS"), 2: (None, None)}


def test_whitespace_parse(spark):
    lines = spark.createDataFrame(
        [(1, "1\t2\t3\t4"), (2, "5   -   7   99999999999"), (3, "  8 9 x 1.5 "), (4, "1")],
        "seq bigint, line string")
    got = {r.seq: (r.user_id, r.film_id, r.rating, r.epoch_s) for r in LD.parse_whitespace_lines(lines).collect()}
    assert got == {1: (1, 2, 3, 4), 2: (5, None, 7, 99999999999), 3: (8, 9, None, None),
                   4: (1, None, None, None)}


def test_keyed_loads_match_sql(spark, sf001, duck_sf001, tmp_path):
    assert_same(LD.film_keyed_load_job(spark, sf001, str(tmp_path / "f")), duck_sf001, LD.FILM_KEYED_LOAD_SQL)
    assert_same(LD.rating_keyed_load_job(spark, sf001, str(tmp_path / "r")), duck_sf001, LD.RATING_KEYED_LOAD_WITH_ID_SQL)


def test_title_transforms_whole_table(spark, sf001, odd):
    for data in (sf001, odd):
        films = spark.read.parquet(f"{data}/films.parquet")
        want = {r.film_id: (None if r.title is None else r.title.upper(), None if r.title is None else r.title[::-1])
                for r in films.collect()}
        got = {r.film_id: (r.upper_title, r.reversed_title) for r in C.title_transforms_job(spark, data).collect()}
        assert got == want


def test_inferred_types(spark, tmp_path):
    rows = [("1", "1.5", "a,\"b\"\\", None, "9223372036854775808", "NaN", "NaN"),
            ("-20", "2", " x\r\ny ", "", "1", "2e-3", "1"), (None, "", "3", None, None, None, None)]
    source = spark.createDataFrame(rows, "whole string, part string, words string, none string, big string, m string, t string")
    write_text_export(source, str(tmp_path / "csv"))
    report = LD.load_inferred(spark, str(tmp_path / "csv"), str(tmp_path / "table"), ["m"])
    assert [tuple(r) for r in report.orderBy("position").collect()] == [
        (1, "whole", "integer", 2, 3), (2, "part", "decimal", 2, 3), (3, "words", "text", 3, 3), (4, "none", "text", 0, 3),
        (5, "big", "decimal", 2, 3), (6, "m", "decimal", 2, 3), (7, "t", "text", 2, 3)]
    table = spark.read.parquet(str(tmp_path / "table"))
    assert {r.words for r in table.collect()} == {r[2] for r in rows}
    assert dict(table.dtypes)["whole"] == "bigint"


def test_rated_titles(spark, tmp_path):
    files = {"ratings": "1\t7\t5\t60\n1\t7\t5\t60\n2\t8\tx\t\n", "films": "7|Ice (1990)|31-Feb-1990|1|0|1\n",
             "genres": "drama|0\nwar|1\nfantasy|2\na|b|c\n\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    got = LD.rated_titles(spark, *(str(tmp_path / n) for n in files)).drop("rated_at").collect()
    film = (1, 7, "Ice (1990)", None, ["drama", "fantasy"], 5)
    assert sorted(map(tuple, got)) == [film, film, (2, 8, None, None, None, None)]


def test_a_load_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    from tessera.operators.keyed import current_table, load_keyed_ratings
    from tessera.sources.buckets import bucket_folders

    schema = "seq bigint, user_id bigint, film_id bigint, rating int, epoch_s bigint"
    out = str(tmp_path / "keyed")
    load_keyed_ratings(spark, spark.createDataFrame([(i, i, 1, 3, 10) for i in range(200)], schema), out, buckets=8)
    before = bucket_folders(spark, out)
    late = spark.createDataFrame([(900, 5, 1, 1, None), (901, 5, 1, 4, 20), (902, 5, 1, 5, 20), (3, 3, 1, 3, 10)], schema)
    spark.range(1).write.parquet(f"{out}/v2/table/bucket=1")  # as left by a load that was interrupted
    table = {r.user_id: (r.rating, r.seq, r.n_versions) for r in load_keyed_ratings(spark, late, out, buckets=8).collect()}
    after = bucket_folders(spark, out)
    assert sum(before[b] != after[b] for b in before) == 1 and len(before) == 8
    assert table == {i: (3, i, 1) for i in range(200)} | {5: (5, 902, 4)}
    load_keyed_ratings(spark, late, out, buckets=8)
    assert bucket_folders(spark, out) == after and current_table(spark, out).count() == 200
