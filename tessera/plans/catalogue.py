"""Film-title and per-user list functions: genre labels, title years, title transforms, id multiples."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.collections import filter_map_first_last
from tessera.functions.text import title_year
from tessera.operators.relational import flag_names
from tessera.sources.tables import GENRES, read_table


def genre_labels(films: DataFrame) -> DataFrame:
    """``title: genre, genre`` per film in schema order; the title alone when it has no genre."""
    names = flag_names(GENRES)
    label = F.when(F.size(names) > 0, F.concat(F.col("title"), F.lit(": "), F.array_join(names, ", "))) \
        .otherwise(F.col("title"))
    return films.select("film_id", label.alias("label"))


def title_years(films: DataFrame) -> DataFrame:
    """The ``(YYYY)`` ending each title and its year, NULL when the title has none."""
    matched, year = title_year("title")
    return films.select("film_id", matched.alias("matched"), year.alias("title_year"))


def title_transforms(films: DataFrame) -> DataFrame:
    """Full Unicode upper case (ß becomes SS) and code-point reversal of each title."""
    return films.select("film_id", F.upper("title").alias("upper_title"), F.reverse("title").alias("reversed_title"))


def user_film_multiples(ratings: DataFrame, divisors: tuple[int, ...] = (9, 13)) -> DataFrame:
    """Per user: squares of rated film ids (file order) that are non-zero multiples of a divisor.

    Rows are filtered before the per-user gather, so only the qualifying ids are collected.
    """
    fid = F.col("film_id")
    keep = (fid != 0) & functools.reduce(lambda a, b: a | b, [fid % d == 0 for d in divisors])
    per = ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.when(keep, F.struct("seq", (fid * fid).alias("sq"))))).alias("_s"))
    squares = F.transform("_s", lambda x: x["sq"])
    first_equals_last = filter_map_first_last(squares)
    return per.select("user_id", squares.alias("squares"), first_equals_last.alias("first_equals_last"))


def film_genre_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable ``title: genre, genre`` label per film."""
    return genre_labels(read_table(spark, data_dir, "films"))


def title_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year in parentheses at the end of each film title."""
    return title_years(read_table(spark, data_dir, "films"))


def title_transforms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased and reversed film titles."""
    return title_transforms(read_table(spark, data_dir, "films"))


def user_film_multiples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, squares of rated film ids that are non-zero multiples of 9 or 13."""
    return user_film_multiples(read_table(spark, data_dir, "ratings"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating each result.

FILM_GENRE_STRINGS_SQL = """
WITH g AS (SELECT film_id, title, concat_ws(', ', """ + ", ".join(
    f"CASE WHEN {g} = 1 THEN '{g}' END" for g in GENRES) + """) AS names FROM films)
SELECT film_id, CASE WHEN names = '' THEN title ELSE title || ': ' || names END AS label FROM g
"""

TITLE_YEARS_SQL = r"""
SELECT film_id, CASE WHEN regexp_matches(title, ' \([0-9]{4}\)$') THEN regexp_extract(title, '(\([0-9]{4}\))$', 1) END AS matched,
       CASE WHEN regexp_matches(title, ' \([0-9]{4}\)$') THEN CAST(regexp_extract(title, '\(([0-9]{4})\)$', 1) AS INTEGER) END AS title_year
FROM films
"""

USER_FILM_MULTIPLES_SQL = """
WITH u AS (SELECT user_id, list(film_id * film_id ORDER BY seq) FILTER (
             WHERE film_id <> 0 AND (film_id % 9 = 0 OR film_id % 13 = 0)) AS sq FROM ratings GROUP BY user_id)
SELECT user_id, coalesce(sq, []) AS squares,
       CASE WHEN len(coalesce(sq, [])) > 0 THEN sq[1] = sq[-1] END AS first_equals_last FROM u
"""
