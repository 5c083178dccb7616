"""Ratings questions compared with their reference SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tessera.plans import ratings as R

CASES = [
    (R.most_rated_films_job, R.MOST_RATED_FILMS_SQL),
    (R.most_rated_alphabetical_job, R.MOST_RATED_ALPHABETICAL_SQL),
    (R.most_rated_titles_job, R.MOST_RATED_TITLES_SQL),
    (R.ratings_by_genre_job, R.RATINGS_BY_GENRE_SQL),
    (R.oldest_five_star_films_job, R.OLDEST_FIVE_STAR_FILMS_SQL),
    (R.genres_of_most_rated_job, R.GENRES_OF_MOST_RATED_SQL),
    (R.most_rated_by_students_job, R.MOST_RATED_BY_STUDENTS_SQL),
    (R.most_five_star_films_job, R.MOST_FIVE_STAR_FILMS_SQL),
    (R.top_zip_codes_job, R.TOP_ZIP_CODES_SQL),
    (R.most_rated_by_age_job, R.MOST_RATED_BY_AGE_20_25_SQL),
    (R.ratings_after_year_job, R.RATINGS_AFTER_YEAR_SQL),
    (R.readable_rating_times_job, R.READABLE_RATING_TIMES_SQL),
    (R.rating_distribution_job, R.RATING_DISTRIBUTION_SQL),
    (R.wide_table_job, R.RATINGS_WIDE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_top_k_ties_and_missing_title(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 10, 5, 0), (2, 1, 11, 4, 0), (3, 2, 10, 3, 0), (4, 2, 11, None, 0), (5, 3, 12, 1, 0)],
        "seq bigint, user_id bigint, film_id bigint, rating int, epoch_s bigint")
    films = spark.createDataFrame([(10, "B (1990)")], "film_id bigint, title string")
    rows = [tuple(r) for r in R.most_rated(ratings, films, k=2).orderBy("film_id").collect()]
    assert rows == [(10, "B (1990)", 2), (11, None, 2)]


def test_oldest_ignores_bad_dates(spark):
    films = spark.createDataFrame(
        [(1, "a", "31-Feb-1900"), (2, "b", "5-Jan-1950"), (3, "c", "05-Jan-1950"), (4, "d", "1949"),
         (5, "e", "1-Jan-1940")],
        "film_id bigint, title string, release_date string")
    ratings = spark.createDataFrame(
        [(i, 1, i, 5, 0) for i in (1, 2, 3, 4)] + [(9, 1, 5, 4, 0)],
        "seq bigint, user_id bigint, film_id bigint, rating int, epoch_s bigint")
    got = sorted(r.film_id for r in R.oldest_with_rating(ratings, films).collect())
    assert got == [2, 3]


def test_added_ratings_queries(spark, sf001, duck_sf001, odd, duck_odd):
    for data, con in ((sf001, duck_sf001), (odd, duck_odd)):
        assert_same(R.viewer_rating_profile_job(spark, data), con, R.VIEWER_RATING_PROFILE_SQL)
        assert_same(R.late_rating_report_job(spark, data), con, R.LATE_RATING_REPORT_SQL)
        assert_same(R.viewer_genre_preferences_job(spark, data), con, R.VIEWER_GENRE_PREFERENCES_SQL)
