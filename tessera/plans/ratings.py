"""The film-ratings questions over the ratings fact table and the films and viewers dimensions.

Each question is a DataFrame function of its input tables plus a ``(spark, data_dir)`` entry point
that reads the tables with their declared schemas. Counting always happens before any join with a
dimension: the hot film (a large share of all ratings) is reduced by map-side partial aggregation
to one row per task before it is shuffled, and the joins then see one row per film.
"""

from __future__ import annotations

import calendar
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import from_epoch_seconds, parse_day_month_year
from tessera.operators.relational import (
    attach_bounded,
    flag_names,
    flag_totals,
    keep_members,
    ordered_position,
    rows_at_min,
    top_k,
    value_counts,
)
from tessera.sources.tables import GENRES, read_table

# ---------------------------------------------------------------------------------------------
# DataFrame functions


def film_counts(ratings: DataFrame, name: str = "n_ratings") -> DataFrame:
    """Ratings rows per film id; every row counts (repeats, NULL and out-of-range ratings)."""
    return ratings.groupBy("film_id").agg(F.count(F.lit(1)).alias(name))


def most_rated(ratings: DataFrame, films: DataFrame, k: int = 10, name: str = "n_ratings") -> DataFrame:
    """The k films with the most ratings rows, ties to the smaller film id, with their titles."""
    top = top_k(film_counts(ratings, name), name, k, "film_id")
    return attach_bounded(top, films, "film_id", ["title"]).select("film_id", "title", name)


def most_rated_alphabetical(ratings: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated films numbered by title (code-point order, NULL last, then film id)."""
    top = most_rated(ratings, films, k)
    order = [F.col("title").asc_nulls_last(), F.col("film_id").asc()]
    return ordered_position(top, order).select("position", "film_id", "title", "n_ratings")


def most_rated_titles(ratings: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """The k titles with the most ratings when films sharing an exact title are counted together."""
    per_film = film_counts(ratings).join(films.select("film_id", "title"), "film_id", "inner")
    per_title = per_film.groupBy("title").agg(
        F.sum("n_ratings").alias("n_ratings"), F.count_distinct("film_id").alias("n_films"))
    return top_k(per_title, "n_ratings", k, "title").select("title", "n_ratings", "n_films")


def ratings_by_genre(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings per genre; a rating counts once for each genre flag of its film (inner join)."""
    joined = film_counts(ratings).join(films.select("film_id", *GENRES), "film_id", "inner")
    return flag_totals(joined, GENRES, weight=F.col("n_ratings"), label="genre", name="n_ratings")


def oldest_with_rating(ratings: DataFrame, films: DataFrame, rating: int = 5) -> DataFrame:
    """Films with at least one rating of ``rating`` whose release date is the earliest; all ties."""
    rated = ratings.where(F.col("rating") == rating).select("film_id").distinct()
    candidates = (
        films.join(rated, "film_id", "left_semi")
        .select("film_id", "title", parse_day_month_year("release_date").alias("release_date"))
        .where(F.col("release_date").isNotNull())
    )
    return rows_at_min(candidates, "release_date")


def genres_of_most_rated(ratings: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """Genre names (comma and space, schema order) of each of the k most-rated films."""
    top = top_k(film_counts(ratings), "n_ratings", k, "film_id")
    dim = films.select(
        "film_id", "title", F.array_join(flag_names(GENRES), ", ").alias("genres"))
    return attach_bounded(top, dim, "film_id", ["title", "genres"]).select(
        "film_id", "title", "n_ratings", "genres")


def normalised_occupation(col: str = "occupation"):
    """Occupation with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def most_rated_by(ratings: DataFrame, films: DataFrame, raters: DataFrame, k: int = 1) -> DataFrame:
    """The k films most rated by the users listed in ``raters``."""
    return most_rated(keep_members(ratings, raters, "user_id"), films, k)


def most_rated_by_occupation(ratings: DataFrame, films: DataFrame, viewers: DataFrame,
                             occupation: str = "student") -> DataFrame:
    """The film most rated by viewers of one occupation (compared trimmed, ignoring case)."""
    raters = viewers.where(normalised_occupation() == occupation.lower())
    return most_rated_by(ratings, films, raters)


def most_rated_by_age(ratings: DataFrame, films: DataFrame, viewers: DataFrame,
                      lo: int = 20, hi: int = 25) -> DataFrame:
    """The film most rated by viewers aged ``lo`` to ``hi`` inclusive."""
    raters = viewers.where(F.col("age").between(lo, hi))
    return most_rated_by(ratings, films, raters)


def most_top_ratings(ratings: DataFrame, films: DataFrame, rating: int = 5, k: int = 10) -> DataFrame:
    """The k films with the most ratings equal to ``rating``."""
    return most_rated(ratings.where(F.col("rating") == rating), films, k, name="n_five_star")


def top_zip_codes(viewers: DataFrame, k: int = 10) -> DataFrame:
    """Zip codes (exact text) shared by the most viewers; ties to the smaller zip code."""
    return top_k(value_counts(viewers, "zip_code", "n_viewers"), "n_viewers", k, "zip_code")


def year_start_epoch(year: int) -> int:
    """Seconds since the epoch of 1 January ``year`` 00:00 UTC."""
    return calendar.timegm((year, 1, 1, 0, 0, 0))


def rated_after(ratings: DataFrame, films: DataFrame, year: int = 1960) -> DataFrame:
    """One (seq, film_id, title) row per rating on or after 1 January of ``year + 1`` UTC.

    The cutoff is a literal epoch value, so the filter is pushed into the Parquet scan.
    """
    kept = ratings.where(F.col("epoch_s") >= F.lit(year_start_epoch(year + 1))).select("seq", "film_id")
    return kept.join(films.select("film_id", "title"), "film_id", "left").select("seq", "film_id", "title")


def readable_rating_times(ratings: DataFrame) -> DataFrame:
    """Each rating's time as a UTC instant."""
    return ratings.select("seq", from_epoch_seconds("epoch_s").alias("rated_at"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Ratings rows per star value, NULL ratings left out."""
    return value_counts(ratings, "rating", "n_ratings")


def wide_table(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> DataFrame:
    """``ratings FULL JOIN films ON film_id FULL JOIN viewers ON user_id``, built skew-safely.

    A full outer join cannot have its skewed partitions split at run time, and the hot film would
    land in one task. It is rewritten as a left join (which adaptive execution can split) plus the
    unmatched dimension rows, found with an anti join against the distinct keys of the ratings.
    """
    film_cols = films.select("film_id", "title", "release_date")
    viewer_cols = viewers.select("user_id", "age", "gender", "occupation", "zip_code")
    rated = ratings.join(film_cols, "film_id", "left")
    unrated_films = film_cols.join(ratings.select("film_id").distinct(), "film_id", "left_anti")
    with_films = rated.unionByName(unrated_films, allowMissingColumns=True)
    with_viewers = with_films.join(viewer_cols, "user_id", "left")
    idle_viewers = viewer_cols.join(
        ratings.select("user_id").distinct(), "user_id", "left_anti")
    out = with_viewers.unionByName(idle_viewers, allowMissingColumns=True)
    return out.select("seq", "user_id", "film_id", "rating", "epoch_s", "title", "release_date",
                      "age", "gender", "occupation", "zip_code")


def viewer_rating_profile(ratings: DataFrame) -> DataFrame:
    """Per user over valid ratings (1 to 5): count, mean rating and share of five-star ratings."""
    ok = ratings.where(F.col("rating").between(1, 5))
    return ok.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        (F.count_if(F.col("rating") == 5) / F.count(F.lit(1))).alias("five_star_share"))


def late_ratings(ratings: DataFrame, days: int = 1) -> DataFrame:
    """Ratings whose time is more than ``days`` earlier than the same user's previous line (by seq).

    The previous line comes from per-user ranks joined on (user, rank - 1): the join key is
    nearly unique, so a user with a huge share of the rows is not gathered into one task as a
    ``lag`` window over the user would be.
    """
    from tessera.operators.numbering import add_group_rank

    ranked = add_group_rank(ratings.select("seq", "user_id", "epoch_s"), ["user_id"], ["seq"], name="r")
    prev = ranked.select("user_id", (F.col("r") + 1).alias("r"), F.col("seq").alias("previous_seq"),
                         F.col("epoch_s").alias("previous_epoch_s"))
    paired = ranked.join(prev, ["user_id", "r"], "inner")
    gap = F.col("previous_epoch_s") - F.col("epoch_s")
    return paired.where(gap > days * 86_400).select(
        "seq", "user_id", "previous_seq", (gap / 86_400).alias("days_earlier"))


def viewer_genre_preferences(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per viewer and genre: valid ratings (1 to 5) of films in the genre and their share of all the
    viewer's valid ratings; a rating counts once per genre of its film, absent films in no genre.

    Ratings are first counted per (user, film), so the join with films and the genre explode see
    one row per pair, and the hot film's rows are reduced map-side before any shuffle.
    """
    ok = ratings.where(F.col("rating").between(1, 5))
    totals = ok.groupBy("user_id").agg(F.count(F.lit(1)).alias("_total"))
    pairs = ok.groupBy("user_id", "film_id").agg(F.count(F.lit(1)).alias("_n"))
    genres = pairs.join(films.select("film_id", flag_names(GENRES).alias("_g")), "film_id", "inner") \
        .select("user_id", "_n", F.explode("_g").alias("genre"))
    per = genres.groupBy("user_id", "genre").agg(F.sum("_n").alias("n_ratings"))
    return per.join(totals, "user_id").select(
        "user_id", "genre", "n_ratings", (F.col("n_ratings") / F.col("_total")).alias("share"))


# ---------------------------------------------------------------------------------------------
# Entry points over a data folder


def _rf(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "films")


def most_rated_films_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated films with titles."""
    return most_rated(*_rf(spark, data_dir))


def most_rated_alphabetical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated films numbered by title."""
    return most_rated_alphabetical(*_rf(spark, data_dir))


def most_rated_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated titles, films sharing a title counted together."""
    return most_rated_titles(*_rf(spark, data_dir))


def ratings_by_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per genre, a rating counting once for each genre of its film."""
    return ratings_by_genre(*_rf(spark, data_dir))


def oldest_five_star_films_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest-released films with a five-star rating, all ties."""
    return oldest_with_rating(*_rf(spark, data_dir))


def genres_of_most_rated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre list of each of the ten most-rated films."""
    return genres_of_most_rated(*_rf(spark, data_dir))


def most_rated_by_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film most rated by students."""
    return most_rated_by_occupation(*_rf(spark, data_dir), read_table(spark, data_dir, "viewers"))


def most_five_star_films_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films with the most five-star ratings."""
    return most_top_ratings(*_rf(spark, data_dir))


def top_zip_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten zip codes shared by the most viewers."""
    return top_zip_codes(read_table(spark, data_dir, "viewers"))


def most_rated_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film most rated by viewers aged 20 to 25."""
    return most_rated_by_age(*_rf(spark, data_dir), read_table(spark, data_dir, "viewers"))


def ratings_after_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title row per rating made after 1960."""
    return rated_after(*_rf(spark, data_dir), year=1960)


def readable_rating_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating times as UTC timestamps."""
    return readable_rating_times(read_table(spark, data_dir, "ratings"))


def rating_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per star value."""
    return rating_distribution(read_table(spark, data_dir, "ratings"))


def wide_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with film and viewer attributes, keeping unmatched rows of every side."""
    return wide_table(*_rf(spark, data_dir), read_table(spark, data_dir, "viewers"))


def all_questions(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> dict[str, DataFrame]:
    """The eleven ratings questions, by name, over one set of inputs."""
    return {
        "most_rated": most_rated(ratings, films),
        "most_rated_alphabetical": most_rated_alphabetical(ratings, films),
        "ratings_by_genre": ratings_by_genre(ratings, films),
        "oldest_five_star": oldest_with_rating(ratings, films),
        "genres_of_most_rated": genres_of_most_rated(ratings, films),
        "most_rated_by_students": most_rated_by_occupation(ratings, films, viewers),
        "most_five_star": most_top_ratings(ratings, films),
        "top_zip_codes": top_zip_codes(viewers),
        "most_rated_by_age_20_25": most_rated_by_age(ratings, films, viewers),
        "rated_after_1960": rated_after(ratings, films, 1960),
        "rating_times": readable_rating_times(ratings),
    }


def ratings_questions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read ratings, films and viewers from ``data_dir`` and answer the eleven questions in one run.

    Each answer is written to its own folder under ``out_dir`` (replaced on rerun); the returned
    table lists every answer row as JSON text under its question name.
    """
    from tessera.session import commit_run, run_dir

    out = run_dir(spark, out_dir, "ratings_questions")
    ratings, films, viewers = (read_table(spark, data_dir, n) for n in ("ratings", "films", "viewers"))
    answers = all_questions(ratings, films, viewers)
    # The answers are independent small jobs; submitting them together lets the scheduler run
    # them side by side instead of leaving most of the cluster idle between them.
    with ThreadPoolExecutor(max_workers=len(answers)) as pool:
        list(pool.map(lambda item: item[1].write.parquet(f"{out}/{item[0]}"), answers.items()))
    rows = [spark.read.parquet(f"{out}/{name}").select(
        F.lit(name).alias("question"), F.to_json(F.struct("*")).alias("answer")) for name in answers]
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    commit_run(spark, out)
    return result


def viewer_rating_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, valid ratings, their mean and five-star share."""
    return viewer_rating_profile(read_table(spark, data_dir, "ratings"))


def late_rating_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings more than a day earlier than the same user's previous line."""
    return late_ratings(read_table(spark, data_dir, "ratings"))


def viewer_genre_preferences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewer, the share of their valid ratings in each genre."""
    return viewer_genre_preferences(*_rf(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating each result.

MOST_RATED_FILMS_SQL = """
WITH c AS (SELECT film_id, count(*) AS n_ratings FROM ratings GROUP BY film_id
           ORDER BY n_ratings DESC, film_id LIMIT 10)
SELECT c.film_id, f.title, c.n_ratings FROM c LEFT JOIN films f USING (film_id)
"""

MOST_RATED_ALPHABETICAL_SQL = """
WITH c AS (SELECT film_id, count(*) AS n_ratings FROM ratings GROUP BY film_id
           ORDER BY n_ratings DESC, film_id LIMIT 10),
t AS (SELECT c.film_id, f.title, c.n_ratings FROM c LEFT JOIN films f USING (film_id))
SELECT CAST(row_number() OVER (ORDER BY title COLLATE "binary" NULLS LAST, film_id) AS INTEGER) AS position,
       film_id, title, n_ratings FROM t
"""

MOST_RATED_TITLES_SQL = """
SELECT f.title, count(*) AS n_ratings, count(DISTINCT f.film_id) AS n_films
FROM ratings r JOIN films f USING (film_id)
GROUP BY f.title ORDER BY n_ratings DESC, f.title COLLATE "binary" LIMIT 10
"""

RATINGS_BY_GENRE_SQL = """
WITH j AS (SELECT f.* FROM ratings r JOIN films f USING (film_id)),
s AS (SELECT """ + ", ".join(f"CAST(coalesce(sum(CASE WHEN {g} = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS {g}"
                             for g in GENRES) + """ FROM j)
SELECT * FROM (UNPIVOT s ON """ + ", ".join(GENRES) + """ INTO NAME genre VALUE n_ratings)
"""

OLDEST_FIVE_STAR_FILMS_SQL = r"""
WITH c AS (
  SELECT film_id, title,
    CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
         THEN try_strptime(release_date, '%d-%b-%Y')::DATE END AS release_date
  FROM films WHERE film_id IN (SELECT film_id FROM ratings WHERE rating = 5))
SELECT film_id, title, release_date FROM c
WHERE release_date = (SELECT min(release_date) FROM c)
"""

GENRES_OF_MOST_RATED_SQL = """
WITH c AS (SELECT film_id, count(*) AS n_ratings FROM ratings GROUP BY film_id
           ORDER BY n_ratings DESC, film_id LIMIT 10)
SELECT c.film_id, f.title, c.n_ratings,
  CASE WHEN f.film_id IS NULL THEN NULL ELSE concat_ws(', ', """ + ", ".join(
    f"CASE WHEN f.{g} = 1 THEN '{g}' END" for g in GENRES) + """) END AS genres
FROM c LEFT JOIN films f USING (film_id)
"""

_TOP1_BY = """
WITH c AS (SELECT film_id, count(*) AS n_ratings FROM ratings
           WHERE user_id IN (SELECT user_id FROM viewers WHERE {cond})
           GROUP BY film_id ORDER BY n_ratings DESC, film_id LIMIT 1)
SELECT c.film_id, f.title, c.n_ratings FROM c LEFT JOIN films f USING (film_id)
"""

MOST_RATED_BY_STUDENTS_SQL = _TOP1_BY.format(
    cond=r"lower(regexp_replace(occupation, '^\s+|\s+$', '', 'g')) = 'student'")

MOST_RATED_BY_AGE_20_25_SQL = _TOP1_BY.format(cond="age BETWEEN 20 AND 25")

MOST_FIVE_STAR_FILMS_SQL = """
WITH c AS (SELECT film_id, count(*) AS n_five_star FROM ratings WHERE rating = 5 GROUP BY film_id
           ORDER BY n_five_star DESC, film_id LIMIT 10)
SELECT c.film_id, f.title, c.n_five_star FROM c LEFT JOIN films f USING (film_id)
"""

TOP_ZIP_CODES_SQL = """
SELECT zip_code, count(*) AS n_viewers FROM viewers WHERE zip_code IS NOT NULL
GROUP BY zip_code ORDER BY n_viewers DESC, zip_code COLLATE "binary" LIMIT 10
"""

RATINGS_AFTER_YEAR_SQL = """
SELECT r.seq, r.film_id, f.title FROM ratings r LEFT JOIN films f USING (film_id)
WHERE r.epoch_s >= epoch(TIMESTAMP '1961-01-01 00:00:00')
"""

READABLE_RATING_TIMES_SQL = """
SELECT seq, make_timestamp(epoch_s * 1000000) AS rated_at FROM ratings
"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n_ratings FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""

RATINGS_WIDE_TABLE_SQL = """
SELECT r.seq, coalesce(r.user_id, v.user_id) AS user_id, coalesce(r.film_id, f.film_id) AS film_id,
       r.rating, r.epoch_s, f.title, f.release_date, v.age, v.gender, v.occupation, v.zip_code
FROM ratings r FULL JOIN films f ON r.film_id = f.film_id
FULL JOIN viewers v ON r.user_id = v.user_id
"""

VIEWER_RATING_PROFILE_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) FILTER (WHERE rating = 5) / count(*) AS five_star_share
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id
"""

LATE_RATING_REPORT_SQL = """
WITH l AS (SELECT seq, user_id, epoch_s, lag(seq) OVER (PARTITION BY user_id ORDER BY seq) AS previous_seq,
                  lag(epoch_s) OVER (PARTITION BY user_id ORDER BY seq) AS previous_epoch_s FROM ratings)
SELECT seq, user_id, previous_seq, (previous_epoch_s - epoch_s) / 86400 AS days_earlier
FROM l WHERE previous_epoch_s - epoch_s > 86400
"""

VIEWER_GENRE_PREFERENCES_SQL = """
WITH ok AS (SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5),
t AS (SELECT user_id, count(*) AS total FROM ok GROUP BY user_id),
fg AS (SELECT film_id, genre FROM (UNPIVOT (SELECT film_id, """ + ", ".join(GENRES) + """ FROM films)
       ON """ + ", ".join(GENRES) + """ INTO NAME genre VALUE flag) WHERE flag = 1),
g AS (SELECT ok.user_id, fg.genre, count(*) AS n_ratings FROM ok JOIN fg USING (film_id) GROUP BY ALL)
SELECT g.user_id, g.genre, g.n_ratings, g.n_ratings / t.total AS share FROM g JOIN t USING (user_id)
"""
