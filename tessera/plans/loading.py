"""Loading jobs: typed loads with quarantine, text recoding, keyed loads and wide-column cell exports.

Written tables go to folders under the session's shared root (or a folder the caller passes) and
are published as a new version on each run, never appended to, so a retried job cannot double
its output; earlier versions stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import from_epoch_seconds, parse_day_month_year
from tessera.operators.cells import to_cells, write_cells
from tessera.operators.keyed import load_keyed_ratings, uuid_from
from tessera.operators.numbering import add_position
from tessera.operators.relational import flag_names
from tessera.session import commit_run, run_dir, work_dir
from tessera.sources.delimited import (
    parse_fields,
    read_delimited,
    read_lines,
    read_lookup,
    read_text_export,
    write_delimited,
)
from tessera.sources.tables import FILMS, GENRES, RATINGS, read_table

RATING_FIELDS = ["user_id", "film_id", "rating", "epoch_s"]

# ---------------------------------------------------------------------------------------------
# Ratings


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per distinct (user, film, rating, time), NULL equal to NULL: first seq and copy count."""
    return ratings.groupBy(*RATING_FIELDS).agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n_copies"))


def validate_ratings(ratings: DataFrame, films: DataFrame, viewers: DataFrame) -> DataFrame:
    """Every ratings row with its first failing rule, or NULL when it passes all of them.

    Membership of film and user comes from left joins against the distinct dimension keys;
    adaptive execution splits the partitions of the hot film and of heavy users.
    """
    film_keys = films.select("film_id", F.lit(True).alias("_film")).dropDuplicates(["film_id"])
    user_keys = viewers.select("user_id", F.lit(True).alias("_user")).dropDuplicates(["user_id"])
    j = ratings.join(film_keys, "film_id", "left").join(user_keys, "user_id", "left")
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.col("rating").between(1, 5), F.lit("rating_out_of_range"))
        .when(F.col("epoch_s").isNull(), F.lit("null_time"))
        .when(F.col("_film").isNull(), F.lit("unknown_film"))
        .when(F.col("_user").isNull(), F.lit("unknown_user"))
    )
    return j.select("seq", "user_id", "film_id", "rating", from_epoch_seconds("epoch_s").alias("rated_at"),
                    reason.alias("reject_reason"))


def parse_whitespace_lines(lines: DataFrame, line: str = "line", keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Split rating lines on runs of white space into typed user_id, film_id, rating, epoch_s.

    A field that is not an integer within its column's range becomes NULL; the line never fails.
    """
    fields = F.split(F.regexp_replace(F.col(line), r"^\s+|\s+$", ""), r"\s+")
    types = {f.name: f.dataType for f in RATINGS.fields}
    cols = [F.try_element_at(fields, F.lit(i + 1)).try_cast(types[name]).alias(name)
            for i, name in enumerate(RATING_FIELDS)]
    return lines.select(*keep, *cols)


INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?\z"
NOT_FINITE = ("NaN", "Infinity", "-Infinity")


def load_inferred(spark: SparkSession, path: str, table_dir: str, measures: Sequence[str] = ()) -> DataFrame:
    """Write a CSV export to ``table_dir`` with types inferred from all its values, and describe it.

    A column is 'integer' if its values fit 64 bits, else 'decimal' if all are numbers, else 'text';
    ``measures`` names columns that may also hold NaN and infinities. Empty fields are NULL and do
    not decide a type. Returns position, column_name, inferred_type, n_values and n_rows.
    """
    texts = read_text_export(spark, path)
    checks = []
    for i, name in enumerate(texts.columns):
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        number = value.rlike(DECIMAL) | (value.isin(*NOT_FINITE) if name in measures else F.lit(False))
        checks += [F.count(value).alias(f"n{i}"),
                   F.bool_and(F.when(value.isNotNull(), value.rlike(INTEGER) & value.try_cast("bigint").isNotNull())).alias(f"i{i}"),
                   F.bool_and(number).alias(f"d{i}")]
    found = texts.agg(F.count(F.lit(1)).alias("rows"), *checks).first()
    kinds = ["integer" if found[f"i{i}"] else "decimal" if found[f"d{i}"] else "text" for i in range(len(texts.columns))]
    types = {"integer": "bigint", "decimal": "double", "text": "string"}
    texts.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).cast(types[k]).alias(c) for c, k in zip(texts.columns, kinds)]) \
        .write.parquet(table_dir)
    return spark.createDataFrame(
        [(i + 1, c, k, found[f"n{i}"], found["rows"]) for i, (c, k) in enumerate(zip(texts.columns, kinds))],
        "position int, column_name string, inferred_type string, n_values bigint, n_rows bigint")


def rated_titles(spark: SparkSession, ratings_path: str, films_path: str, genres_path: str) -> DataFrame:
    """Every rating line with its film's title, release date and genre names, from three text files.

    Rating lines hold user, film, stars and epoch seconds between tabs. Film lines hold id, title,
    release date and one flag per genre between '|'. Genre lines name each flag: ``name|position``;
    other lines there are skipped. Empty and unreadable fields are NULL, and so is everything about a
    film without a line.
    """
    ratings = parse_fields(read_lines(spark, ratings_path), {
        1: ("user_id", "bigint"), 2: ("film_id", "bigint"), 3: ("rating", "int"), 4: ("rated_at", "epoch_seconds")}, sep="\t")
    # As many names as a film line has flags, so they become part of the plan.
    names = read_lookup(spark, genres_path, id_first=False).where("id >= 0").orderBy("id").collect()
    flags = {4 + g.id: (f"flag_{g.id}", "int") for g in names}
    films = parse_fields(read_lines(spark, films_path), {
        1: ("film_id", "bigint"), 2: ("title", "string"), 3: ("release_date", "string"), **flags})
    films = films.select(
        "film_id", F.nullif("title", F.lit("")).alias("title"), parse_day_month_year("release_date").alias("release_date"),
        F.array_compact(F.array(*[F.when(F.col(f"flag_{g.id}") == 1, g.label) for g in names])).cast("array<string>").alias("genres"))
    return ratings.join(films, "film_id", "left").select(
        "user_id", "film_id", "title", "release_date", "genres", "rating", "rated_at")


def delimited_lines(ratings: DataFrame, sep: str = ",") -> DataFrame:
    """seq and the rating as ``user,film,rating,time`` decimal text, NULL as an empty field."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RATING_FIELDS]
    return ratings.select("seq", F.concat_ws(sep, *parts).alias("line"))


# ---------------------------------------------------------------------------------------------
# Films


def catalogue(films: DataFrame) -> DataFrame:
    """Typed film dimension: parsed dates, release year and the genre names of each film."""
    release = parse_day_month_year("release_date")
    return films.select(
        "film_id", "title", release.alias("release_date"),
        parse_day_month_year("video_release_date").alias("video_release_date"),
        F.year(release).alias("release_year"), "url", flag_names(GENRES).alias("genres"))


def keyed_films(films: DataFrame) -> DataFrame:
    """Films with a repeatable UUID-form surrogate key and genre flags as booleans."""
    flags = [F.when(F.col(g) == 1, F.lit(True)).when(F.col(g) == 0, F.lit(False)).alias(g) for g in GENRES]
    return films.select(uuid_from(F.lit("film"), F.col("film_id")).alias("id"), "film_id", "title", "release_date",
                        "video_release_date", "url", *flags)


def latin1_unsafe(cols: Sequence[str]) -> Column:
    """True when any value holds the separator, a line break or a character outside ISO-8859-1."""
    bad = None
    for c in cols:
        term = F.coalesce(F.col(c).cast("string").rlike(r"[|\r\n]|[^\x{0}-\x{FF}]"), F.lit(False))
        bad = term if bad is None else bad | term
    return bad


# ---------------------------------------------------------------------------------------------
# Entry points over a data folder


def ratings_dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct rating record with its first seq and copy count."""
    return dedupe_ratings(read_table(spark, data_dir, "ratings"))


def ratings_validate_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid ratings and quarantined ones (with reason) as two tables, replaced on rerun."""
    out = run_dir(spark, out_dir, "ratings_load")
    checked = validate_ratings(*[read_table(spark, data_dir, n) for n in ("ratings", "films", "viewers")])
    checked.withColumn("quarantined", F.col("reject_reason").isNotNull()) \
        .write.partitionBy("quarantined").parquet(out)
    commit_run(spark, out)
    return spark.read.parquet(out).drop("quarantined")


def ratings_export_delimited_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ratings as comma-separated UTF-8 lines in seq order; returns (seq, line)."""
    out = run_dir(spark, out_dir, "ratings_csv")
    lines = delimited_lines(read_table(spark, data_dir, "ratings"))
    lines.repartitionByRange("seq").sortWithinPartitions("seq").select("line").write.text(out)
    commit_run(spark, out)
    return lines


def films_latin1_roundtrip_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write films as headerless '|'-separated ISO-8859-1 text, reject what cannot be written, read back."""
    out = run_dir(spark, out_dir, "films_latin1")
    films = read_table(spark, data_dir, "films")
    unsafe = latin1_unsafe(films.columns)
    films.where(unsafe).write.parquet(f"{out}/rejected")
    write_delimited(films.where(~unsafe), f"{out}/films", sep="|", encoding="ISO-8859-1")
    commit_run(spark, out)
    return read_delimited(spark, f"{out}/films", FILMS, sep="|", encoding="ISO-8859-1")


def film_catalogue_parse_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed film dimension (dates, release year, genre names)."""
    out = run_dir(spark, out_dir, "film_catalogue")
    catalogue(read_table(spark, data_dir, "films")).write.parquet(out)
    commit_run(spark, out)
    return spark.read.parquet(out)


def film_keyed_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the keyed film table; a rerun rewrites the same ids and rows."""
    out = run_dir(spark, out_dir, "film_keyed")
    keyed_films(read_table(spark, data_dir, "films")).write.parquet(out)
    commit_run(spark, out)
    return spark.read.parquet(out)


def rating_keyed_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert all ratings into the keyed table at ``out_dir`` (a new one by default); latest rating wins.

    The table folder keeps its own committed versions, so loading into an existing table merges.
    """
    out = out_dir or work_dir(spark, "rating_keyed")
    return load_keyed_ratings(spark, read_table(spark, data_dir, "ratings"), out)


def rating_cells_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings as cells under consecutive row keys 1..n in seq order, written sorted by row key."""
    out = run_dir(spark, out_dir, "rating_cells")
    numbered = add_position(read_table(spark, data_dir, "ratings"), ["seq"], name="row_key")
    cells = to_cells(numbered, "row_key", RATING_FIELDS)
    written = write_cells(spark, cells, out)
    commit_run(spark, out)
    return written


def film_cells_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write films as wide-column cells keyed by film id."""
    out = run_dir(spark, out_dir, "film_cells")
    films = read_table(spark, data_dir, "films")
    cells = to_cells(films.withColumnRenamed("film_id", "row_key"), "row_key", films.columns[1:])
    written = write_cells(spark, cells, out)
    commit_run(spark, out)
    return written


def planet_cells_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write planets as wide-column cells keyed by name."""
    out = run_dir(spark, out_dir, "planet_cells")
    planets = read_table(spark, data_dir, "planets")
    cells = to_cells(planets.withColumnRenamed("name", "row_key"), "row_key", planets.columns[1:])
    written = write_cells(spark, cells, out)
    commit_run(spark, out)
    return written


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating each result.

RATINGS_DEDUPE_SQL = """
SELECT user_id, film_id, rating, epoch_s, min(seq) AS first_seq, count(*) AS n_copies
FROM ratings GROUP BY ALL
"""

RATINGS_VALIDATE_LOAD_SQL = """
SELECT seq, user_id, film_id, rating, make_timestamp(epoch_s * 1000000) AS rated_at,
  CASE WHEN rating IS NULL THEN 'null_rating'
       WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
       WHEN epoch_s IS NULL THEN 'null_time'
       WHEN film_id NOT IN (SELECT film_id FROM films WHERE film_id IS NOT NULL) THEN 'unknown_film'
       WHEN user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL) THEN 'unknown_user' END
  AS reject_reason
FROM ratings
"""

RATINGS_EXPORT_DELIMITED_SQL = """
SELECT seq, concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(film_id AS VARCHAR), ''),
                      coalesce(CAST(rating AS VARCHAR), ''), coalesce(CAST(epoch_s AS VARCHAR), '')) AS line
FROM ratings
"""

_FILM_STRINGS = ["title", "release_date", "video_release_date", "url"]

FILMS_LATIN1_ROUNDTRIP_SQL = "SELECT film_id, " + ", ".join(f"nullif({c}, '') AS {c}" for c in _FILM_STRINGS) + \
    ", " + ", ".join(GENRES) + " FROM films WHERE NOT (" + " OR ".join(
        f"coalesce(regexp_matches(CAST({f.name} AS VARCHAR), '[|\\r\\n]|[^\\x{{00}}-\\x{{FF}}]'), false)"
        for f in FILMS.fields) + ")"

DAY_MONTH_YEAR_SQL = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}')
  THEN try_strptime({c}, '%d-%b-%Y')::DATE END"""

FILM_CATALOGUE_PARSE_SQL = "SELECT film_id, title, " + DAY_MONTH_YEAR_SQL.format(c="release_date") + " AS release_date, " + \
    DAY_MONTH_YEAR_SQL.format(c="video_release_date") + " AS video_release_date, CAST(year(" + DAY_MONTH_YEAR_SQL.format(c="release_date") + \
    ") AS INTEGER) AS release_year, url, list_filter([" + ", ".join(f"CASE WHEN {g} = 1 THEN '{g}' END" for g in GENRES) + \
    "], lambda x: x IS NOT NULL) AS genres FROM films"

RATING_CELLS_EXPORT_SQL = """
WITH n AS (SELECT row_number() OVER (ORDER BY seq) AS row_key, * FROM ratings)
SELECT * FROM (UNPIVOT (SELECT row_key, CAST(user_id AS VARCHAR) AS user_id, CAST(film_id AS VARCHAR) AS film_id,
                               CAST(rating AS VARCHAR) AS rating, CAST(epoch_s AS VARCHAR) AS epoch_s FROM n)
               ON user_id, film_id, rating, epoch_s INTO NAME family VALUE value)
"""

FILM_CELLS_EXPORT_SQL = "SELECT * FROM (UNPIVOT (SELECT film_id AS row_key, " + ", ".join(
    f"CAST({f.name} AS VARCHAR) AS {f.name}" for f in FILMS.fields[1:]) + " FROM films) ON " + ", ".join(
    f.name for f in FILMS.fields[1:]) + " INTO NAME family VALUE value)"

PLANET_CELLS_EXPORT_SQL = """
SELECT * FROM (UNPIVOT (SELECT name AS row_key, * EXCLUDE (name) FROM planets)
               ON COLUMNS(* EXCLUDE (row_key)) INTO NAME family VALUE value)
"""

RATING_KEYED_LOAD_SQL = """
WITH w AS (SELECT *, row_number() OVER (PARTITION BY user_id, film_id
                                        ORDER BY epoch_s DESC NULLS LAST, seq DESC) AS rk,
                  count(*) OVER (PARTITION BY user_id, film_id) AS n_versions FROM ratings)
SELECT user_id, film_id, rating, make_timestamp(epoch_s * 1000000) AS time_stamp, seq, n_versions
FROM w WHERE rk = 1
"""


_UUID = ("substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
         "substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")

FILM_KEYED_LOAD_SQL = "SELECT " + _UUID.format(h="md5('film' || chr(1) || CAST(film_id AS VARCHAR))") + \
    " AS id, film_id, title, release_date, video_release_date, url, " + ", ".join(
        f"CASE WHEN {g} = 1 THEN true WHEN {g} = 0 THEN false END AS {g}" for g in GENRES) + " FROM films"

RATING_KEYED_LOAD_WITH_ID_SQL = RATING_KEYED_LOAD_SQL.replace(
    "SELECT user_id, film_id, rating,",
    "SELECT " + _UUID.format(h="md5('rating' || chr(1) || CAST(user_id AS VARCHAR) || chr(1) || CAST(film_id AS VARCHAR))")
    + " AS id, user_id, film_id, rating,", 1)
