"""Exploration jobs over CSV-export tables: passengers, sightings, characters, species, planets, starships.

Text fields arrive as raw strings with ``unknown``, ``n/a``, empty strings and odd formats; every
parse here is a guarded built-in expression that yields NULL instead of failing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_parts, parse_day_first_time, parse_month_first_date, whole_days_between
from tessera.functions.text import parse_number
from tessera.operators.numbering import add_position
from tessera.operators.relational import band, natural_join, ordered_position, rows_at_min, value_counts
from tessera.session import commit_run, run_dir
from tessera.sources.tables import PASSENGERS, SIGHTINGS, read_table

# ---------------------------------------------------------------------------------------------
# Passengers


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, non-NULL count, row and column counts.

    All counts come from a single aggregate pass; NaN counts as a value.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}")
                                                         for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows), F.col("_rows").alias("n_rows"), F.lit(len(fields)).alias("n_columns"))


def cohort_means(passengers: DataFrame) -> DataFrame:
    """Mean age, class and survival per sex, each over the group's non-NULL values."""
    return passengers.groupBy("sex").agg(
        F.avg("age").alias("mean_age"), F.avg("pclass").alias("mean_pclass"),
        F.avg("survived").alias("mean_survived"))


AGE_BANDS = ("under_10", "10_to_20", "20_to_30", "30_and_over")


def names_by_age_band(passengers: DataFrame, strict: bool = False) -> DataFrame:
    """Half-open bands: ages of exactly 10, 20 and 30 fall in the higher band; NULL ages are left out.

    ``strict`` keeps the gaps of exclusive bounds: ages equal to an edge get no row.
    """
    banded = passengers.where(F.col("age").isNotNull()).select(
        "passenger_id", "name", band("age", [10, 20, 30], AGE_BANDS, strict).alias("band"))
    return banded.where(F.col("band").isNotNull())


def child_adult_counts(passengers: DataFrame, adult_age: float = 18) -> DataFrame:
    """Passengers under and over ``adult_age`` per sex; unknown ages are left out."""
    group = F.when(F.col("age") < adult_age, F.lit("child")).otherwise(F.lit("adult"))
    return (passengers.where(F.col("age").isNotNull())
            .groupBy(group.alias("age_group"), "sex").agg(F.count(F.lit(1)).alias("n_passengers")))


# ---------------------------------------------------------------------------------------------
# Characters, species, planets, starships


def species_frequency(characters: DataFrame, species: DataFrame) -> DataFrame:
    """Characters per known species (exact text match), most common first, numbered.

    Counting happens before the join, so the species holding a third of all characters is reduced
    map-side; the species list is a fixed small table and is broadcast.
    """
    counts = value_counts(characters, "species", "n_characters")
    known = counts.join(F.broadcast(species.select(F.col("name").alias("species"))), "species", "inner")
    return ordered_position(known, [F.col("n_characters").desc(), F.col("species").asc()])


DIGITS_1_18 = r"^[0-9]{1,18}\z"


def planets_by_population(planets: DataFrame) -> DataFrame:
    """Planets with a whole-number population, numbered by population descending, then name."""
    kept = planets.where(F.col("population").rlike(DIGITS_1_18)).select(
        "name", F.col("population").cast("bigint").alias("population"))
    return ordered_position(kept, [F.col("population").desc(), F.col("name").asc()])




def parse_decimal_comma(col: str) -> F.Column:
    """Trimmed digits with an optional comma or full stop as the decimal point, as DOUBLE; else NULL."""
    return parse_number(col, comma="decimal")


def starships_by_length(starships: DataFrame) -> DataFrame:
    """Starships by cleaned length, descending, then name, model, manufacturer; numbered 1..n.

    The starship table grows with the data, so numbering uses range partitions, not one task.
    """
    kept = starships.select("name", "model", "manufacturer", parse_decimal_comma("length").alias("length")) \
        .where(F.col("length").isNotNull())
    order = [F.col("length").desc(), F.col("name").asc_nulls_last(), F.col("model").asc_nulls_last(),
             F.col("manufacturer").asc_nulls_last()]
    return add_position(kept, order).select(
        F.col("position").cast("int").alias("position"), "name", "model", "length")


def characters_species_join(characters: DataFrame, species: DataFrame) -> DataFrame:
    """Characters joined to species on every shared column, NULL matching NULL."""
    return natural_join(characters, species, "inner")


# ---------------------------------------------------------------------------------------------
# Sightings

AS_OF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def typed_sightings(sightings: DataFrame) -> DataFrame:
    """Sightings with parsed times and dates, empty shapes as NULL and a quarantine flag."""
    sighted = parse_day_first_time("date_time")
    return sightings.select(
        "sighting_id", sighted.alias("sighted_at"), parse_month_first_date("date_posted").alias("posted_on"),
        "city", "state", "country", F.when(F.col("shape") != "", F.col("shape")).alias("shape"),
        "duration_seconds", "latitude", "longitude", sighted.isNull().alias("is_quarantined"),
    )


def oldest_sighting(sightings: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The sightings at the earliest parseable time and the whole days from then to ``as_of``."""
    parsed = sightings.select("sighting_id", parse_day_first_time("date_time").alias("sighted_at")) \
        .where(F.col("sighted_at").isNotNull())
    earliest = rows_at_min(parsed, "sighted_at")
    return earliest.withColumn("days_since", whole_days_between("sighted_at", F.lit(as_of)))


def sighting_date_parts(sightings: DataFrame) -> DataFrame:
    """Calendar parts and leap-year flag of each sighting time (read in UTC)."""
    ts = parse_day_first_time("date_time")
    parts = date_parts(ts)
    return sightings.select("sighting_id", ts.alias("sighted_at"),
                            *[c.alias(n) for n, c in parts.items()])


def empty_cells(df: DataFrame, key: str) -> DataFrame:
    """One row per empty-string or NULL cell outside ``key``: key, column_name, kind ('empty'/'null').

    A single pass builds an array of the flagged cells per row and explodes it; white space alone
    is not empty.
    """
    cells = []
    for f in df.schema.fields:
        if f.name == key:
            continue
        c = F.col(f.name)
        flag = F.when(c.isNull(), F.lit("null"))
        if f.dataType.simpleString() == "string":
            flag = flag.when(c == "", F.lit("empty"))
        cells.append(F.when(flag.isNotNull(), F.struct(F.lit(f.name).alias("column_name"), flag.alias("kind"))))
    return df.select(key, F.explode(F.array_compact(F.array(*cells))).alias("_cell")).select(
        key, "_cell.column_name", "_cell.kind")


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """A repeatable pick of ``min(n, rows)`` whole rows: the smallest hashes of (seed, key).

    The choice depends only on the seed and the key values, never on partitioning; the hash makes
    each row equally likely over seeds. Each task keeps its n best rows before the final merge.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def duration_stddev(sightings: DataFrame) -> DataFrame:
    """Per shape (NULL and empty kept apart): non-NULL durations and their sample deviation."""
    return sightings.groupBy("shape").agg(
        F.count("duration_seconds").alias("n"), F.stddev_samp("duration_seconds").alias("stddev_seconds"))


def planar_distance(sightings: DataFrame, lat0: float = 40.0, lon0: float = -100.0) -> DataFrame:
    """Euclidean distance in degrees (not great-circle) from (lat0, lon0)."""
    return sightings.select(
        "sighting_id", F.hypot(F.col("latitude") - lat0, F.col("longitude") - lon0).alias("distance_deg"))


# ---------------------------------------------------------------------------------------------
# Entry points over a data folder


def passenger_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger column's type and non-NULL count, with the table's shape."""
    return profile(read_table(spark, data_dir, "passengers"))


def passenger_cohort_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age, class and survival of passengers by sex."""
    return cohort_means(read_table(spark, data_dir, "passengers"))


def passenger_age_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger names in half-open age bands."""
    return names_by_age_band(read_table(spark, data_dir, "passengers"))


def passenger_child_adult_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children and adults by sex, unknown ages excluded."""
    return child_adult_counts(read_table(spark, data_dir, "passengers"))


def species_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters per known species, most common first."""
    return species_frequency(read_table(spark, data_dir, "characters"), read_table(spark, data_dir, "species"))


def planets_by_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planets ranked by population, missing populations dropped."""
    return planets_by_population(read_table(spark, data_dir, "planets"))


def starships_by_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starships ranked by length read with a comma as decimal point."""
    return starships_by_length(read_table(spark, data_dir, "starships"))


def characters_species_natural_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and species joined on their shared columns."""
    return characters_species_join(read_table(spark, data_dir, "characters"), read_table(spark, data_dir, "species"))


def oldest_sighting_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest parseable sighting and the whole days since it (to 2020-01-01)."""
    return oldest_sighting(read_table(spark, data_dir, "sightings"))


def sightings_typed_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed sightings table and, apart, the quarantined rows with their raw text.

    Returns the typed table as written.
    """
    out = run_dir(spark, out_dir, "sightings_typed")
    raw = read_table(spark, data_dir, "sightings")
    typed = typed_sightings(raw)
    typed.write.parquet(f"{out}/sightings")
    quarantined = raw.where(parse_day_first_time("date_time").isNull())
    quarantined.write.parquet(f"{out}/sightings_quarantine")
    commit_run(spark, out)
    return spark.read.parquet(f"{out}/sightings")


def sighting_date_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each sighting time with a leap-year flag."""
    return sighting_date_parts(read_table(spark, data_dir, "sightings"))


def sighting_empty_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every empty-string or NULL cell of the sightings table."""
    return empty_cells(read_table(spark, data_dir, "sightings"), "sighting_id")


def sighting_sample_job(spark: SparkSession, data_dir: str, n: int = 1, seed: int = 42) -> DataFrame:
    """A repeatable pick of ``n`` sightings for a seed."""
    s = read_table(spark, data_dir, "sightings").select("sighting_id", "date_time", "city", "shape", "comments")
    return sample_rows(s, n, "sighting_id", seed)


def sighting_duration_stddev_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of sighting durations per shape."""
    return duration_stddev(read_table(spark, data_dir, "sightings"))


def sighting_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar distance in degrees from each sighting to (40, -100)."""
    return planar_distance(read_table(spark, data_dir, "sightings"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating each result.

PASSENGER_PROFILE_SQL = "WITH c AS (SELECT count(*) AS n, " + ", ".join(
    f"count({f.name}) AS c{i}" for i, f in enumerate(PASSENGERS.fields)) + " FROM passengers)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"c{i} AS non_null, n AS n_rows, {len(PASSENGERS.fields)} AS n_columns FROM c"
        for i, f in enumerate(PASSENGERS.fields))

PASSENGER_COHORT_MEANS_SQL = """
SELECT sex, avg(age) AS mean_age, avg(pclass) AS mean_pclass, avg(survived) AS mean_survived
FROM passengers GROUP BY sex
"""

PASSENGER_AGE_BANDS_SQL = """
SELECT passenger_id, name,
  CASE WHEN age < 10 THEN 'under_10' WHEN age < 20 THEN '10_to_20' WHEN age < 30 THEN '20_to_30'
       ELSE '30_and_over' END AS band
FROM passengers WHERE age IS NOT NULL
"""

PASSENGER_CHILD_ADULT_COUNTS_SQL = """
SELECT CASE WHEN age < 18 THEN 'child' ELSE 'adult' END AS age_group, sex, count(*) AS n_passengers
FROM passengers WHERE age IS NOT NULL GROUP BY ALL
"""

SPECIES_FREQUENCY_SQL = """
WITH c AS (SELECT c.species, count(*) AS n FROM characters c JOIN species s ON c.species = s.name
           GROUP BY c.species)
SELECT species, n AS n_characters,
       CAST(row_number() OVER (ORDER BY n DESC, species COLLATE "binary") AS INTEGER) AS position
FROM c
"""

PLANETS_BY_POPULATION_SQL = r"""
WITH p AS (SELECT name, CAST(population AS BIGINT) AS population FROM planets
           WHERE regexp_full_match(population, '[0-9]{1,18}'))
SELECT name, population,
       CAST(row_number() OVER (ORDER BY population DESC, name COLLATE "binary") AS INTEGER) AS position
FROM p
"""

STARSHIPS_BY_LENGTH_SQL = r"""
WITH t AS (SELECT name, model, manufacturer, regexp_replace(length, '^\s+|\s+$', '', 'g') AS l FROM starships),
k AS (SELECT name, model, manufacturer, CAST(replace(l, ',', '.') AS DOUBLE) AS length FROM t
      WHERE regexp_full_match(l, '[0-9]+([,.][0-9]+)?'))
SELECT CAST(row_number() OVER (ORDER BY length DESC, name COLLATE "binary" NULLS LAST,
         model COLLATE "binary" NULLS LAST, manufacturer COLLATE "binary" NULLS LAST) AS INTEGER) AS position,
       name, model, length
FROM k
"""

CHARACTERS_SPECIES_NATURAL_JOIN_SQL = """
SELECT c.name, c.height, c.mass, c.hair_color, c.skin_color, c.eye_color, c.birth_year, c.gender,
       c.homeworld, c.species, s.classification, s.designation, s.average_height, s.skin_colors,
       s.hair_colors, s.eye_colors, s.average_lifespan, s.language
FROM characters c JOIN species s
  ON c.name IS NOT DISTINCT FROM s.name AND c.homeworld IS NOT DISTINCT FROM s.homeworld
"""

_SIGHTED_AT = r"""CASE WHEN regexp_full_match(date_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
  THEN try_strptime(date_time, '%d/%m/%Y %H:%M') END"""

OLDEST_SIGHTING_AGE_SQL = """
WITH p AS (SELECT sighting_id, """ + _SIGHTED_AT + """ AS sighted_at FROM sightings)
SELECT sighting_id, sighted_at,
       CAST(floor(epoch_us(TIMESTAMP '2020-01-01 00:00:00' - sighted_at) / 86400000000) AS BIGINT) AS days_since
FROM p WHERE sighted_at = (SELECT min(sighted_at) FROM p)
"""

SIGHTINGS_TYPED_LOAD_SQL = """
SELECT sighting_id, """ + _SIGHTED_AT + """ AS sighted_at,
  CASE WHEN regexp_full_match(date_posted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(date_posted, '%m/%d/%Y') AS DATE) END AS posted_on,
  city, state, country, nullif(shape, '') AS shape, duration_seconds, latitude, longitude,
  (""" + _SIGHTED_AT + """) IS NULL AS is_quarantined
FROM sightings
"""

SIGHTING_DATE_PARTS_SQL = """
WITH p AS (SELECT sighting_id, """ + _SIGHTED_AT + """ AS t FROM sightings)
SELECT sighting_id, t AS sighted_at, year(t) AS year, month(t) AS month, day(t) AS day, hour(t) AS hour,
       minute(t) AS minute, second(t) AS second, isodow(t) - 1 AS weekday,
       (year(t) % 4 = 0 AND year(t) % 100 <> 0) OR year(t) % 400 = 0 AS is_leap_year
FROM p
"""

SIGHTING_EMPTY_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT sighting_id, '{f.name}' AS column_name, "
    + (f"CASE WHEN {f.name} IS NULL THEN 'null' ELSE 'empty' END AS kind FROM sightings "
       f"WHERE {f.name} IS NULL OR {f.name} = ''" if f.dataType.simpleString() == "string"
       else f"'null' AS kind FROM sightings WHERE {f.name} IS NULL")
    for f in SIGHTINGS.fields if f.name != "sighting_id")

SIGHTING_DURATION_STDDEV_SQL = """
SELECT shape, count(duration_seconds) AS n, stddev_samp(duration_seconds) AS stddev_seconds
FROM sightings GROUP BY shape
"""

SIGHTING_DISTANCE_SQL = """
SELECT sighting_id, sqrt((latitude - 40.0) ^ 2 + (longitude + 100.0) ^ 2) AS distance_deg FROM sightings
"""
