"""Exploration jobs compared with their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, spark_rows
from tessera.plans import exploration as X

CASES = [
    (X.passenger_profile_job, X.PASSENGER_PROFILE_SQL),
    (X.passenger_cohort_means_job, X.PASSENGER_COHORT_MEANS_SQL),
    (X.passenger_age_bands_job, X.PASSENGER_AGE_BANDS_SQL),
    (X.passenger_child_adult_counts_job, X.PASSENGER_CHILD_ADULT_COUNTS_SQL),
    (X.species_frequency_job, X.SPECIES_FREQUENCY_SQL),
    (X.planets_by_population_job, X.PLANETS_BY_POPULATION_SQL),
    (X.starships_by_length_job, X.STARSHIPS_BY_LENGTH_SQL),
    (X.characters_species_natural_join_job, X.CHARACTERS_SPECIES_NATURAL_JOIN_SQL),
    (X.oldest_sighting_age_job, X.OLDEST_SIGHTING_AGE_SQL),
    (X.sightings_typed_load_job, X.SIGHTINGS_TYPED_LOAD_SQL),
    (X.sighting_date_parts_job, X.SIGHTING_DATE_PARTS_SQL),
    (X.sighting_empty_cells_job, X.SIGHTING_EMPTY_CELLS_SQL),
    (X.sighting_duration_stddev_job, X.SIGHTING_DURATION_STDDEV_SQL),
    (X.sighting_distance_job, X.SIGHTING_DISTANCE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf001, duck_sf001, job, sql):
    assert_same(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_age_band_edges(spark):
    df = spark.createDataFrame([(1, "a", 9.99), (2, "b", 10.0), (3, "c", 20.0), (4, "d", 30.0), (5, "e", None)],
                               "passenger_id bigint, name string, age double")
    got = {r.passenger_id: r.band for r in X.names_by_age_band(df).collect()}
    assert got == {1: "under_10", 2: "10_to_20", 3: "20_to_30", 4: "30_and_over"}


def test_comma_lengths(spark):
    df = spark.createDataFrame(
        [("a", "m", "x", "27,85"), ("b", "m", "x", "1,600"), ("c", "m", "x", " 120 "), ("d", "m", "x", "unknown"),
         ("e", "m", "x", None), ("f", "m", "x", "1.5.6")],
        "name string, model string, manufacturer string, length string")
    got = [(r.position, r.name, r.length) for r in X.starships_by_length(df).orderBy("position").collect()]
    assert got == [(1, "c", 120.0), (2, "a", 27.85), (3, "b", 1.6)]


def test_sample_is_repeatable_across_partitioning(spark, sf001):
    s = X.sighting_sample_job(spark, sf001, n=5, seed=7)
    again = X.sample_rows(
        spark.read.parquet(f"{sf001}/sightings.parquet").repartition(13)
        .select("sighting_id", "date_time", "city", "shape", "comments"), 5, "sighting_id", 7)
    assert spark_rows(s) == spark_rows(again)
    assert s.count() == 5
    assert X.sighting_sample_job(spark, sf001).count() == 1
