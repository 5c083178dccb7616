"""Plan shape: no cartesian or nested-loop joins and no row-at-a-time Python in read-only jobs."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from tessera.plans import audit, catalogue, exploration, quality, ratings, transcripts

JOBS = [
    ratings.most_rated_films_job, ratings.most_rated_alphabetical_job, ratings.most_rated_titles_job,
    ratings.ratings_by_genre_job, ratings.oldest_five_star_films_job, ratings.genres_of_most_rated_job,
    ratings.most_rated_by_students_job, ratings.most_five_star_films_job, ratings.top_zip_codes_job,
    ratings.most_rated_by_age_job, ratings.ratings_after_year_job, ratings.wide_table_job,
    ratings.late_rating_report_job, exploration.passenger_profile_job, exploration.species_frequency_job,
    exploration.starships_by_length_job, exploration.characters_species_natural_join_job,
    exploration.oldest_sighting_age_job, exploration.sighting_empty_cells_job, exploration.sighting_sample_job,
    catalogue.user_film_multiples_job, transcripts.station_term_frequencies_job, transcripts.rare_station_words_job,
    transcripts.station_timestamp_dedupe_job, transcripts.merged_station_vocab_job, audit.lone_window_counts_job,
    quality.stream_url_resolve_job,
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = physical_plan(ratings.rated_after(spark.read.parquet(f"{sf001}/ratings.parquet"),
                                             spark.read.parquet(f"{sf001}/films.parquet")))
    assert "PushedFilters: [IsNotNull(epoch_s), GreaterThanOrEqual(epoch_s," in plan
    assert "ReadSchema: struct<seq:bigint,film_id:bigint,epoch_s:bigint>" in plan
