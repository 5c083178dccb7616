"""Run folders: reruns publish new versions and never delete earlier output."""

from __future__ import annotations

import os

from tessera.plans import loading as LD
from tessera.session import latest_run, run_dir


def test_rerun_publishes_new_version(spark, sf001, tmp_path):
    out = str(tmp_path / "catalogue")
    LD.film_catalogue_parse_job(spark, sf001, out)
    LD.film_catalogue_parse_job(spark, sf001, out)
    assert sorted(os.listdir(out)) == ["v1", "v2"]
    assert latest_run(spark, out).endswith("/v2")
    assert spark.read.parquet(f"{out}/v1").count() == spark.read.parquet(f"{out}/v2").count()


def test_uncommitted_run_is_skipped(spark, tmp_path):
    out = str(tmp_path / "t")
    first = run_dir(spark, out, "t")
    spark.range(3).write.parquet(first)
    assert run_dir(spark, out, "t").endswith("/v2")
    try:
        latest_run(spark, out)
        raise AssertionError("an uncommitted run must not be visible")
    except FileNotFoundError:
        pass
