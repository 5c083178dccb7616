from __future__ import annotations

import pytest


@pytest.fixture
def small_results(spark):
    """Lets tasks send 3 MB to the driver and no more; joins broadcast only what is far smaller, as usual."""
    conf = spark.sparkContext._jsc.sc().conf()
    size, threshold = conf.get("spark.driver.maxResultSize", "1g"), "spark.sql.autoBroadcastJoinThreshold"
    joins = spark.conf.get(threshold)
    conf.set("spark.driver.maxResultSize", "3m")
    spark.conf.set(threshold, "30k")
    yield
    conf.set("spark.driver.maxResultSize", size)
    spark.conf.set(threshold, joins)
