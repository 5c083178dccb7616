"""Adding the rows of a stream's batches to a table, each row once, however often a batch is tried.

The table is laid out in folders by columns that never change for a row. A batch is compared with the
folders it touches and nothing else, so the cost of a batch does not grow with the table, no state is
kept and no row is ever too late. What a failed batch has written is found when it is tried again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import path_exists


def hour_of(time: Column | str) -> Column:
    """Hours since 1970 as text, for a table's layout; ``none`` if there is no time."""
    return F.coalesce(F.floor(F.unix_seconds(time) / 3600).cast("string"), F.lit("none"))


def touched_rows(batch: DataFrame, table_dir: str, schema: T.StructType, layout: list[str]) -> DataFrame | None:
    """The table's rows in the folders that ``batch`` touches; None if there are none yet."""
    spark = batch.sparkSession
    folders = ["/".join([table_dir, *(f"{c}={v}" for c, v in row.asDict().items())]) for row in batch.select(*layout).distinct().collect()]
    held = [path for path in folders if path_exists(spark, path)]
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*held) if held else None


def add_missing(batch: DataFrame, table_dir: str, key: list[str], layout: list[str]) -> None:
    """Append the rows of ``batch`` whose key the table lacks; rows with one key are copies.

    ``layout`` names text columns that are the same for all copies of a row.
    """
    fresh = batch.dropDuplicates(key)
    held = touched_rows(batch, table_dir, batch.schema, layout)
    if held is not None:
        fresh = fresh.join(held.select(*key), key, "left_anti")
    # A busy folder is split over several files, quiet ones share a task.
    fresh.hint("rebalance", *layout).write.mode("append").partitionBy(*layout).parquet(table_dir)
