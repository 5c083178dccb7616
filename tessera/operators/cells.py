"""Wide-column cell export: one (row_key, family, value) row per non-NULL field.

This is the layout a wide-column store bulk-loads: cells clustered and sorted by row key. The
export range-partitions by row key and sorts inside each partition, so every written file holds a
contiguous, sorted key range and no single task sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_cells(df: DataFrame, row_key: str, families: Sequence[str]) -> DataFrame:
    """Unpivot ``families`` into (row_key, family, value) with values as text; NULL values give no cell."""
    as_text = df.select(row_key, *[F.col(c).cast("string").alias(c) for c in families])
    return as_text.unpivot([row_key], list(families), "family", "value").where(F.col("value").isNotNull())


def write_cells(spark: SparkSession, cells: DataFrame, path: str) -> DataFrame:
    """Write cells, clustered by row-key ranges and sorted by (row_key, family), to a new ``path``."""
    (cells.repartitionByRange("row_key").sortWithinPartitions("row_key", "family")
     .write.parquet(path))
    return spark.read.parquet(path)
