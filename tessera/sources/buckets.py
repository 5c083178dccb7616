"""Tables cut into buckets, of which an update rewrites only those it touches.

An update writes the new content of its buckets to a folder of its own. A manifest then names the
folder that holds each bucket now. Readers see the manifest of the last committed update, so an
interrupted update leaves the table as it was, and nothing is ever overwritten.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import commit_run, committed_runs, read_text, run_dir, write_text

_MANIFEST = "_buckets.json"


def bucket_folders(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The update folder that holds each bucket; no entry for a bucket without rows."""
    runs = committed_runs(spark, table_dir)
    if not runs:
        return {}
    held = json.loads(read_text(spark, f"{runs[-1]}/{_MANIFEST}"))
    return {int(bucket): f"{table_dir.rstrip('/')}/{update}" for bucket, update in held.items()}


def read_buckets(spark: SparkSession, table_dir: str, schema: T.StructType | str, buckets: list[int] | None = None,
                 part: str = "table") -> DataFrame:
    """The rows of all buckets, or of those listed. ``part`` names one of the tables that share the buckets."""
    wanted = None if buckets is None else set(buckets)
    folders = [f"{folder}/{part}/bucket={b}" for b, folder in bucket_folders(spark, table_dir).items() if wanted is None or b in wanted]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_buckets(spark: SparkSession, table_dir: str, buckets: list[int], **parts: DataFrame) -> None:
    """Replace ``buckets`` by the rows of ``parts``, which have a column ``bucket`` and lie in these buckets.

    Every part must have rows in each of the buckets.
    """
    held = {b: folder.rsplit("/", 1)[1] for b, folder in bucket_folders(spark, table_dir).items()}
    out = run_dir(spark, table_dir, "buckets")
    for name, rows in parts.items():
        # Small buckets share a task, a large one is split over several files.
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{out}/{name}")
    write_text(spark, f"{out}/{_MANIFEST}", json.dumps(held | dict.fromkeys(buckets, out.rsplit("/", 1)[1])))
    commit_run(spark, out)
