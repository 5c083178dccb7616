"""Topics as streams of records: from a message broker, or from a folder that stands for one.

Both give the same columns and honour the same starting position, so a job does not depend on where
its records come from. Once a query runs, its checkpoint knows how far it has read; the starting
position counts for its first start alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.session import commit_run, committed_runs, run_dir

EARLIEST, LATEST = "earliest", "latest"


def broker_records(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """A broker's messages with the columns and types of ``schema``, such as a text value."""
    return messages.withColumnRenamed("timestamp", "broker_ts").select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def _first_offsets(spark: SparkSession, folder: str, schema: T.StructType, start_dir: str) -> DataFrame:
    """The offset that each partition of the folder had not reached at the first start, one row each."""
    if not committed_runs(spark, start_dir):
        out = run_dir(spark, start_dir, "start")
        (spark.read.schema(schema).parquet(folder).groupBy("topic", "partition")
         .agg((F.max("offset") + 1).alias("first_offset")).write.parquet(f"{out}/offsets"))
        commit_run(spark, out)
    return spark.read.schema("topic string, partition int, first_offset bigint").parquet(
        *[f"{run}/offsets" for run in committed_runs(spark, start_dir)[:1]])


Source = str | Mapping[str, str] | DataFrame


def read_topic(spark: SparkSession, source: Source, schema: T.StructType, starting: str = EARLIEST,
               start_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of topic records, from the ``earliest`` or the ``latest`` offset on.

    ``source`` is a folder of Parquet files with the columns of ``schema``, or a broker subscription: a
    mapping of its options, such as ``kafka.bootstrap.servers`` and ``subscribe``. A DataFrame that is
    already a stream of such records passes through. Starting a folder at
    its latest offsets needs ``start_dir``: the position is kept there, so a restart does not move it.
    A partition that appears later is read from its beginning.
    """
    if starting not in (EARLIEST, LATEST):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, Mapping):
        reader = spark.readStream.format("kafka").option("startingOffsets", starting)
        return broker_records(reader.options(**source).load(), schema)
    if starting == LATEST and start_dir is None:
        raise ValueError("a folder read from its latest offsets needs start_dir")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    records = reader.parquet(source)
    if starting == EARLIEST:
        return records
    first = _first_offsets(spark, source, schema, start_dir)
    return (records.join(first, ["topic", "partition"], "left")
            .where("first_offset IS NULL OR offset >= first_offset").select(*schema.fieldNames()))


def write_topic(records: DataFrame, target: str | Mapping[str, str], checkpoint_dir: str) -> StreamingQuery:
    """Publish a stream of records with a text ``key`` and ``value``, as far as there are any, and end.

    A folder shows each batch once, also when the query is stopped and started again: its log names the
    files that count. A broker is given by its options, such as ``kafka.bootstrap.servers`` and ``topic``;
    a batch that fails half way may reach it twice.
    """
    if isinstance(target, Mapping):
        writer = records.select("key", "value").writeStream.format("kafka").options(**target)
    else:
        writer = records.writeStream.format("parquet").option("path", target)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
