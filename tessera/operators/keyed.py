"""Keyed loads: repeatable surrogate keys and a latest-wins upsert that survives restarts.

The keyed table lies in buckets by (user_id, film_id). Beside its rows, each bucket keeps a ledger of
the ``seq`` values it has taken in. A load reads the buckets of its rows, drops the rows they know,
and rewrites those buckets that are left with new ones. An interrupted load leaves the table as it
was, and loading the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import from_epoch_seconds
from tessera.session import shared_root
from tessera.sources.buckets import read_buckets, replace_buckets

_EARLIEST = -(2**63)
TABLE = "id string, user_id bigint, film_id bigint, rating int, time_stamp timestamp, seq bigint, n_versions bigint"
LEDGER = "user_id bigint, film_id bigint, seq bigint"


def uuid_from(*parts: Column) -> Column:
    """A UUID-form (8-4-4-4-12 lower-case hex) key from the MD5 of the given values; same input, same key."""
    h = F.md5(F.concat_ws("\u0001", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _winner(epoch: Column) -> Column:
    """Ordering struct: greatest time (NULL earliest), then greatest seq."""
    return F.struct(F.coalesce(epoch, F.lit(_EARLIEST)).alias("k"), "seq", "rating", epoch.alias("epoch_s"))


def load_keyed_ratings(spark: SparkSession, batch: DataFrame, table_dir: str, buckets: int = 16) -> DataFrame:
    """Merge a batch of ratings rows into the keyed (user_id, film_id) table under ``table_dir``.

    ``buckets`` must be the same for every load into a table; about 1 GB each is a good size. Returns
    the whole current table: id, user_id, film_id, rating, time_stamp, seq, n_versions.
    """
    shared_root(spark)
    bucket = F.pmod(F.xxhash64("user_id", "film_id"), F.lit(buckets)).cast("int").alias("bucket")
    incoming = batch.select("seq", "user_id", "film_id", "rating", "epoch_s", bucket).dropDuplicates(["seq"])

    def touched(rows: DataFrame) -> list[int]:
        return [r.bucket for r in rows.select("bucket").distinct().collect()]

    ledger = read_buckets(spark, table_dir, LEDGER, touched(incoming), "ledger")
    fresh = incoming.join(ledger.select("seq"), "seq", "left_anti").checkpoint()
    changed = touched(fresh)
    if changed:
        current = read_buckets(spark, table_dir, TABLE, changed)
        merged = (current.select("user_id", "film_id", _winner(F.unix_seconds("time_stamp")).alias("w"), F.col("n_versions").alias("n"))
                  .unionByName(fresh.select("user_id", "film_id", _winner(F.col("epoch_s")).alias("w"), F.lit(1).cast("long").alias("n")))
                  .groupBy("user_id", "film_id").agg(F.max("w").alias("w"), F.sum("n").alias("n")))
        table = merged.select(
            uuid_from(F.lit("rating"), F.col("user_id"), F.col("film_id")).alias("id"), "user_id", "film_id",
            F.col("w.rating").alias("rating"), from_epoch_seconds(F.col("w.epoch_s")).alias("time_stamp"),
            F.col("w.seq").alias("seq"), F.col("n").alias("n_versions"), bucket)
        known = read_buckets(spark, table_dir, LEDGER, changed, "ledger").unionByName(fresh.select("user_id", "film_id", "seq"))
        replace_buckets(spark, table_dir, changed, table=table, ledger=known.select("*", bucket))
    return current_table(spark, table_dir)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table as the last committed load left it."""
    return read_buckets(spark, table_dir, TABLE)
