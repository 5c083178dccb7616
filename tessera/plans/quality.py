"""Data-quality jobs: grid checks, book-number check sums, password policy, playlist resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.validation import grid_status, grid_values, is_permutation_grid, isbn10_valid, password_ok
from tessera.sources.tables import read_table


def check_grid_shape(grids: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Status per grid text: ok, unparseable or wrong_size."""
    return grids.repartition(key).select(key, grid_status(text).alias("status"))


def check_grid_permutation(grids: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Judge only the well-formed grids: every row and column holds 1..9 exactly once."""
    ok = grids.repartition(key).where(grid_status(text) == "ok")
    return ok.select(key, is_permutation_grid(grid_values(text)).alias("is_valid"))


def check_isbn10(df: DataFrame, key: str, col: str = "candidate") -> DataFrame:
    """Check-sum verdict per ten-character book number."""
    return df.select(key, col, isbn10_valid(col).alias("is_valid"))


def password_policy(customers: DataFrame) -> DataFrame:
    """Password-policy verdict per customer name."""
    return customers.select("c_custkey", password_ok("c_name").alias("is_valid"))


def resolve_stream_urls(pages: DataFrame) -> DataFrame:
    """Playable address per fetched page, by the url's ending (case-sensitive).

    pls: text after ``File1=`` on the first line starting with it, trimmed (error no_file1 if none);
    m3u: the body trimmed; mp3: the url itself; anything else or NULL: error unsupported.
    """
    url, html = F.col("url"), F.col("html")
    file1 = r"(?md)^File1=(.*)$"
    has_file1 = F.coalesce(html.rlike(r"(?md)^File1="), F.lit(False))
    trimmed = F.regexp_replace(F.regexp_extract(html, file1, 1), r"^\s+|\s+$", "")
    kind = (F.when(url.endswith("pls"), "pls").when(url.endswith("m3u"), "m3u").when(url.endswith("mp3"), "mp3"))
    stream_url = (F.when(kind == "pls", F.when(has_file1, trimmed))
                  .when(kind == "m3u", F.regexp_replace(html, r"^\s+|\s+$", ""))
                  .when(kind == "mp3", url))
    error = F.when(kind.isNull(), F.lit("unsupported")).when((kind == "pls") & ~has_file1, F.lit("no_file1"))
    return pages.select("page_id", stream_url.alias("stream_url"), error.alias("error"))


def password_policy_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Password-policy verdict for every customer name."""
    return password_policy(read_table(spark, data_dir, "customer"))


def stream_url_resolve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playable stream address (or error) for every fetched page."""
    return resolve_stream_urls(read_table(spark, data_dir, "pages"))


PASSWORD_POLICY_CHECK_SQL = """
SELECT c_custkey, coalesce(length(c_name) BETWEEN 6 AND 16 AND regexp_matches(c_name, '[0-9]')
       AND regexp_matches(c_name, '[a-z]') AND regexp_matches(c_name, '[A-Z]') AND regexp_matches(c_name, '[$#@]'),
       false) AS is_valid
FROM customer
"""
