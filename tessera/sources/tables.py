"""Declared schemas of the input tables and a typed reader.

Every job reads its inputs through :func:`read_table`, so the scan carries a fixed schema (no
inference) and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Genre flag columns of the film catalogue, in schema order.
GENRES = (
    "unknown", "action", "adventure", "animation", "childrens", "comedy", "crime", "documentary",
    "drama", "fantasy", "film_noir", "horror", "musical", "mystery", "romance", "sci_fi",
    "thriller", "war", "western",
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BinaryType(), T.TimestampType()

RATINGS = _schema(("seq", L), ("user_id", L), ("film_id", L), ("rating", I), ("epoch_s", L))
FILMS = _schema(
    ("film_id", L), ("title", S), ("release_date", S), ("video_release_date", S), ("url", S),
    *[(g, I) for g in GENRES],
)
VIEWERS = _schema(("user_id", L), ("age", I), ("gender", S), ("occupation", S), ("zip_code", S))
AUDIO_CHUNKS = _schema(("topic", S), ("partition", I), ("offset", L), ("key", S), ("value", B), ("broker_ts", TS))
TRANSCRIPTS = _schema(("topic", S), ("partition", I), ("offset", L), ("key", S), ("value", S), ("broker_ts", TS))
RECEIPT_LOGS = _schema(("message", S), ("timestamp", TS), ("level", S))
PASSENGERS = _schema(
    ("passenger_id", L), ("name", S), ("sex", S), ("age", D), ("pclass", I), ("survived", I),
    ("fare", D), ("embarked", S),
)
SIGHTINGS = _schema(
    ("sighting_id", L), ("date_time", S), ("city", S), ("state", S), ("country", S), ("shape", S),
    ("duration_seconds", D), ("duration_text", S), ("comments", S), ("date_posted", S),
    ("latitude", D), ("longitude", D),
)
CHARACTERS = _schema(*[(c, S) for c in (
    "name", "height", "mass", "hair_color", "skin_color", "eye_color", "birth_year", "gender",
    "homeworld", "species")])
SPECIES = _schema(*[(c, S) for c in (
    "name", "classification", "designation", "average_height", "skin_colors", "hair_colors",
    "eye_colors", "average_lifespan", "language", "homeworld")])
PLANETS = _schema(*[(c, S) for c in (
    "name", "rotation_period", "orbital_period", "diameter", "climate", "gravity", "terrain",
    "surface_water", "population")])
STARSHIPS = _schema(*[(c, S) for c in (
    "name", "model", "manufacturer", "cost_in_credits", "length", "max_atmosphering_speed", "crew",
    "passengers", "cargo_capacity", "consumables", "hyperdrive_rating", "mglt", "starship_class")])
DOCUMENTS = _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))
PAGES = _schema(("page_id", L), ("url", S), ("html", S))
CUSTOMER = _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S))
ORDERS = _schema(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D), ("o_orderpriority", S),
)
PART = _schema(
    ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I), ("p_retailprice", D),
)
SPEECH_CAPTIONS = _schema(("caption_id", L), ("topic", S), ("partition", I), ("first_offset", L), ("last_offset", L), ("caption", S))
SENTIMENT_WORDS = _schema(("word", S), ("weight", I))

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS, "films": FILMS, "viewers": VIEWERS, "audio_chunks": AUDIO_CHUNKS,
    "transcripts": TRANSCRIPTS, "receipt_logs": RECEIPT_LOGS, "passengers": PASSENGERS,
    "sightings": SIGHTINGS, "characters": CHARACTERS, "species": SPECIES, "planets": PLANETS,
    "starships": STARSHIPS, "documents": DOCUMENTS, "pages": PAGES, "customer": CUSTOMER,
    "orders": ORDERS, "part": PART, "sentiment_words": SENTIMENT_WORDS,
    "speech_chunks": AUDIO_CHUNKS, "speech_captions": SPEECH_CAPTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Several tables with their declared schemas, in the given order."""
    return [read_table(spark, data_dir, n) for n in names]
