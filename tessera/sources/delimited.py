"""Delimited text sources and sinks: fixed-schema reads, whitespace-separated records, lookups.

Schemas are always declared, never inferred, so a scan of any size starts without a sampling pass
and bad fields become NULL rather than changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|",
                   encoding: str = "UTF-8", header: bool = False) -> DataFrame:
    """Headerless (by default) separated text with a declared schema; quotes are ordinary characters.

    Empty fields read as NULL.
    """
    return spark.read.csv(path, schema=schema, sep=sep, encoding=encoding, quote="", header=header,
                          mode="PERMISSIVE", nullValue="")


def write_delimited(df: DataFrame, path: str, sep: str = "|", encoding: str = "UTF-8") -> None:
    """Separated text to a new ``path``: no header, no quoting, NULL and empty strings as empty fields.

    Surrounding spaces are kept (the CSV writer trims them unless told not to).
    """
    df.write.csv(path, sep=sep, encoding=encoding, quote="", header=False, nullValue="", emptyValue="",
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.text(path)


def split_whitespace(lines: DataFrame, schema: T.StructType, line: str = "value") -> DataFrame:
    """Split lines on runs of white space and convert field i to the i-th schema type, NULL on failure."""
    fields = F.split(F.regexp_replace(F.col(line), r"^\s+|\s+$", ""), r"\s+")
    return lines.select(*[F.try_element_at(fields, F.lit(i + 1)).try_cast(f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)])


def read_lookup(spark: SparkSession, path: str, sep: str = "|", id_first: bool = True,
                id_type: str = "int") -> DataFrame:
    """An (id, label) table from two-field lines; lines without exactly two fields are skipped."""
    parts = F.split(F.col("value"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    two = read_lines(spark, path).select(parts.alias("p")).where(F.size("p") == 2)
    first, second = F.col("p")[0], F.col("p")[1]
    ident, label = (first, second) if id_first else (second, first)
    return two.select(ident.try_cast(id_type).alias("id"), label.alias("label"))


def read_export(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """A CSV export with a header row. With ``schema`` the header is skipped and types are fixed;
    without it types are inferred, which costs an extra pass over the data, so large exports
    should pass a schema."""
    if schema is not None:
        return spark.read.csv(path, schema=schema, sep=sep, header=True, mode="PERMISSIVE")
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


EXPORT_TEXT = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_text_export(df: DataFrame, path: str) -> None:
    """CSV files with a header to a new ``path``; quotes are doubled, so any text can be read back."""
    df.write.csv(path, **EXPORT_TEXT)


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """Every field of such files as text, line breaks and outer white space included."""
    return spark.read.csv(path, multiLine=True, inferSchema=False, **EXPORT_TEXT)


def parse_fields(lines: DataFrame, fields: dict[int, tuple[str, str]], sep: str = r"\|",
                 line: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each line on ``sep`` and keep chosen 1-based positions, converted without failing.

    ``fields`` maps a position to (name, kind); kind is a Spark type name ('int', 'bigint',
    'double', 'string'), 'epoch_seconds' for a timestamp from seconds since the epoch, or
    'date:<pattern>' for a date text. A missing or unconvertible field is NULL.
    """
    parts = F.split(F.col(line), sep)
    cols = []
    for pos, (name, kind) in sorted(fields.items()):
        raw = F.try_element_at(parts, F.lit(pos))
        if kind == "epoch_seconds":
            value = F.timestamp_seconds(raw.try_cast("bigint"))
        elif kind.startswith("date:"):
            value = F.try_to_date(raw, kind[len("date:"):])
        elif kind == "string":
            value = raw
        else:
            value = raw.try_cast(kind)
        cols.append(value.alias(name))
    return lines.select(*keep, *cols)
