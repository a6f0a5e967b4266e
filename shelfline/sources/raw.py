"""Explicit schemas and readers for the raw exports.

Every raw text column stays a string here; typing happens once, in the
conform and validate operators, with ``try_cast``-style parsing so that dirty
export text never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and types of the raw exports, in file order.
RAW_SCHEMAS: dict[str, str] = {
    "raw_users": "user_id BIGINT, location STRING, age STRING",
    "raw_books": (
        "isbn STRING, book_title STRING, book_author STRING, "
        "year_of_publication STRING, publisher STRING, "
        "image_url_s STRING, image_url_m STRING, image_url_l STRING"
    ),
    "raw_ratings": "line_no BIGINT, user_id BIGINT, isbn STRING, book_rating STRING",
    "raw_context": (
        "line_no BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, timestamp BIGINT"
    ),
    "raw_tagged_items": "movie_id BIGINT, title STRING, genres STRING",
}


# Backslash goes first when writing and last when reading.
EXPORT_CODES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))
EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its explicit schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_csv_export(df: DataFrame, path: str) -> None:
    """Comma-delimited text with a header that keeps every text value as it is.

    Backslash, line feed and carriage return are written as ``\\b``, ``\\n`` and
    ``\\r``, and null as ``\\N``. Each record stays on one line, so that large files
    can be split among tasks.
    """
    escaped = df
    for name, kind in df.dtypes:
        if kind == "string":
            for char, code in EXPORT_CODES:
                escaped = escaped.withColumn(name, F.replace(F.col(name), F.lit(char), F.lit(code)))
    escaped.write.options(**EXPORT_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read what ``write_csv_export`` wrote for the raw table ``name``.

    A record that doesn't fit the schema is an error, never dropped.
    """
    rows = spark.read.options(**EXPORT_OPTIONS, mode="FAILFAST").schema(RAW_SCHEMAS[name]).csv(path)
    for column, kind in rows.dtypes:
        if kind == "string":
            for char, code in reversed(EXPORT_CODES):
                rows = rows.withColumn(column, F.replace(F.col(column), F.lit(code), F.lit(char)))
    return rows


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a comma-delimited raw export with a header and an explicit schema.

    Header names are ignored in favour of the schema's names, so exports whose
    headers use other spellings (``User-ID``) read the same.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)  # quoted text may hold line breaks
        .option("escape", '"')  # and doubled quotes
        .schema(RAW_SCHEMAS[name])
        .csv(path)
    )
