"""Table sinks and their read-back: Parquet tables, CSV samples, vector text.

Each typed table goes to its own folder with an explicit save mode. Reading a
written table back both returns the stored result and cuts the lineage of
the plan that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The CSV missing-value marker that the labelled sample loader understands.
SAMPLE_MISSING_TOKEN = "0"
RECORDS_PER_FILE = 500_000
TABLE_COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet to its own folder."""
    df.write.mode(mode).option("compression", TABLE_COMPRESSION).parquet(path)
    return path


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    write_table(df, path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Comma-delimited text with a header; text fields quoted as needed.

    Nulls are written as empty unquoted fields and empty strings as ``""``. Files
    are short, since quoted line breaks keep a reader from splitting them.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """Read what ``write_csv`` wrote; quoted text may hold line breaks.

    A null and an empty text both read as null unless ``nullValue`` is given.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def vector_lines(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """``key:v1 v2 ...`` text lines; FLOAT values are written as shortest text."""
    return df.select(
        F.col(key_col).cast("string").alias("key"),
        F.concat(
            F.col(key_col).cast("string"),
            F.lit(":"),
            F.array_join(F.transform(vector_col, lambda v: v.cast("string")), " "),
        ).alias("line"),
    )


def write_vector_text(df: DataFrame, key_col: str, vector_col: str, path: str, mode: str = "overwrite") -> str:
    """Write one ``key:v1 v2 ...`` line per row as plain text, no header."""
    vector_lines(df, key_col, vector_col).select("line").write.mode(mode).text(path)
    return path


def read_vector_text(spark: SparkSession, path: str, element_type: str = "float") -> DataFrame:
    """Read ``key:v1 v2 ...`` lines back into ``(key, embedding)`` rows.

    The key is everything before the first colon; the rest splits on spaces.
    """
    text = spark.read.text(path)
    cut = F.instr("value", ":")
    return text.select(
        F.expr("substring(value, 1, instr(value, ':') - 1)").alias("key"),
        F.transform(
            F.split(F.expr("substring(value, instr(value, ':') + 1)"), " "),
            lambda v: v.cast(element_type),
        ).alias("embedding"),
    ).where(cut > 0)
