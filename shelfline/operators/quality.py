"""Data-quality reports over the raw exports.

* ``orphan_ratings``       -- lines the sample join would drop, and why.
* ``duplicate_keys``       -- keys held by several rows (they multiply joins).
* ``ratings_quality``      -- counts of feed problems by kind.

Counts are grouped aggregates (partial aggregation on the map side) and key
lookups are joins against distinct key tables, never collected lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.cleaning import is_isbn10, isbn_clean, rating_value
from shelfline.operators.prepare import distinct_lines


def orphan_ratings(raw_ratings: DataFrame, raw_users: DataFrame, raw_books: DataFrame) -> DataFrame:
    """Distinct lines whose reader or book (exact ISBN text) is unknown."""
    known_users = raw_users.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    known_books = raw_books.select("isbn").distinct().withColumn("_book_known", F.lit(True))
    lines = distinct_lines(raw_ratings.select("line_no", "user_id", "isbn"))
    flagged = lines.join(known_users, "user_id", "left").join(known_books, "isbn", "left")
    return flagged.select(
        "line_no",
        "user_id",
        "isbn",
        F.col("_user_known").isNull().alias("missing_user"),
        F.col("_book_known").isNull().alias("missing_book"),
    ).where(F.col("missing_user") | F.col("missing_book"))


def duplicate_keys(df: DataFrame, key: str, source_table: str) -> DataFrame:
    """Keys held by two or more rows, with row and distinct-row counts.

    Identical rows are collapsed first, then counted per key, so copies of
    a row are summed on the map side instead of shuffled one by one.
    """
    cols = df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
        )
        .where(F.col("n_rows") >= 2)
        .select(F.lit(source_table).alias("source_table"), "key_value", "n_rows", "n_distinct_rows")
    )


def ratings_quality(raw_ratings: DataFrame, raw_users: DataFrame, raw_books: DataFrame) -> DataFrame:
    """One row per check with its count, as one lazy plan.

    Distinct lines are built once with their number of deliveries, so raw and
    distinct counts come from the same grouped pass; key lookups are joins
    against distinct key tables.
    """
    per_line = raw_ratings.groupBy("line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("user_id").alias("user_id"),
        F.first("isbn").alias("isbn"),
        F.first("book_rating").alias("book_rating"),
    )
    lines = per_line.select(
        "line_no",
        "copies",
        "user_id",
        isbn_clean("isbn").alias("isbn_clean"),
        rating_value("book_rating").alias("rating"),
    )
    known_users = raw_users.select("user_id").distinct().withColumn("_user_known", F.lit(1))
    known_books = (
        raw_books.select(isbn_clean("isbn").alias("isbn_clean"))
        .distinct()
        .withColumn("_book_known", F.lit(1))
    )
    flagged = lines.join(known_users, "user_id", "left").join(known_books, "isbn_clean", "left")
    checks = flagged.agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(~is_isbn10("isbn_clean")).alias("bad_isbn"),
        F.count_if(F.col("rating").isNull()).alias("bad_rating"),
        F.count_if(F.col("rating") == 0).alias("zero_rating"),
        F.count_if(F.col("user_id").isNotNull() & F.col("_user_known").isNull()).alias("orphan_user"),
        F.count_if(F.col("_book_known").isNull()).alias("orphan_book"),
    )
    names = [
        "lines",
        "distinct_lines",
        "redelivered",
        "null_user",
        "bad_isbn",
        "bad_rating",
        "zero_rating",
        "orphan_user",
        "orphan_book",
    ]
    values = checks.withColumn("redelivered", F.col("lines") - F.col("distinct_lines"))
    stacked = values.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("n"))
                    for n in names
                ]
            )
        ).alias("c")
    ).select("c.check_name", "c.n")
    re_rated = (
        lines.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "isbn_clean")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") >= 2).cast("bigint").alias("n"))
        .select(F.lit("re_rated_pairs").alias("check_name"), "n")
    )
    return stacked.unionByName(re_rated)
