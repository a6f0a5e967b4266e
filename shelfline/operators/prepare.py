"""Conform raw exports into typed tables and join them into training samples.

* ``distinct_lines``       -- one row per feed line (re-deliveries are copies).
* ``conform_users``        -- typed reader table (user_id, location, age).
* ``conform_books``        -- typed catalogue with a dense surrogate ``book_id``.
* ``attach_timestamps``    -- pair rating line n with donor log line n.
* ``training_samples``     -- ratings joined to readers and books (12 columns).
* ``validate_ratings`` / ``validate_books`` -- keep or quarantine with a reason.
* ``dedupe_books``         -- one row per cleaned ISBN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.cleaning import is_isbn10, isbn_clean, rating_value, whole_number
from shelfline.operators.ordering import dense_ids, joined_by_place
from shelfline.runtime import gathered

BOOK_COLUMNS = [
    "isbn",
    "book_title",
    "book_author",
    "year_of_publication",
    "publisher",
    "image_url_s",
    "image_url_m",
    "image_url_l",
]

SAMPLE_COLUMNS = [
    "book_ratings_id",
    "user_id",
    "location",
    "age",
    "book_id",
    "isbn",
    "book_title",
    "book_author",
    "year_of_publication",
    "publisher",
    "book_rating",
    "timestamp",
]


def distinct_lines(raw_ratings: DataFrame, key: str = "line_no", sized_by: DataFrame | None = None) -> DataFrame:
    """One row per feed line; copies of a re-delivered line are identical.

    A stream keeps only the key as state. A batch compares whole rows, which
    needs no sort: select the needed columns first. ``sized_by`` is as in ``gathered``.
    """
    if raw_ratings.isStreaming:
        return raw_ratings.dropDuplicates([key])
    return gathered(raw_ratings, key, sized_by=sized_by).distinct()


def conform_users(raw_users: DataFrame) -> DataFrame:
    """Typed users: location copied as is, age parsed from trimmed digits."""
    return raw_users.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("location"),
        whole_number("age").alias("age"),
    )


def conform_books(raw_books: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Typed books with ``book_id`` 1..N.

    Ids follow the order of all raw columns (nulls first), so reruns on the
    same rows give the same ids whatever the file layout. Exact copies stay as
    separate rows.
    """
    with_ids = dense_ids(
        raw_books.select(*BOOK_COLUMNS),
        [F.col(c).asc_nulls_first() for c in BOOK_COLUMNS],
        "book_id",
        num_partitions,
    )
    return with_ids.select(
        F.col("book_id").cast("bigint"),
        "isbn",
        "book_title",
        "book_author",
        whole_number("year_of_publication").alias("year_of_publication"),
        "publisher",
        "image_url_s",
        "image_url_m",
        "image_url_l",
    )


def attach_timestamps(
    raw_ratings: DataFrame,
    raw_context: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """book_ratings: rating line n (by line_no) takes donor log line n's timestamp.

    Both sides get dense numbers 1..N in line_no order (copies of a rating line
    count once), and equal numbers meet; surplus lines on either side drop.
    """
    ratings = raw_ratings.select("line_no", "user_id", "isbn", rating_value("book_rating").alias("book_rating"))
    donor = raw_context.select("line_no", F.col("timestamp").cast("bigint").alias("timestamp"))
    return joined_by_place(ratings, donor, "line_no", "book_ratings_id", num_partitions).select(
        "book_ratings_id", "user_id", "isbn", "book_rating", "timestamp"
    )


def training_samples(book_ratings: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """Inner-join rating rows to readers (user_id) and books (exact isbn text).

    A line matching u readers and b books gives u*b rows. Spark picks the join
    algorithm from table statistics; with adaptive execution a reader or book
    that holds a large share of the lines is split across tasks.
    """
    u = users.select("user_id", "location", "age")
    b = books.select(
        "isbn", "book_id", "book_title", "book_author", "year_of_publication", "publisher"
    )
    return book_ratings.join(u, "user_id").join(b, "isbn").select(*SAMPLE_COLUMNS)


def validate_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Check each distinct line: user, ISBN form, rating; first failure wins."""
    lines = distinct_lines(raw_ratings)
    clean = isbn_clean("isbn")
    rating = rating_value("book_rating")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(~is_isbn10(clean), F.lit("bad_isbn"))
        .when(rating.isNull(), F.lit("bad_rating"))
    )
    return lines.select(
        "line_no",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
        "user_id",
        clean.alias("isbn_clean"),
        F.when(reason.isNull(), rating).alias("rating"),
        F.col("isbn").alias("raw_isbn"),
        F.col("book_rating").alias("raw_book_rating"),
    )


def validate_books(raw_books: DataFrame) -> DataFrame:
    """Check each catalogue row's ISBN form and year text."""
    clean = isbn_clean("isbn")
    year = whole_number("year_of_publication")
    reason = F.when(~is_isbn10(clean), F.lit("bad_isbn")).when(
        F.col("year_of_publication").isNotNull() & year.isNull(), F.lit("bad_year")
    )
    return raw_books.select(
        "isbn",
        clean.alias("isbn_clean"),
        year.alias("year"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
        *[F.col(c).alias("raw_" + c) for c in BOOK_COLUMNS if c != "isbn"],
    )


def dedupe_books(raw_books: DataFrame) -> DataFrame:
    """One row per valid cleaned ISBN with row and variant counts.

    Two aggregation steps: identical rows collapse first (partial aggregation
    on the map side), so a book with a huge number of copies never reaches one
    task as raw rows. Title and publisher come from the smallest variant.
    """
    variants = (
        raw_books.select(*BOOK_COLUMNS)
        .groupBy(*BOOK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("isbn_clean", isbn_clean("isbn"))
        .where(is_isbn10("isbn_clean"))
    )
    return variants.groupBy("isbn_clean").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_variants"),
        F.min(F.struct("book_title", "publisher")).alias("pick"),
    ).select(
        F.col("isbn_clean").alias("isbn"),
        "n_rows",
        "n_variants",
        F.col("pick.book_title").alias("book_title"),
        F.col("pick.publisher").alias("publisher"),
    )
