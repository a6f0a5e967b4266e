"""Jobs that conform the raw exports, build training samples and check quality.

Jobs that own a table write it to its own folder under the job's output
folder (``output_dir``, or a fresh folder under the session's work root) and
return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import prepare, quality
from shelfline.plans.common_sql import RATED_LINES, SAMPLES, USERS_BOOKS, BOOK_RATINGS, with_ctes
from shelfline.runtime import new_output_dir
from shelfline.sources.files import write_and_read, write_csv
from shelfline.sources.raw import read_csv_export, read_raw

SAMPLES_SCHEMA = (
    "book_ratings_id BIGINT, user_id BIGINT, location STRING, age INT, book_id BIGINT, "
    "isbn STRING, book_title STRING, book_author STRING, year_of_publication INT, "
    "publisher STRING, book_rating INT, timestamp BIGINT"
)


def _out(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return output_dir or new_output_dir(spark, name)


def conform_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed users table, written to ``<out>/users`` (replacing earlier output)."""
    users = prepare.conform_users(read_raw(spark, data_dir, "raw_users"))
    return write_and_read(users, _out(spark, "conform_users", output_dir) + "/users")


def conform_books(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed books table with dense book_id, written to ``<out>/books``."""
    books = prepare.conform_books(read_raw(spark, data_dir, "raw_books"))
    return write_and_read(books, _out(spark, "conform_books", output_dir) + "/books")


def attach_rating_timestamps(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """book_ratings: rating line n paired with donor line n's timestamp."""
    book_ratings = prepare.attach_timestamps(
        read_raw(spark, data_dir, "raw_ratings"), read_raw(spark, data_dir, "raw_context")
    )
    return write_and_read(
        book_ratings, _out(spark, "attach_rating_timestamps", output_dir) + "/book_ratings"
    )


def samples_table(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Conform users, books and ratings into folders, join them, and store the samples."""
    users = conform_users(spark, data_dir, output_dir)
    books = conform_books(spark, data_dir, output_dir)
    ratings = attach_rating_timestamps(spark, data_dir, output_dir)
    return write_and_read(prepare.training_samples(ratings, users, books), output_dir + "/samples_table")


def build_training_samples(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ratings joined with their reader and book: the 12-column samples table.

    Written twice: ``<out>/samples_table`` (Parquet) for other jobs, and
    ``<out>/samples``, comma-delimited text with a header, for other tools.
    """
    out = _out(spark, "build_training_samples", output_dir)
    samples = samples_table(spark, data_dir, out)
    write_csv(samples, out + "/samples")
    return samples


def samples_from_csv(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """Training samples from CSV exports, one folder per raw table in ``csv_dir``.

    Writes ``users``, ``books``, ``book_ratings`` and ``samples_table`` under the
    output folder. Files are those of ``write_csv_export``; their order is free.
    """
    out = _out(spark, "samples_from_csv", output_dir)
    export = lambda name: read_csv_export(spark, f"{csv_dir}/{name}", name)
    users = write_and_read(prepare.conform_users(export("raw_users")), out + "/users")
    books = write_and_read(prepare.conform_books(export("raw_books")), out + "/books")
    ratings = write_and_read(
        prepare.attach_timestamps(export("raw_ratings"), export("raw_context")), out + "/book_ratings"
    )
    return write_and_read(prepare.training_samples(ratings, users, books), out + "/samples_table")


def validate_ratings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every distinct line; clean rows and quarantined lines go to tables."""
    out = _out(spark, "validate_ratings", output_dir)
    checked = write_and_read(
        prepare.validate_ratings(read_raw(spark, data_dir, "raw_ratings")), out + "/checked"
    )
    checked.where(F.col("status") == "ok").select(
        "line_no", "user_id", "isbn_clean", "rating"
    ).write.mode("overwrite").parquet(out + "/clean_ratings")
    checked.where(F.col("status") != "ok").select(
        "line_no",
        "user_id",
        F.col("raw_isbn").alias("isbn"),
        F.col("raw_book_rating").alias("book_rating"),
        "reason",
    ).write.mode("overwrite").parquet(out + "/quarantined_ratings")
    return checked.select("line_no", "status", "reason", "user_id", "isbn_clean", "rating")


def validate_books(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check each catalogue row; quarantined rows go to their own table."""
    out = _out(spark, "validate_books", output_dir)
    checked = write_and_read(
        prepare.validate_books(read_raw(spark, data_dir, "raw_books")), out + "/checked"
    )
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(
        out + "/quarantined_books"
    )
    return checked.select("isbn", "isbn_clean", "year", "status", "reason")


def dedupe_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned ISBN with its row and variant counts."""
    return prepare.dedupe_books(read_raw(spark, data_dir, "raw_books"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines the sample join drops: unknown reader or book."""
    return quality.orphan_ratings(
        read_raw(spark, data_dir, "raw_ratings"),
        read_raw(spark, data_dir, "raw_users"),
        read_raw(spark, data_dir, "raw_books"),
    )


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader and book keys held by several rows."""
    users = quality.duplicate_keys(read_raw(spark, data_dir, "raw_users"), "user_id", "raw_users")
    books = quality.duplicate_keys(read_raw(spark, data_dir, "raw_books"), "isbn", "raw_books")
    return users.unionByName(books)


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rating-feed problems by kind."""
    return quality.ratings_quality(
        read_raw(spark, data_dir, "raw_ratings"),
        read_raw(spark, data_dir, "raw_users"),
        read_raw(spark, data_dir, "raw_books"),
    )


# Reference SQL (DuckDB) for the exact jobs of this module.

CONFORM_USERS_SQL = with_ctes(USERS_BOOKS, "SELECT user_id, location, age FROM users")

CONFORM_BOOKS_SQL = with_ctes(
    USERS_BOOKS,
    "SELECT CAST(book_id AS BIGINT) AS book_id, isbn, book_title, book_author, year_of_publication, "
    "publisher, image_url_s, image_url_m, image_url_l FROM books",
)

ATTACH_RATING_TIMESTAMPS_SQL = with_ctes(
    BOOK_RATINGS,
    'SELECT CAST(book_ratings_id AS BIGINT) AS book_ratings_id, user_id, isbn, book_rating, "timestamp" '
    "FROM book_ratings",
)

BUILD_TRAINING_SAMPLES_SQL = with_ctes(
    SAMPLES,
    "SELECT CAST(book_ratings_id AS BIGINT) AS book_ratings_id, user_id, location, age, "
    "CAST(book_id AS BIGINT) AS book_id, isbn, book_title, book_author, year_of_publication, "
    'publisher, book_rating, "timestamp" FROM samples',
)

_VALIDATED_LINES = RATED_LINES + """, checked AS (
  SELECT line_no, user_id, upper(trim(isbn)) AS isbn_clean, rating,
         CASE WHEN user_id IS NULL THEN 'null_user'
              WHEN NOT regexp_matches(upper(trim(isbn)), '^[0-9]{9}[0-9X]$') THEN 'bad_isbn'
              WHEN rating IS NULL THEN 'bad_rating' END AS reason
  FROM rated
)"""

VALIDATE_RATINGS_SQL = with_ctes(
    _VALIDATED_LINES,
    "SELECT line_no, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason, "
    "user_id, isbn_clean, CASE WHEN reason IS NULL THEN rating END AS rating FROM checked",
)

VALIDATE_BOOKS_SQL = """
WITH b AS (
  SELECT isbn, upper(trim(isbn)) AS isbn_clean, year_of_publication,
         CASE WHEN regexp_matches(trim(year_of_publication), '^[0-9]+$')
              THEN TRY_CAST(trim(year_of_publication) AS INTEGER) END AS year
  FROM raw_books
), r AS (
  SELECT *, CASE WHEN NOT regexp_matches(isbn_clean, '^[0-9]{9}[0-9X]$') THEN 'bad_isbn'
                 WHEN year_of_publication IS NOT NULL AND year IS NULL THEN 'bad_year' END AS reason
  FROM b
)
SELECT isbn, isbn_clean, year, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status,
       reason FROM r
"""

DEDUPE_BOOKS_SQL = """
WITH c AS (
  SELECT *, upper(trim(isbn)) AS isbn_clean FROM raw_books
  WHERE regexp_matches(upper(trim(isbn)), '^[0-9]{9}[0-9X]$')
), v AS (
  SELECT isbn_clean, count(*) AS n_rows FROM c GROUP BY isbn_clean
), d AS (
  SELECT isbn_clean, count(*) AS n_variants FROM (
    SELECT DISTINCT isbn_clean, isbn, book_title, book_author, year_of_publication, publisher,
           image_url_s, image_url_m, image_url_l FROM c) GROUP BY isbn_clean
), p AS (
  SELECT isbn_clean, book_title, publisher FROM (
    SELECT isbn_clean, book_title, publisher,
           row_number() OVER (PARTITION BY isbn_clean
                              ORDER BY book_title NULLS FIRST, publisher NULLS FIRST) AS rn
    FROM c) WHERE rn = 1
)
SELECT v.isbn_clean AS isbn, v.n_rows, d.n_variants, p.book_title, p.publisher
FROM v JOIN d USING (isbn_clean) JOIN p USING (isbn_clean)
"""

ORPHAN_RATINGS_SQL = """
WITH lines AS (SELECT DISTINCT line_no, user_id, isbn FROM raw_ratings)
SELECT line_no, user_id, isbn,
       user_id IS NULL OR user_id NOT IN (SELECT user_id FROM raw_users) AS missing_user,
       isbn NOT IN (SELECT isbn FROM raw_books) AS missing_book
FROM lines
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM raw_users)
   OR isbn NOT IN (SELECT isbn FROM raw_books)
"""

DUPLICATE_KEYS_REPORT_SQL = """
WITH u AS (
  SELECT CAST(user_id AS VARCHAR) AS key_value, count(*) AS n_rows,
         count(DISTINCT (user_id, location, age)) AS n_distinct_rows
  FROM raw_users GROUP BY user_id HAVING count(*) >= 2
), b AS (
  SELECT isbn AS key_value, count(*) AS n_rows,
         count(DISTINCT (isbn, book_title, book_author, year_of_publication, publisher,
                         image_url_s, image_url_m, image_url_l)) AS n_distinct_rows
  FROM raw_books GROUP BY isbn HAVING count(*) >= 2
)
SELECT 'raw_users' AS source_table, key_value, n_rows, n_distinct_rows FROM u
UNION ALL
SELECT 'raw_books' AS source_table, key_value, n_rows, n_distinct_rows FROM b
"""

RATINGS_QUALITY_REPORT_SQL = with_ctes(
    RATED_LINES
    + """, cl AS (
  SELECT line_no, user_id, upper(trim(isbn)) AS isbn_clean, rating FROM rated
), ub AS (SELECT DISTINCT upper(trim(isbn)) AS isbn_clean FROM raw_books)""",
    """
SELECT 'lines' AS check_name, (SELECT count(*) FROM raw_ratings) AS n
UNION ALL SELECT 'distinct_lines', (SELECT count(DISTINCT line_no) FROM raw_ratings)
UNION ALL SELECT 'redelivered', (SELECT count(*) - count(DISTINCT line_no) FROM raw_ratings)
UNION ALL SELECT 'null_user', (SELECT count(*) FROM cl WHERE user_id IS NULL)
UNION ALL SELECT 'bad_isbn', (SELECT count(*) FROM cl WHERE NOT regexp_matches(isbn_clean, '^[0-9]{9}[0-9X]$'))
UNION ALL SELECT 'bad_rating', (SELECT count(*) FROM cl WHERE rating IS NULL)
UNION ALL SELECT 'zero_rating', (SELECT count(*) FROM cl WHERE rating = 0)
UNION ALL SELECT 'orphan_user', (SELECT count(*) FROM cl WHERE user_id IS NOT NULL
                                   AND user_id NOT IN (SELECT user_id FROM raw_users))
UNION ALL SELECT 'orphan_book', (SELECT count(*) FROM cl WHERE isbn_clean NOT IN (SELECT isbn_clean FROM ub))
UNION ALL SELECT 're_rated_pairs', (SELECT count(*) FROM (SELECT user_id, isbn_clean FROM cl
                                   WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2))
""",
)
