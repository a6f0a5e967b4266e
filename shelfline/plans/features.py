"""Feature jobs: rating statistics and buckets, one-hot, tags and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.cleaning import whole_number
from shelfline.operators import features, prepare
from shelfline.plans.common_sql import RATED_LINES, SAMPLES, USERS_BOOKS, with_ctes
from shelfline.plans.prepare import build_training_samples, samples_table
from shelfline.runtime import new_output_dir
from shelfline.sources.files import write_and_read
from shelfline.sources.raw import read_raw


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.item_rating_stats(read_raw(spark, data_dir, "raw_ratings"))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: rating lines, mean and sample variance of valid ratings."""
    return _stats(spark, data_dir)


def rating_count_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's rating count scaled to [0, 1] over all books."""
    stats = _stats(spark, data_dir).select("isbn", "rating_count")
    return features.min_max_scaled(stats, "rating_count", "scaled_rating_count")


def avg_rating_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating in up to 100 equal-frequency buckets with exact splits."""
    stats = _stats(spark, data_dir).where(F.col("avg_rating").isNotNull()).select("isbn", "avg_rating")
    bucketizer = features.exact_bucketizer(stats, "avg_rating", "bucket")
    return bucketizer.transform(stats).select("isbn", "avg_rating", F.col("bucket").cast("double"))


def avg_rating_buckets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating buckets with sketched splits, for very large inputs."""
    stats = _stats(spark, data_dir).where(F.col("avg_rating").isNotNull()).select("isbn", "avg_rating")
    bucketizer = features.approx_bucketizer(stats, "avg_rating", "bucket")
    return bucketizer.transform(stats).select("isbn", "avg_rating", F.col("bucket").cast("double"))


def item_rating_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole rating-feature job: statistics, bucketed mean, scaled count.

    The feature model (bucket splits and count range) is fitted once, saved
    under ``<out>/rating_feature_model`` and applied to the statistics.
    """
    out = output_dir or new_output_dir(spark, "item_rating_features")
    stats = _stats(spark, data_dir).cache()
    model = features.rating_feature_model(stats)
    model.write().overwrite().save(out + "/rating_feature_model")
    result = features.apply_rating_features(model, stats)
    result.write.mode("overwrite").parquet(out + "/item_rating_features")
    stats.unpersist()
    return spark.read.parquet(out + "/item_rating_features")


def year_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot position of each book's publication year."""
    books = read_raw(spark, data_dir, "raw_books").select(
        "isbn", whole_number("year_of_publication").alias("year_of_publication")
    )
    return features.year_one_hot(books)


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pipe-delimited genre tag of each item."""
    return features.explode_tags(read_raw(spark, data_dir, "raw_tagged_items"))


def tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct tag's frequency index, most frequent first."""
    return features.tag_index(explode_tags(spark, data_dir))


def tag_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width of the genre multi-hot vector."""
    return tag_index(spark, data_dir).agg(
        F.coalesce(F.max("tag_index") + 1, F.lit(0)).cast("int").alias("vocabulary_size")
    )


def genre_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's genre tags as sorted distinct indexes over the tag index."""
    items = read_raw(spark, data_dir, "raw_tagged_items")
    tags = features.explode_tags(items)
    return features.multi_hot(items, tags, features.tag_index(tags))


def viewer_genre_profile(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each viewer's genre vector, summed over the items they rated, and top genres.

    The item vectors are written to ``<out>/item_genres`` and the tag index to
    ``<out>/tag_index``.
    """
    out = output_dir or new_output_dir(spark, "viewer_genre_profile")
    items = read_raw(spark, data_dir, "raw_tagged_items")
    tags = features.explode_tags(items)
    index = write_and_read(features.tag_index(tags), out + "/tag_index")
    item_tags = write_and_read(features.multi_hot(items, tags, index), out + "/item_genres")
    lines = read_raw(spark, data_dir, "raw_context").select("user_id", "movie_id")
    return features.tag_profiles(lines, item_tags, index, index.count())


def genre_vocabulary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tags indexed against the fixed 19-genre vocabulary (unknown = 19)."""
    return features.vocabulary_index(
        explode_tags(spark, data_dir), "tag", features.GENRE_VOCABULARY, "category"
    ).select("movie_id", "seq_pos", "tag", "category")


def identity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader ids and ages mapped to bounded identity categories."""
    users = prepare.conform_users(read_raw(spark, data_dir, "raw_users"))
    return users.select(
        "user_id",
        "age",
        features.identity_category("user_id", features.USER_BOUND).alias("user_category"),
        features.identity_category("age", features.AGE_BOUND).alias("age_category"),
    )


def profile_string_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of reader location, book author and publisher."""
    users = read_raw(spark, data_dir, "raw_users")
    books = read_raw(spark, data_dir, "raw_books")
    return (
        features.frequency_index(users, "location", "location")
        .unionByName(features.frequency_index(books, "book_author", "book_author"))
        .unionByName(features.frequency_index(books, "publisher", "publisher"))
    )


def sample_item_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each training sample with its book's rating bucket and scaled count."""
    out = output_dir or new_output_dir(spark, "sample_item_features")
    samples = build_training_samples(spark, data_dir, out)
    item = item_rating_features(spark, data_dir, out)
    return samples.select("book_ratings_id", "isbn").join(
        item.select("isbn", "rating_count", "avg_rating_bucket", "scaled_rating_count"), "isbn"
    ).select("book_ratings_id", "isbn", "rating_count", "avg_rating_bucket", "scaled_rating_count")


def sample_history_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each training sample with its reader's and its book's ratings before it.

    Number and mean of the earlier ratings only, so that no feature gives the
    sample's own label away, as statistics over the whole feed do.
    """
    out = output_dir or new_output_dir(spark, "sample_history_features")
    samples = samples_table(spark, data_dir, out).select("book_ratings_id", "user_id", "isbn")
    ratings = spark.read.parquet(out + "/book_ratings")
    readers = features.rating_history(ratings, "user_id", "user")
    books = features.rating_history(ratings, "isbn", "isbn")
    return samples.join(readers, "book_ratings_id").join(books, "book_ratings_id")


# Reference SQL (DuckDB) for the exact jobs of this module.

_STATS = RATED_LINES + """, sums AS (
  SELECT isbn, count(*) AS rating_count, count(rating) AS n,
         CAST(sum(rating) AS DOUBLE) AS s, CAST(sum(rating * rating) AS DOUBLE) AS ss
  FROM rated GROUP BY isbn
), stats AS (
  SELECT isbn, rating_count,
         CASE WHEN n > 0 THEN s / n END AS avg_rating,
         CASE WHEN n > 1 THEN (n * ss - s * s) / (CAST(n AS DOUBLE) * (n - 1)) END AS rating_var
  FROM sums
)"""

_BUCKETS = _STATS + """, v AS (
  SELECT avg_rating, row_number() OVER (ORDER BY avg_rating) AS rk, count(*) OVER () AS n
  FROM stats WHERE avg_rating IS NOT NULL
), splits AS (
  SELECT DISTINCT avg_rating AS split FROM v, range(1, 100) t(i)
  WHERE rk = CAST(ceil(i * n / 100.0) AS BIGINT)
), bucketed AS (
  SELECT s.isbn, s.avg_rating,
         CAST((SELECT count(*) FROM splits WHERE split <= s.avg_rating) AS DOUBLE) AS bucket
  FROM stats s WHERE s.avg_rating IS NOT NULL
), scaled AS (
  SELECT isbn, rating_count,
         CASE WHEN max(rating_count) OVER () = min(rating_count) OVER () THEN 0.5
              ELSE CAST(rating_count - min(rating_count) OVER () AS DOUBLE)
                   / CAST(max(rating_count) OVER () - min(rating_count) OVER () AS DOUBLE) END
           AS scaled_rating_count
  FROM stats
)"""

ITEM_RATING_STATS_SQL = with_ctes(_STATS, "SELECT isbn, rating_count, avg_rating, rating_var FROM stats")

RATING_COUNT_SCALED_SQL = with_ctes(_BUCKETS, "SELECT isbn, rating_count, scaled_rating_count FROM scaled")

AVG_RATING_BUCKETS_SQL = with_ctes(_BUCKETS, "SELECT isbn, avg_rating, bucket FROM bucketed")

ITEM_RATING_FEATURES_SQL = with_ctes(
    _BUCKETS,
    "SELECT s.isbn, s.rating_count, s.avg_rating, s.rating_var, b.bucket AS avg_rating_bucket, "
    "c.scaled_rating_count FROM stats s LEFT JOIN bucketed b USING (isbn) JOIN scaled c USING (isbn)",
)

_YEARS = """
years AS (
  SELECT isbn, CASE WHEN regexp_matches(trim(year_of_publication), '^[0-9]+$')
                    THEN TRY_CAST(trim(year_of_publication) AS INTEGER) END AS year_of_publication
  FROM raw_books
)"""

YEAR_ONE_HOT_SQL = with_ctes(
    _YEARS,
    "SELECT isbn, year_of_publication, "
    "CAST(coalesce((SELECT max(year_of_publication) FROM years WHERE year_of_publication >= 0) + 1, 0) AS INTEGER) "
    "AS vector_size, CASE WHEN year_of_publication >= 0 THEN year_of_publication END AS hot_index FROM years",
)

TAGS = """
tags AS (
  SELECT movie_id, CAST(t.pos AS INTEGER) AS seq_pos, t.tag
  FROM raw_tagged_items,
       LATERAL (SELECT unnest(string_split(genres, '|')) AS tag,
                       generate_subscripts(string_split(genres, '|'), 1) AS pos) t
  WHERE genres IS NOT NULL
), tag_idx AS (
  SELECT tag, count(*) AS tag_count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, tag) - 1 AS INTEGER) AS tag_index
  FROM tags GROUP BY tag
)"""

EXPLODE_TAGS_SQL = with_ctes(TAGS, "SELECT movie_id, seq_pos, tag FROM tags")

TAG_INDEX_SQL = with_ctes(TAGS, "SELECT tag, tag_count, tag_index FROM tag_idx")

TAG_VOCABULARY_SIZE_SQL = with_ctes(
    TAGS, "SELECT CAST(coalesce(max(tag_index) + 1, 0) AS INTEGER) AS vocabulary_size FROM tag_idx"
)

GENRE_MULTI_HOT_SQL = with_ctes(
    TAGS,
    "SELECT i.movie_id, CAST((SELECT count(*) FROM tag_idx) AS INTEGER) AS vector_size, "
    "coalesce((SELECT list(DISTINCT x.tag_index ORDER BY x.tag_index) FROM tags t JOIN tag_idx x USING (tag) "
    "WHERE t.movie_id = i.movie_id), []) AS tag_indexes FROM raw_tagged_items i",
)

VIEWER_GENRE_PROFILE_SQL = with_ctes(
    TAGS
    + """, item_tags AS (SELECT DISTINCT movie_id, tag, tag_index FROM tags JOIN tag_idx USING (tag)
), sums AS (
  SELECT user_id, tag, tag_index, count(*) AS n FROM raw_context JOIN item_tags USING (movie_id) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, tag_index) AS r FROM sums
), profiles AS (
  SELECT user_id, list(tag_index ORDER BY tag_index) AS tag_indexes, list(n ORDER BY tag_index) AS tag_counts,
         list(tag ORDER BY r) FILTER (WHERE r <= 5) AS top_tags
  FROM ranked GROUP BY user_id
)""",
    "SELECT user_id, CAST((SELECT count(*) FROM tag_idx) AS INTEGER) AS vector_size, "
    "coalesce(tag_indexes, []) AS tag_indexes, coalesce(tag_counts, []) AS tag_counts, "
    "coalesce(top_tags, []) AS top_tags "
    "FROM (SELECT DISTINCT user_id FROM raw_context) LEFT JOIN profiles USING (user_id)",
)

GENRE_VOCABULARY_INDEX_SQL = with_ctes(
    TAGS,
    "SELECT movie_id, seq_pos, tag, CAST(coalesce(list_position(['Film-Noir', 'Action', 'Adventure', "
    "'Horror', 'Romance', 'War', 'Comedy', 'Western', 'Documentary', 'Sci-Fi', 'Drama', 'Thriller', "
    "'Crime', 'Fantasy', 'Animation', 'IMAX', 'Mystery', 'Children', 'Musical'], tag) - 1, 19) AS INTEGER) "
    "AS category FROM tags",
)

IDENTITY_CATEGORY_SQL = with_ctes(
    USERS_BOOKS,
    "SELECT user_id, age, CAST(CASE WHEN user_id >= 0 AND user_id < 300000 THEN user_id ELSE 300000 END "
    "AS INTEGER) AS user_category, CAST(CASE WHEN age >= 0 AND age < 1000 THEN age ELSE 1000 END AS INTEGER) "
    "AS age_category FROM users",
)

PROFILE_STRING_INDEXES_SQL = """
WITH v AS (
  SELECT 'location' AS field, location AS value FROM raw_users WHERE location IS NOT NULL
  UNION ALL SELECT 'book_author', book_author FROM raw_books WHERE book_author IS NOT NULL
  UNION ALL SELECT 'publisher', publisher FROM raw_books WHERE publisher IS NOT NULL
)
SELECT field, value, count(*) AS value_count,
       CAST(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS value_index
FROM v GROUP BY field, value
"""

SAMPLE_ITEM_FEATURES_SQL = with_ctes(
    SAMPLES + "," + _BUCKETS[len(RATED_LINES):].lstrip(", "),
    "SELECT sm.book_ratings_id, sm.isbn, s.rating_count, b.bucket AS avg_rating_bucket, "
    "c.scaled_rating_count FROM samples sm JOIN stats s USING (isbn) LEFT JOIN bucketed b USING (isbn) "
    "JOIN scaled c USING (isbn)",
)

SAMPLE_HISTORY_FEATURES_SQL = with_ctes(
    SAMPLES
    + """, history AS (
  SELECT book_ratings_id, count(*) OVER reader - 1 AS user_count,
         avg(book_rating) OVER (reader ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS user_avg,
         count(*) OVER book - 1 AS isbn_count,
         avg(book_rating) OVER (book ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS isbn_avg
  FROM book_ratings
  WINDOW reader AS (PARTITION BY user_id ORDER BY book_ratings_id),
         book AS (PARTITION BY isbn ORDER BY book_ratings_id)
)""",
    "SELECT CAST(book_ratings_id AS BIGINT) AS book_ratings_id, user_id, isbn, user_count, user_avg, isbn_count, isbn_avg "
    "FROM samples JOIN history USING (book_ratings_id)",
)
