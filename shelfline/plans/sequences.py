"""Jobs over the rating feed: liked sequences, transition graph and walks.

Every function takes ``(spark, data_dir)``, reads the raw tables it needs
from ``data_dir`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import graph, prepare, sequences
from shelfline.plans.common_sql import (
    BOOK_RATINGS,
    LIKED_LINES,
    RATED_LINES,
    TRANSITION_COUNTS,
    with_ctes,
)
from shelfline.runtime import materialize
from shelfline.sources.raw import read_raw

RATING_ORDER = ("rating", "item", "line_no")
TEXT_ORDER = ("rating_text", "item", "line_no")
TIME_ORDER = ("timestamp", "item", "book_ratings_id")


def _liked(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.liked_lines(read_raw(spark, data_dir, "raw_ratings"))


def _liked_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    book_ratings = prepare.attach_timestamps(
        read_raw(spark, data_dir, "raw_ratings"), read_raw(spark, data_dir, "raw_context")
    )
    return sequences.liked_lines_by_time(book_ratings)


def positive_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rating lines with a valid rating of 6 to 10."""
    return sequences.positive_filter(read_raw(spark, data_dir, "raw_ratings"))


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 0-10 ratings with their good (>= 6) or bad label."""
    return sequences.binary_labels(read_raw(spark, data_dir, "raw_ratings"))


def user_item_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's liked books by ascending rating, ties by item then line."""
    return sequences.user_item_sequences(_liked(spark, data_dir), RATING_ORDER)


def user_item_sequences_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked sequences ordered by the rating compared as text ("10" < "6")."""
    return sequences.user_item_sequences(_liked(spark, data_dir), TEXT_ORDER)


def user_item_sequences_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked sequences ordered by the timestamp attached to each rating."""
    return sequences.user_item_sequences(_liked_by_time(spark, data_dir), TIME_ORDER)


def sequence_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's liked sequence as one space-separated corpus line."""
    return sequences.sequence_text(user_item_sequences(spark, data_dir))


def adjacent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive (previous, next) pairs of every reader's liked sequence."""
    return sequences.adjacent_pairs(_liked(spark, data_dir), RATING_ORDER)


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each book directly follows another over all readers."""
    pairs = sequences.adjacent_pairs(_liked(spark, data_dir), RATING_ORDER, with_seq_pos=False)
    return graph.transition_counts(pairs)


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each book, the books that come next in liked sequences and how likely."""
    return graph.transition_probabilities(transition_counts(spark, data_dir))


def next_item_transitions_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transition graph when sequences follow rating time."""
    pairs = sequences.adjacent_pairs(_liked_by_time(spark, data_dir), TIME_ORDER, with_seq_pos=False)
    return graph.transition_probabilities(graph.transition_counts(pairs))


def start_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of starting a walk at each book, by its outgoing pairs."""
    return graph.start_distribution(transition_counts(spark, data_dir))


def random_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """20,000 weighted walks of at most 10 books with repeatable hashed draws."""
    return graph.random_walks(transition_counts(spark, data_dir))


def walk_transition_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the sampled walks follow the transition graph.

    One row per graph edge: its transition probability, the number of walk
    steps that took it, and its share of all walk steps leaving the same
    book (0.0 when none did). Shares approach the probabilities as the
    number of walks grows; a step that is not an edge would be a sampler
    fault and cannot appear here.
    """
    counts = materialize(transition_counts(spark, data_dir))
    probs = graph.transition_probabilities(counts)
    walks = graph.random_walks(counts)
    steps = sequences.array_adjacent_pairs(walks.withColumnRenamed("walk_id", "user_id"))
    taken = steps.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("walk_steps"))
    leaving = taken.groupBy("src").agg(F.sum("walk_steps").alias("_out"))
    observed = taken.join(leaving, "src").select(
        "src", "dst", "walk_steps", (F.col("walk_steps") / F.col("_out")).alias("observed_share")
    )
    return probs.join(observed, ["src", "dst"], "left").select(
        "src",
        "dst",
        "prob",
        F.coalesce("walk_steps", F.lit(0)).cast("bigint").alias("walk_steps"),
        F.coalesce("observed_share", F.lit(0.0)).alias("observed_share"),
    )


def walk_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books occurring at least five times over all walks."""
    return graph.item_occurrences(random_walks(spark, data_dir))


def item2vec_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books occurring at least five times in the liked-sequence corpus.

    An item's occurrences over all sequences equal its number of liked lines,
    so this counts lines directly instead of building the lists.
    """
    return (
        _liked(spark, data_dir)
        .groupBy(F.col("item").alias("isbn"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 5)
    )


# Reference SQL (DuckDB) for the exact jobs of this module.

POSITIVE_FILTER_SQL = with_ctes(
    RATED_LINES, "SELECT line_no, user_id, isbn, rating FROM rated WHERE rating >= 6"
)

BINARY_LABEL_SQL = with_ctes(
    RATED_LINES,
    "SELECT line_no, rating, CASE WHEN rating >= 6 THEN 1.0 ELSE 0.0 END AS label "
    "FROM rated WHERE rating IS NOT NULL",
)

USER_ITEM_SEQUENCES_SQL = with_ctes(
    LIKED_LINES,
    "SELECT user_id, list(item ORDER BY rating, item, line_no) AS items, "
    "CAST(count(*) AS INTEGER) AS n_items FROM liked GROUP BY user_id",
)

USER_ITEM_SEQUENCES_TEXT_ORDER_SQL = with_ctes(
    LIKED_LINES,
    "SELECT user_id, list(item ORDER BY rating_text, item, line_no) AS items, "
    "CAST(count(*) AS INTEGER) AS n_items FROM liked GROUP BY user_id",
)

USER_ITEM_SEQUENCES_BY_TIME_SQL = with_ctes(
    BOOK_RATINGS
    + """, liked_t AS (
  SELECT user_id, isbn AS item, "timestamp", book_ratings_id FROM book_ratings
  WHERE book_rating >= 6 AND user_id IS NOT NULL AND trim(isbn) <> '' AND "timestamp" IS NOT NULL
)""",
    'SELECT user_id, list(item ORDER BY "timestamp", item, book_ratings_id) AS items, '
    "CAST(count(*) AS INTEGER) AS n_items FROM liked_t GROUP BY user_id",
)

SEQUENCE_TEXT_SQL = with_ctes(
    LIKED_LINES,
    "SELECT user_id, string_agg(item, ' ' ORDER BY rating, item, line_no) AS items_text "
    "FROM liked GROUP BY user_id",
)

ADJACENT_PAIRS_SQL = with_ctes(
    LIKED_LINES
    + """, seq AS (
  SELECT user_id, item,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating, item, line_no) AS INTEGER) AS seq_pos,
         lead(item) OVER (PARTITION BY user_id ORDER BY rating, item, line_no) AS dst
  FROM liked
)""",
    "SELECT user_id, seq_pos, item AS src, dst FROM seq WHERE dst IS NOT NULL",
)

TRANSITION_COUNTS_SQL = with_ctes(TRANSITION_COUNTS, "SELECT src, dst, pair_count FROM counts")

NEXT_ITEM_TRANSITIONS_SQL = with_ctes(
    TRANSITION_COUNTS,
    "SELECT src, dst, pair_count, "
    "CAST(pair_count AS DOUBLE) / CAST(sum(pair_count) OVER (PARTITION BY src) AS DOUBLE) AS prob "
    "FROM counts",
)

NEXT_ITEM_TRANSITIONS_BY_TIME_SQL = with_ctes(
    BOOK_RATINGS
    + """, liked_t AS (
  SELECT user_id, isbn AS item, "timestamp", book_ratings_id FROM book_ratings
  WHERE book_rating >= 6 AND user_id IS NOT NULL AND trim(isbn) <> '' AND "timestamp" IS NOT NULL
), pairs AS (
  SELECT item AS src,
         lead(item) OVER (PARTITION BY user_id ORDER BY "timestamp", item, book_ratings_id) AS dst
  FROM liked_t
), counts AS (
  SELECT src, dst, count(*) AS pair_count FROM pairs WHERE dst IS NOT NULL GROUP BY src, dst
)""",
    "SELECT src, dst, pair_count, "
    "CAST(pair_count AS DOUBLE) / CAST(sum(pair_count) OVER (PARTITION BY src) AS DOUBLE) AS prob "
    "FROM counts",
)

START_DISTRIBUTION_SQL = with_ctes(
    TRANSITION_COUNTS,
    "SELECT src AS item, CAST(sum(pair_count) AS BIGINT) AS out_count, "
    "CAST(sum(pair_count) AS DOUBLE) / CAST((SELECT sum(pair_count) FROM counts) AS DOUBLE) AS prob "
    "FROM counts GROUP BY src",
)

RANDOM_WALKS_SQL = with_ctes(
    TRANSITION_COUNTS
    + """, occ AS (
  SELECT src, dst FROM counts, range(pair_count)
), slots AS MATERIALIZED (
  SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY dst) - 1 AS slot,
         row_number() OVER (ORDER BY src, dst) - 1 AS global_slot
  FROM occ
), degrees AS MATERIALIZED (
  SELECT src, count(*) AS out_count FROM slots GROUP BY src
), starts AS MATERIALIZED (
  SELECT walk_id, CAST('0x' || substr(md5(concat_ws(':', 42, walk_id, 0)), 1, 15) AS BIGINT)
                  % (SELECT count(*) FROM slots) AS global_slot
  FROM range(20000) t(walk_id)
), walks AS (
  SELECT * FROM (
    WITH RECURSIVE w(walk_id, step, src, items) AS (
      SELECT walk_id, 1, src, [src] FROM starts JOIN slots USING (global_slot)
      UNION ALL
      SELECT walk_id, step + 1, dst, list_append(items, dst)
      FROM (SELECT w.*, CAST('0x' || substr(md5(concat_ws(':', 42, walk_id, step)), 1, 15) AS BIGINT)
                        % out_count AS slot
            FROM w JOIN degrees USING (src) WHERE step < 10) draws
      JOIN slots USING (src, slot)
    )
    SELECT * FROM w
  )
)""",
    "SELECT walk_id, arg_max(items, step) AS items, CAST(max(step) AS INTEGER) AS n_items "
    "FROM walks GROUP BY walk_id",
)

ITEM2VEC_VOCABULARY_SQL = with_ctes(
    LIKED_LINES,
    "SELECT item AS isbn, count(*) AS occurrences FROM liked GROUP BY item HAVING count(*) >= 5",
)

WALK_VOCABULARY_SQL = with_ctes(
    RANDOM_WALKS_SQL.strip()[len("WITH "):].rsplit("SELECT walk_id, arg_max", 1)[0].rstrip()
    + """, final AS (
  SELECT walk_id, arg_max(items, step) AS items FROM walks GROUP BY walk_id
)""",
    "SELECT isbn, count(*) AS occurrences FROM (SELECT unnest(items) AS isbn FROM final) "
    "GROUP BY isbn HAVING count(*) >= 5",
)

WALK_TRANSITION_FIDELITY_SQL = with_ctes(
    RANDOM_WALKS_SQL.strip()[len("WITH "):].rsplit("SELECT walk_id, arg_max", 1)[0].rstrip()
    + """, final AS (
  SELECT walk_id, arg_max(items, step) AS items FROM walks GROUP BY walk_id
), steps AS (
  SELECT items[i] AS src, items[i + 1] AS dst FROM final, range(1, len(items)) t(i)
), taken AS (
  SELECT src, dst, count(*) AS walk_steps FROM steps GROUP BY src, dst
), shares AS (
  SELECT src, dst, walk_steps,
         CAST(walk_steps AS DOUBLE) / CAST(sum(walk_steps) OVER (PARTITION BY src) AS DOUBLE) AS observed_share
  FROM taken
), probs AS (
  SELECT src, dst, CAST(pair_count AS DOUBLE) / CAST(sum(pair_count) OVER (PARTITION BY src) AS DOUBLE) AS prob
  FROM counts
)""",
    "SELECT p.src, p.dst, p.prob, CAST(coalesce(s.walk_steps, 0) AS BIGINT) AS walk_steps, "
    "coalesce(s.observed_share, 0.0) AS observed_share FROM probs p LEFT JOIN shares s USING (src, dst)",
)
