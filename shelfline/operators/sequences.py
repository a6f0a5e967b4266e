"""Liked-item sequences per reader and the adjacent pairs cut from them.

Two forms are offered:

* the array form (``user_item_sequences``), one row per reader with the sorted
  items, which is what the embedding trainer consumes; and
* the row form (``adjacent_pairs``), which never builds a reader's list. It
  orders the liked lines globally by (reader, order keys, item, line) with
  range partitioning and pairs each line with the next one (a global lead),
  so a bulk account holding a large share of all lines is spread over many
  tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.cleaning import GOOD_RATING, has_text, rating_value, strip
from shelfline.operators.ordering import with_next
from shelfline.operators.prepare import distinct_lines


def rated_lines(raw_ratings: DataFrame, keep=None, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Distinct feed lines with the parsed rating (null when invalid).

    ``keep`` is an optional condition on the parsed lines. Copies of a line
    are identical in every column, so filtering before removing copies gives
    the same rows while shuffling only the lines that survive the filter.
    ``columns`` are those that the caller needs, ``line_no`` among them.
    """
    lines = raw_ratings.withColumn("rating", rating_value("book_rating"))
    if keep is not None:
        lines = lines.where(keep)
    return distinct_lines(lines.select(*columns), sized_by=raw_ratings)


def positive_filter(raw_ratings: DataFrame, threshold: int = GOOD_RATING) -> DataFrame:
    """Distinct lines whose valid rating is at least ``threshold``."""
    return rated_lines(raw_ratings, F.col("rating") >= F.lit(threshold)).select(
        "line_no", "user_id", "isbn", "rating"
    )


def binary_labels(raw_ratings: DataFrame, threshold: int = GOOD_RATING) -> DataFrame:
    """Distinct lines with a valid rating and its good/bad label."""
    return rated_lines(raw_ratings, F.col("rating").isNotNull(), ["line_no", "rating"]).select(
        "line_no",
        "rating",
        (F.col("rating") >= F.lit(threshold)).cast("double").alias("label"),
    )


def liked_lines(raw_ratings: DataFrame, threshold: int = GOOD_RATING) -> DataFrame:
    """Lines that enter sequences: known reader, non-blank item, good rating.

    ``item`` is the ISBN exactly as written; ``rating_text`` is the trimmed
    rating text, for the literal text ordering.
    """
    keep = (
        F.col("user_id").isNotNull()
        & has_text("isbn")
        & (F.col("rating") >= F.lit(threshold))
    )
    return (
        rated_lines(raw_ratings, keep)
        .select(
            "user_id",
            F.col("isbn").alias("item"),
            "rating",
            strip("book_rating").alias("rating_text"),
            "line_no",
        )
    )


def liked_lines_by_time(book_ratings: DataFrame, threshold: int = GOOD_RATING) -> DataFrame:
    """Liked rows of the timestamped ratings table, with a non-null time."""
    return book_ratings.where(
        (F.col("book_rating") >= F.lit(threshold))
        & F.col("user_id").isNotNull()
        & has_text("isbn")
        & F.col("timestamp").isNotNull()
    ).select(
        "user_id",
        F.col("isbn").alias("item"),
        "timestamp",
        "book_ratings_id",
    )


def user_item_sequences(
    liked: DataFrame,
    order: Sequence[str] = ("rating", "item", "line_no"),
    user_col: str = "user_id",
    item_col: str = "item",
) -> DataFrame:
    """One row per reader: items sorted by ``order`` (ascending), repeats kept.

    The ordering columns travel inside one struct, so the item and its keys
    can never drift apart; ``array_sort`` orders the structs field by field.
    """
    keyed = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)], F.col(item_col).alias("item"))
    return (
        liked.groupBy(user_col)
        .agg(F.array_sort(F.collect_list(keyed)).alias("_sorted"))
        .select(
            F.col(user_col),
            F.transform("_sorted", lambda s: s["item"]).alias("items"),
            F.size("_sorted").alias("n_items"),
        )
    )


def sequence_text(sequences: DataFrame, items_col: str = "items") -> DataFrame:
    """Each reader's sequence as one space-separated line."""
    return sequences.select("user_id", F.array_join(items_col, " ").alias("items_text"))


def adjacent_pairs(
    liked: DataFrame,
    order: Sequence[str] = ("rating", "item", "line_no"),
    user_col: str = "user_id",
    item_col: str = "item",
    with_seq_pos: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """(previous, next) pairs of each reader's ordered liked items, row form.

    ``order`` must make the order within a reader total (end it with a line
    id). Output: user_id, seq_pos (1..n-1), src, dst. Self-pairs stay; readers
    with one item give nothing.
    """
    rows = liked.select(user_col, item_col, *[c for c in order if c != item_col])
    followed = with_next(
        rows,
        [user_col, *order],
        [user_col, item_col],
        "_next_",
        num_partitions,
        position_col="_pos" if with_seq_pos else None,
    )
    pairs = followed.where(F.col(user_col) == F.col("_next_" + user_col))
    if not with_seq_pos:
        return pairs.select(
            F.col(user_col), F.col(item_col).alias("src"), F.col("_next_" + item_col).alias("dst")
        )
    first = followed.groupBy(user_col).agg(F.min("_pos").alias("_first"))
    return pairs.join(first, user_col).select(
        F.col(user_col),
        (F.col("_pos") - F.col("_first") + 1).cast("int").alias("seq_pos"),
        F.col(item_col).alias("src"),
        F.col("_next_" + item_col).alias("dst"),
    )


def array_adjacent_pairs(sequences: DataFrame, items_col: str = "items") -> DataFrame:
    """Pairs cut from an array column; for sequences already held as arrays."""
    items = F.col(items_col)
    n = F.size(items)
    return sequences.where(n >= 2).select(
        "user_id",
        F.inline(
            F.arrays_zip(
                F.sequence(F.lit(1), n - 1).alias("seq_pos"),
                F.slice(items, 1, n - 1).alias("src"),
                F.slice(items, 2, n - 1).alias("dst"),
            )
        ),
    )
