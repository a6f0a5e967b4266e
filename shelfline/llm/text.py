"""Text expressions shared by the corpus operators; all run inside the JVM.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body reads it.

    Inside a lambda a plain expression would be computed again per element.
    """
    return F.transform(F.array(value), body)[0]


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_BREAK), lambda w: w != "")


def windows(items: Column, width: int) -> Column:
    """Hash of each run of ``width`` neighbouring elements; fewer: none."""
    last = F.size(items) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(items, i + j) for j in range(width)]))


def covered_by_repeats(grams: Column, width: int) -> Column:
    """Number of words inside windows that occur at least twice in the text.

    ``grams`` has one hash for each window of ``width`` words. Sorting them
    with their positions puts equal windows side by side, so the work is
    n log n for any text.
    """

    def repeated(pairs: Column) -> Column:
        same = F.filter(
            pairs,
            lambda p, i: F.coalesce(F.get(pairs, i - 1)["gram"] == p["gram"], F.lit(False))
            | F.coalesce(F.get(pairs, i + 1)["gram"] == p["gram"], F.lit(False)),
        )
        return F.sort_array(F.transform(same, lambda p: p["at"]))

    def cover(positions: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            positions,
            start,
            lambda acc, at: F.struct(
                (at + width).alias("end"),
                (acc["n"] + width - F.greatest(acc["end"] - at, F.lit(0))).alias("n"),
            ),
            lambda acc: acc["n"],
        )

    placed = F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at")))
    return cover(let(F.sort_array(placed), repeated))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id as ``doc_id`` and counts over the whole text.

    n_chars, n_words, word_chars (characters in words), n_distinct_words,
    n_symbols (``#*$%&|<>``), n_exclaims, n_upper (A-Z),
    n_lines (lines with a word), n_dup_lines (such lines equal to an earlier
    one) and n_repeat_words (words in three-word windows that occur twice or
    more). An empty or null text has zero in each. Unused columns cost nothing.
    """
    base = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("t"))
    base = base.select(
        "doc_id",
        "t",
        words(F.col("t")).alias("w"),
        F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    kept = lambda pattern: F.length(F.regexp_replace("t", pattern, "")).cast("long")
    return base.select(
        "doc_id",
        F.length("t").cast("long").alias("n_chars"),
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct("w")).cast("long").alias("n_distinct_words"),
        kept(r"[^#*$%&|<>]+").alias("n_symbols"),
        kept(r"[^!]+").alias("n_exclaims"),
        kept(r"[^A-Z]+").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        let(
            F.transform("w", lambda x: F.xxhash64(x)),
            lambda h: covered_by_repeats(windows(h, 3), 3),
        ).alias("n_repeat_words"),
    )
