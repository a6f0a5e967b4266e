"""Spelling variants of frequent words, found by PartEnum signatures.

A word's letter multiset is a binary vector with an element for each letter and
number of its occurrence. Words that differ by one inserted, deleted or replaced
letter differ in at most two elements, at most one of which either word has.
The vector is partitioned into its elements, and a signature is what remains
without two of them. Elements that a word lacks leave nothing out, and no near
word needs both to be the word's own, so these are its letters without any one,
and all of them. As one edit also leaves the beginning or the end of a word as
it is, each signature is taken with either. Near words have one in common, so
words are joined on signatures and then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text import let, text_of
from shelfline.runtime import materialize, shuffle_partitions

# All but A-Z, a-z and À-ÿ. Stated as ranges, since Java takes nine times as long for [^A-Za-zÀ-ÿ].
OTHER_THAN_LETTERS = r"[\x00-@\[-`{-¿Ā-\x{10FFFF}]+"
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5  # how many times as frequent a word's usual form must be
# Counts grow by RATIO with each step to a form and are below 2 ** 63, so a
# chain has at most 26 steps. Each round of following doubles them.
ROUNDS = 5


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, word): every run of Latin letters, with only A-Z in lower case."""
    capitals = "".join(map(chr, range(65, 91)))
    lower = F.translate(text_of(text_col), capitals, capitals.lower())
    runs = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.split(lower, OTHER_THAN_LETTERS)).alias("word"))
    return runs.where("word != ''")


def frequent_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words of some length that occur often enough."""
    long = words.where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def signatures(word: Column, affix: int) -> Column:
    """Hashes of the sorted letters without any one, and of all.

    Each stands twice, with the first and with the last ``affix`` letters.
    """

    def without_one(letters: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(letters))
        return F.transform(places, lambda i: F.concat(F.substring(letters, F.lit(1), i - 1), F.substring(letters, i + 1, F.length(letters))))

    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    rests = let(letters, lambda s: F.array_append(F.array_distinct(without_one(s)), s))
    ends = F.array(F.substring(word, 1, affix), F.concat(F.lit("-"), F.right(word, F.lit(affix))))
    return let(rests, lambda r: F.flatten(F.transform(ends, lambda e: F.transform(r, lambda rest: F.xxhash64(e, rest)))))


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, near): all pairs of words one edit apart, in both directions.

    A short table of words becomes a long one of signatures, which Spark doesn't
    foresee; so the words are spread first, and signatures are never broadcast.
    """
    spread = words.select("word").repartition(shuffle_partitions(words.sparkSession), "word")
    signed = spread.select("word", F.explode(signatures(F.col("word"), min_length // 2)).alias("signature"))
    other = signed.select(F.col("word").alias("near"), "signature")
    one_edit = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = signed.hint("merge").join(other, (signed["signature"] == other["signature"]) & (F.col("word") < F.col("near")) & one_edit)
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.select("word", "near").distinct().select(F.inline(both))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms ends."""
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(ROUNDS):
        found = materialize(found)
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = found.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found


def spelling_variants(words: DataFrame, ratio: int = RATIO, min_length: int = MIN_LENGTH) -> DataFrame:
    """word, form, root, n, n_near and form_n of each row of (word, n).

    A word's form is the most frequent word one edit away, ties going to the
    first in code-point order, if it occurs ``ratio`` times as often; else null.
    ``root`` is the last of the forms that follow from a word, or the word
    itself. Words must be distinct and have ``min_length`` letters or more; an
    empty table gives no rows.
    """
    words = materialize(words.select("word", "n"))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(words, min_length).join(counts, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"),
    )
    usual = F.col("best.order") <= -ratio * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.order")).alias("form_n"),
        )
    )
    ends = roots(found.where("form IS NOT NULL"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def group_spellings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spelling_variants`` of all frequent words of a corpus.

    Null and empty texts have no words, repeated rows count each time, and
    other columns are ignored.
    """
    return spelling_variants(frequent_words(letter_runs(docs, id_col, text_col)))
