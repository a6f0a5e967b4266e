"""Document fingerprints from closed syncmers over characters.

A run of ``K`` characters is an anchor if the lowest of them, in a fixed order
of all characters, stands at its first or last place. Whether a run qualifies
depends on its own characters only, so a passage has the same anchors wherever
it stands, and every stretch of ``2 * K`` characters keeps some. Runs that reach
back over the start of the text are anchors too, so short texts have them as
well. Spaces aren't needed. Characters beyond ASCII count as their UTF-8 bytes.

An anchor counts as often as it occurs: a passage that fills half of a text has
half of its anchors, even if it repeats itself.

Everything here is a column expression or a DataFrame operation in the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.text import let, text_of, words
from shelfline.operators.ordering import range_cuts
from shelfline.runtime import shuffle_partitions

K = 12
START = "\n"  # stands before each text, and nowhere in it
# Rare letters come first: the lowest character of a run is then seldom there twice.
RARE_FIRST = ["qxzj", "kv", "wy", "bp", "gf", "m", "c", "u", "d", "l", "h"]


def _ranks() -> list[str]:
    """The characters U+0000 to U+00FF as regex classes, lowest first.

    Digits, signs and continuation bytes of UTF-8 are dealt out among the
    letters; what is everywhere in some texts, such as common letters, the space
    and leading bytes, comes last.
    """
    ranks = [[ord(START)], *[[ord(c) for c in group] for group in RARE_FIRST], [ord(c) for c in " rsnioate"]]
    placed = {code for rank in ranks for code in rank}
    for code in range(256):
        if code not in placed:
            ranks[1 + code * 7 % len(RARE_FIRST) if code < 0xC0 else -1].append(code)
    return ["".join(f"\\x{code:02x}" for code in rank) for rank in ranks]


def _lowest_first(k: int, alone: bool) -> str:
    """Regex that captures each run of ``k`` whose first character is the lowest.

    With ``alone``, none of the others may be as low.
    """
    ranks = _ranks()

    def choose(a: int, b: int) -> str:
        # Halving the ranks finds the one of the first character in few steps.
        if b - a == 1:
            lower = "".join(ranks[: a + alone])
            others = f"[^{lower}]" if lower else r"[\x00-\xff]"
            return f"[{ranks[a]}]{others}{{{k - 1}}}+"
        middle = (a + b) // 2 if b < len(ranks) else b - 1
        return "(?:" + "|".join(f"(?=[{''.join(ranks[x:y])}]){choose(x, y)}" for x, y in ((middle, b), (a, middle))) + ")"

    return f"(?=({choose(0, len(ranks))}))"


def anchors(text: Column, k: int = K) -> Column:
    """Hashes (32 bits) of all anchors, repeated ones each time.

    Those that start with their lowest character come first, in text order, then
    the others from the end of the text. Case and the kind and length of white
    space are ignored. A text without words has none.
    """

    def find(plain: Column) -> Column:
        found = F.concat(
            F.regexp_extract_all(plain, F.lit(_lowest_first(k, False)), F.lit(1)),
            F.transform(F.regexp_extract_all(F.reverse(plain), F.lit(_lowest_first(k, True)), F.lit(1)), F.reverse),
        )
        return F.transform(found, lambda run: F.hash(run))

    plain = F.array_join(words(F.lower(text)), " ")
    padded = F.concat(F.lit(START * (k - 1)), F.decode(F.encode(plain, "UTF-8"), "ISO-8859-1"))
    return let(padded, find)


def fingerprint(hashes: Column) -> Column:
    """Anchor hashes as text, eight hex digits each; empty if there are none."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def _repeats(hashes: Column) -> Column:
    """All but the first of each group of equal elements, sorted."""
    return let(F.sort_array(hashes), lambda h: F.filter(h, lambda x, i: x == F.get(h, i - 1)))


def _in_common(a: Column, b: Column) -> Column:
    """Number of elements two arrays share, each as often as both have it."""
    sided = F.concat(
        F.transform(_repeats(a), lambda x: x.cast("long") * 2),
        F.transform(_repeats(b), lambda x: x.cast("long") * 2 + 1),
    )
    # Sorted, the elements of ``a`` stand right before their equals of ``b``.
    start = F.struct(F.lit(None).cast("long").alias("last"), F.lit(0).alias("left"), F.lit(0).alias("n"))

    def step(acc: Column, x: Column) -> Column:
        value = F.shiftright(x, 1)
        from_b = x.bitwiseAND(F.lit(1)) == 1
        left = F.when(acc["last"] == value, acc["left"]).otherwise(0)
        met = F.when(from_b & (left > 0), 1).otherwise(0)
        return F.struct(
            value.alias("last"),
            F.when(from_b, left - met).otherwise(left + 1).alias("left"),
            (acc["n"] + met).alias("n"),
        )

    return F.size(F.array_intersect(a, b)) + F.aggregate(F.sort_array(sided), start, step, lambda acc: acc["n"])


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors two texts have in common: 2|a and b| / (|a| + |b|).

    Repeated anchors count each time. Half a text kept gives about a half, or
    more in a short text if it is the first half; two texts without anchors are
    alike (1.0).
    """
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * _in_common(a, b) / both)


def _descending_buckets(docs: DataFrame, id_col: str, n: int) -> DataFrame:
    """Add ``bucket``: ranges of the id from high to low, nulls last, about even."""
    key = F.coalesce(-F.col(id_col).cast("double"), F.lit(float("inf")))
    keyed = docs.withColumn("_key", key)
    ids = docs.where(F.col(id_col).isNotNull()).select((-F.col(id_col).cast("double")).alias("k"))
    cuts = range_cuts(ids, "k", n)
    if not cuts:
        return keyed.withColumn("bucket", F.lit(0)).drop("_key")
    splits = [float("-inf"), *cuts, float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="bucket").transform(keyed)
    return ranged.withColumn("bucket", F.col("bucket").cast("int")).drop("_key")


def with_next_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, hashes, next_text, next_hashes) by descending id, in a ring.

    The document after the last is the first; a lone document follows itself.
    Rows go once by id range to their task. The first row of each range also
    goes to the range before, so no task needs to see another's rows. The only
    rows that pass through the driver are one id per range.
    """
    spark = docs.sparkSession
    n = 4 * shuffle_partitions(spark)
    rows = _descending_buckets(
        docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")), "doc_id", n
    )
    heads = rows.groupBy("bucket").agg(F.max("doc_id").alias("head")).orderBy("bucket").collect()
    before = [(r["bucket"], r["head"], heads[i - 1]["bucket"]) for i, r in enumerate(heads)]
    table = spark.createDataFrame(before, "head_bucket int, head long, before int")
    is_head = (F.col("bucket") == F.col("head_bucket")) & F.col("doc_id").eqNullSafe(F.col("head"))
    places = F.array(
        F.struct(F.col("bucket"), F.lit(False).alias("guest")),
        F.struct(F.col("before").alias("bucket"), F.lit(True).alias("guest")),
    )
    placed = (
        rows.join(F.broadcast(table), is_head, "left")
        .withColumn("place", F.explode(F.when(F.col("before").isNull(), F.slice(places, 1, 1)).otherwise(places)))
        .select("place.bucket", "place.guest", "doc_id", "text")
        .repartition(shuffle_partitions(spark), "bucket")
        .withColumn("hashes", anchors(F.col("text")))
    )
    order = Window.partitionBy("bucket").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    return (
        placed.withColumn("next_text", F.lead("text").over(order))
        .withColumn("next_hashes", F.lead("hashes").over(order))
        .where(~F.col("guest"))
        .drop("bucket", "guest")
    )


def half_replaced(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by as much of the start of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and its half-replaced edition, with likenesses.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, n_anchors. Null and empty texts have the empty
    fingerprint; rows with equal ids are each returned; an empty table gives
    no rows. Other columns are ignored.
    """
    edited = with_next_document(docs, id_col, text_col).withColumn(
        "edited", half_replaced(F.col("text"), F.col("next_text"))
    )
    edited = edited.withColumn("edited_hashes", anchors(F.col("edited")))
    return edited.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("hashes")).alias("fingerprint"),
        fingerprint(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
        F.size("hashes").alias("n_anchors"),
    )
