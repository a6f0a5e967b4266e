"""Near-duplicate groups by SimHash with ball hashing.

Two fingerprints within 2r bits of each other have a common neighbour within r
bits of both. So every distinct fingerprint emits all its variants within half
the allowed distance, and fingerprints that meet at a variant are verified and
linked. A variant has few such neighbours by construction, 65 for two bits, so
no key is hot: copies are one fingerprint, however many there are.

Groups are what links connect. Each fingerprint takes the smallest label among
its neighbours, then its label's own label, until nothing changes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.runtime import materialize, shuffle_partitions

SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once
FREQUENT = 1000  # a fingerprint on more than one row in so many is frequent


def simhash(text: str, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a whole text; 0 if it has no words.

    Words are split at ASCII white space after lower-casing A-Z. Each run of
    ``shingle`` words counts as often as it occurs.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        runs = [b" ".join(words)]
    else:
        runs = list(map(b" ".join, zip(*[words[i:] for i in range(shingle)])))
    ones = np.zeros(64, "int64")
    for start in range(0, len(runs), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(r, SEED) for r in runs[start : start + BLOCK]], ">u8")
        ones += np.unpackbits(hashes.view("u1")).reshape(-1, 64).sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(runs)).view(">i8")[0])


def simhash_column(text: str, shingle: int = 3):
    """Column of fingerprints of the text column of that name (null: empty)."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprint(F.coalesce(F.col(text), F.lit("")))


def _masks(bits: int) -> list[int]:
    """Every 64-bit pattern with at most ``bits`` ones, as signed numbers."""
    sets = [sum(1 << b for b in ones) for n in range(bits + 1) for ones in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in sets]


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) in both directions between distinct ``fingerprint`` values.

    At every variant the neighbours are linked to the smallest of them, which
    joins the same groups as all pairs would. The shuffle carries two numbers a
    variant, and the fingerprints are dealt out evenly before they multiply.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: each side's variants cover half of it")
    masks = F.array(*[F.lit(m).cast("long") for m in _masks(max_distance // 2)])
    spread = fingerprints.repartition(shuffle_partitions(fingerprints.sparkSession))
    variants = spread.select(F.col("fingerprint").alias("b"), F.explode(masks).alias("mask")).select(
        F.col("b").bitwiseXOR(F.col("mask")).alias("variant"), "b"
    )
    links = (
        variants.select("b", F.min("b").over(Window.partitionBy("variant")).alias("a"))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .distinct()
    )
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component is its smallest node."""
    links = materialize(links)
    labels = materialize(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = links.join(labels, links.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        stepped = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = materialize(
            stepped.join(jump, "component").select("node", "old", F.least("component", "further").alias("component"))
        )
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels


def fingerprint_groups(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """(fingerprint, component) for the distinct fingerprints that have a link."""
    distinct = fingerprints.select("fingerprint").distinct()
    groups = connected(near_links(distinct, max_distance))
    return groups.withColumnRenamed("node", "fingerprint")


def first_of_group(prints: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """(fingerprint, n, component, first): each distinct fingerprint with its rows' number and its group's ``first``.

    ``first`` is a minimum over rows. It is taken per fingerprint before groups
    are joined, so copies never meet in one task.
    """
    own = materialize(prints.groupBy("fingerprint").agg(first.alias("own"), F.count(F.lit(1)).alias("n")))
    groups = fingerprint_groups(own, max_distance)
    named = own.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = named.groupBy("component").agg(F.min("own").alias("first"))
    return named.select("fingerprint", "n", "component").join(firsts, "component")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest id in its group.

    Null and empty texts have the fingerprint zero and are linked like any
    other. Repeated rows are each returned. A null id doesn't name a group
    unless its group has no other. An empty table gives no rows; other columns
    are ignored.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("doc_id"), simhash_column(text_col, shingle).alias("fingerprint"))
    )
    names = materialize(first_of_group(prints, F.min("doc_id"), max_distance))
    # Fewer than FREQUENT fingerprints can be that frequent. They are sent to all tasks, where their rows stay.
    least = prints.count() / FREQUENT
    frequent = F.broadcast(names.where(F.col("n") > least).select("fingerprint", "first"))
    others = names.where(F.col("n") <= least).select("fingerprint", "first")
    named = prints.join(frequent, "fingerprint").unionByName(
        prints.join(frequent, "fingerprint", "left_anti").join(others, "fingerprint")
    )
    return named.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays.

    Of repeated rows one stays. All columns are kept as they are.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    numbered = materialize(
        docs.select(
            row.alias("row"),
            F.col(id_col).alias("id"),
            simhash_column(text_col, shingle).alias("fingerprint"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "number"))
    stay = first_of_group(numbered.select("id", "number", "fingerprint"), first, max_distance).select("first.number").distinct()
    return numbered.join(stay, "number", "left_semi").select("row.*")
