"""Item transition graph and weighted random walks over it, as tables.

The graph is an edge table ``(src, dst, pair_count, prob)``; the start
distribution is ``(item, out_count, prob)``. Walks are sampled with repeatable
hashed draws: with the edges in (src, dst) order, each holds as many consecutive
slots as it has pair occurrences, so all edges of a source form one run. A step
draws a slot of the run and finds the edge that holds it. Sampling is thus
proportional to pair counts, while an edge stays one row however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.cleaning import hashed_draw
from shelfline.operators.ordering import with_running_totals
from shelfline.runtime import materialize, scalar

WALK_SEED = 42
NUM_WALKS = 20000
WALK_LENGTH = 10
# Slots are looked up by block, so at most this many edges are compared with a draw.
SLOT_BLOCK = 64


def transition_counts(pairs: DataFrame) -> DataFrame:
    """Occurrences of each directed (src, dst) over all readers and positions."""
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("pair_count"))


def transition_probabilities(counts: DataFrame) -> DataFrame:
    """pair_count over the source's total outgoing count.

    The per-source total is a grouped aggregate joined back on ``src``, so a
    source with a very large out-degree can be split by adaptive skew handling.
    """
    totals = counts.groupBy("src").agg(F.sum("pair_count").alias("_out"))
    return counts.join(totals, "src").select(
        "src",
        "dst",
        F.col("pair_count").cast("bigint").alias("pair_count"),
        (F.col("pair_count").cast("double") / F.col("_out").cast("double")).alias("prob"),
    )


def start_distribution(counts: DataFrame) -> DataFrame:
    """Probability of starting at each source: its out_count over all pairs."""
    out = counts.groupBy("src").agg(F.sum("pair_count").cast("bigint").alias("out_count"))
    total = scalar(counts.agg(F.sum("pair_count")))
    return out.select(
        F.col("src").alias("item"),
        "out_count",
        (F.col("out_count").cast("double") / F.lit(float(total or 1))).alias("prob"),
    )


def _block(slot: Column) -> Column:
    return F.floor(slot / F.lit(SLOT_BLOCK))


def edge_slots(counts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Slot ranges of the edges, one row per edge and block of slots it reaches into.

    Columns: ``block``, ``first`` and ``last`` (the edge's slots, 0-based over
    all edges in (src, dst) order), ``src``, ``dst``, and for either end the
    run of its own outgoing edges: ``src_first``, ``src_out``, ``dst_first``,
    ``dst_out`` (null when ``dst`` has no outgoing pairs).
    """
    edges = with_running_totals(
        counts.select("src", "dst", "pair_count"), ["src", "dst"], ["pair_count"], num_partitions=num_partitions
    ).select(
        "src",
        "dst",
        (F.col("pair_count_cum") - F.col("pair_count")).alias("first"),
        (F.col("pair_count_cum") - 1).alias("last"),
    )
    runs = edges.groupBy("src").agg(
        F.min("first").alias("src_first"), (F.max("last") - F.min("first") + 1).alias("src_out")
    )
    onward = runs.toDF("dst", "dst_first", "dst_out")
    blocks = F.explode(F.sequence(_block(F.col("first")), _block(F.col("last")))).alias("block")
    return materialize(edges.join(runs, "src").join(onward, "dst", "left").select("*", blocks))


def random_walks(
    counts: DataFrame,
    num_walks: int = NUM_WALKS,
    walk_length: int = WALK_LENGTH,
    seed: int = WALK_SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """Weighted walks of at most ``walk_length`` items; revisits allowed.

    With P pair occurrences in all, walk w starts at the src of slot h(w, 0)
    mod P. While it has k < walk_length items and its last item has outgoing
    pairs, it appends the dst of slot h(w, k) mod out_count of that item's run.
    A walk that reaches an item without outgoing pairs stops early. Every step
    is the same equi-join on the slot's block, so Spark sends or shuffles the
    edges once for all steps.
    """
    spark = counts.sparkSession
    total = scalar(counts.agg(F.sum("pair_count")))
    if not total:
        return spark.createDataFrame([], "walk_id BIGINT, items ARRAY<STRING>, n_items INT")
    slots = edge_slots(counts, num_partitions)

    def holding(walkers: DataFrame, how: str) -> DataFrame:
        held = (F.col("slot") >= F.col("first")) & (F.col("slot") <= F.col("last"))
        return walkers.join(slots, (_block(F.col("slot")) == F.col("block")) & held, how)

    starts = spark.range(num_walks).select(
        F.col("id").alias("walk_id"),
        F.pmod(hashed_draw(seed, F.col("id"), F.lit(0)), F.lit(total)).alias("slot"),
    )
    walks = holding(starts, "inner").select(
        "walk_id",
        F.array("src").alias("items"),
        F.col("src_first").alias("run_first"),
        F.col("src_out").alias("run_out"),
    )
    for k in range(1, walk_length):
        drawn = F.col("run_first") + F.pmod(hashed_draw(seed, F.col("walk_id"), F.lit(k)), F.col("run_out"))
        # A finished walk gets a slot of its own that no edge holds.
        walkers = walks.select("walk_id", "items", F.coalesce(drawn, -1 - F.col("walk_id")).alias("slot"))
        walks = holding(walkers, "left").select(
            "walk_id",
            F.when(F.col("dst").isNull(), F.col("items")).otherwise(F.array_append("items", F.col("dst"))).alias("items"),
            F.col("dst_first").alias("run_first"),
            F.col("dst_out").alias("run_out"),
        )
    return walks.select("walk_id", "items", F.size("items").alias("n_items"))


def item_occurrences(sentences: DataFrame, items_col: str = "items", min_count: int = 5) -> DataFrame:
    """Items occurring at least ``min_count`` times over all sentences."""
    return (
        sentences.select(F.explode(items_col).alias("isbn"))
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= F.lit(min_count))
    )
