"""Dense positions and running totals over a total order, without one task.

A global ``row_number()`` moves every row into a single task. Here the rows are
range-partitioned on the full ordering key (Spark samples whole key tuples, so
even a key that holds a third of the rows is split across partitions), sorted
inside each partition, and written once to the checkpoint folder so the range
boundaries cannot change between the counting pass and the numbering pass.
A per-partition count (one small row per partition) then gives each partition
its offset, broadcast back by partition id.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.runtime import materialize, shuffle_partitions

_PART = "_range_part"
_ROW = "_range_row"
_OFFSET = "_range_offset"
SAMPLED_PER_RANGE = 100
HASH_STEPS = 1 << 40


def _range_sorted(df: DataFrame, order: Sequence, num_partitions: int | None) -> DataFrame:
    n = num_partitions or shuffle_partitions(df.sparkSession)
    part = F.spark_partition_id()
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, part)
        .withColumn(
            _ROW,
            F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33),
        )
    )
    return materialize(ranged)


def _partition_offsets(ranged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per-partition totals turned into exclusive prefix offsets.

    The input has one row per range partition, a number bounded by the
    partition count, so the unpartitioned window here is over a handful of
    rows, never over data.
    """
    totals = ranged.groupBy(_PART).agg(*[expr.alias(name) for name, expr in sums.items()])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        _PART,
        *[
            F.coalesce(F.sum(name).over(before), F.lit(0)).cast("long").alias(name)
            for name in sums
        ],
    )


def with_positions(
    df: DataFrame,
    order: Sequence,
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position_col``: the 0-based rank of each row in ``order``.

    ``order`` must be a total order for a repeatable result (rows that tie on
    every ordering column are interchangeable copies, or the caller adds a tie
    breaker). Positions are exactly 0..N-1.
    """
    ranged = _range_sorted(df, order, num_partitions)
    offsets = _partition_offsets(ranged, {_OFFSET: F.count(F.lit(1))})
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(position_col, F.col(_OFFSET) + F.col(_ROW))
        .drop(_PART, _ROW, _OFFSET)
    )


def dense_ids(df: DataFrame, order: Sequence, id_col: str, num_partitions: int | None = None) -> DataFrame:
    """Dense ids 1..N following ``order`` (repeatable on the same input)."""
    return with_positions(df, order, "_dense_pos", num_partitions).withColumn(
        id_col, F.col("_dense_pos") + F.lit(1)
    ).drop("_dense_pos")


def with_running_totals(
    df: DataFrame,
    order: Sequence,
    value_cols: Sequence[str],
    suffix: str = "_cum",
    position_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` along ``order``.

    Each partition's running sum is a window over that partition only, plus
    the broadcast total of all earlier partitions. With ``position_col`` the
    0-based rank in ``order`` is added as well.
    """
    ranged = _range_sorted(df, order, num_partitions)
    offset_names = {f"_off_{c}": F.sum(c) for c in value_cols}
    offset_names[_OFFSET] = F.count(F.lit(1))
    offsets = _partition_offsets(ranged, offset_names)
    within = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = ranged.join(F.broadcast(offsets), _PART)
    for c in value_cols:
        out = out.withColumn(c + suffix, F.col(f"_off_{c}") + F.sum(c).over(within))
    if position_col:
        out = out.withColumn(position_col, F.col(_OFFSET) + F.col(_ROW))
    return out.drop(_PART, _ROW, _OFFSET, *offset_names.keys())


def with_next(
    df: DataFrame,
    order: Sequence,
    cols: Sequence[str],
    prefix: str = "next_",
    num_partitions: int | None = None,
    position_col: str | None = None,
) -> DataFrame:
    """Add the following row's ``cols`` (in the total ``order``) to every row.

    A global ``lead``: inside each range partition it is a window over that
    partition alone; the last row of a partition takes the first row of the
    next non-empty partition from a table of partition heads, which has one
    row per partition and is broadcast. The last row overall gets nulls.
    With ``position_col`` the 0-based rank in ``order`` is added too.
    """
    ranged = _range_sorted(df, order, num_partitions)
    if position_col:
        offsets = _partition_offsets(ranged, {_OFFSET: F.count(F.lit(1))})
        ranged = ranged.join(F.broadcast(offsets), _PART).withColumn(
            position_col, F.col(_OFFSET) + F.col(_ROW)
        ).drop(_OFFSET)
    within = Window.partitionBy(_PART).orderBy(_ROW)
    out = ranged.withColumn("_has_next", F.lead(F.lit(True)).over(within))
    for c in cols:
        out = out.withColumn(prefix + c, F.lead(c).over(within))
    # One row per non-empty partition: its first row, and the next one's.
    heads = ranged.where(F.col(_ROW) == 0).select(_PART, *[F.col(c).alias("_head_" + c) for c in cols])
    by_part = Window.orderBy(_PART)
    following = heads.select(
        _PART, *[F.lead("_head_" + c).over(by_part).alias("_follow_" + c) for c in cols]
    )
    out = out.join(F.broadcast(following), _PART, "left")
    for c in cols:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_has_next").isNull(), F.col("_follow_" + c)).otherwise(F.col(prefix + c)),
        )
    return out.drop(_PART, _ROW, "_has_next", *["_follow_" + c for c in cols])


def range_cuts(df: DataFrame, key: str, num_ranges: int) -> list[float]:
    """Boundaries that cut a numeric column's distinct values into ranges of like size.

    They are quantiles of about ``SAMPLED_PER_RANGE`` distinct values per range,
    chosen by hash, so the driver gets a number of values that depends on the
    number of ranges and not on the rows.
    """
    n_rows = df.count() if num_ranges > 1 else 0
    if not n_rows:
        return []
    share = min(1.0, SAMPLED_PER_RANGE * num_ranges / n_rows)
    chosen = F.abs(F.xxhash64(key) % HASH_STEPS) < int(share * HASH_STEPS) + 1
    values = sorted(float(r[0]) for r in df.select(key).where(F.col(key).isNotNull() & chosen).distinct().collect())
    return sorted({values[i * len(values) // num_ranges] for i in range(1, num_ranges)}) if values else []


def in_ranges(df: DataFrame, col: str, cuts: Sequence[float], range_col: str) -> DataFrame:
    """Add ``range_col``: the number of the range between ``cuts`` that holds ``col``."""
    if not cuts:
        return df.withColumn(range_col, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_number", outputCol=range_col).transform(df.withColumn("_number", F.col(col).cast("double")))
    # Groups and windows over a floating-point column would shuffle the rows once more.
    return placed.withColumn(range_col, F.col(range_col).cast("int")).drop("_number")


def _counted_ranges(df: DataFrame, key: str, n: int) -> tuple[DataFrame, list[int]]:
    """The rows with their ``_range`` of the key, and how many distinct keys stand before each range."""
    ranged = in_ranges(df, key, range_cuts(df, key, n), "_range")
    counts = dict(ranged.groupBy("_range").agg(F.count_distinct(key)).collect())
    return ranged, [0, *itertools.accumulate(counts.get(i, 0) for i in range(n - 1))]


def _before(counts: list[int]) -> Column:
    return F.array(*[F.lit(i).cast("bigint") for i in counts])[F.col("_range")]


def dense_ids_by_number(
    df: DataFrame,
    key: str,
    id_col: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Dense ids 1..N over the distinct values of a numeric key, in key order.

    Rows with the same key must be copies; one row per key is kept. Bucket
    boundaries come from a bounded sample of the keys, exact per-bucket distinct counts give each bucket its
    offset, and a single shuffle by bucket carries the rows: copies are
    dropped and rows numbered inside their bucket without a further
    exchange. Nothing is written, and no task sees more than one bucket.
    """
    n = num_buckets or shuffle_partitions(df.sparkSession)
    ranged, before = _counted_ranges(df, key, n)
    rows = ranged.repartitionById(n, "_range").dropDuplicates(["_range", key])
    number = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return rows.withColumn(id_col, _before(before) + number).drop("_range")


def joined_by_place(left: DataFrame, right: DataFrame, key: str, id_col: str, num_buckets: int | None = None) -> DataFrame:
    """Row n of ``left`` beside row n of ``right``, both in order of the numeric ``key``, which is dropped.

    Both are numbered as by ``dense_ids_by_number``; surplus rows drop. The
    numbered rows of ``right`` travel with the ranges of ``left`` that hold
    their numbers, so the rows of ``left`` are shuffled once.
    """
    n = num_buckets or shuffle_partitions(left.sparkSession)
    rows, before = _counted_ranges(left, key, n)
    others = dense_ids_by_number(right, key, id_col, n).drop(key)
    # A range without rows begins where the next one does, which is the one to meet.
    last = {first: i for i, first in enumerate(before)}
    met = F.array(*[F.lit(i) for _, i in sorted(last.items())])
    others = in_ranges(others, id_col, [first + 1 for first in sorted(last)[1:]], "_met").withColumn("_range", met[F.col("_met")])
    both = rows.unionByName(others.drop("_met"), allowMissingColumns=True).repartitionById(n, "_range")
    # Copies of a row have equal keys, hence one number.
    number = F.dense_rank().over(Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_last()))
    numbered = both.withColumn("_left", F.col(key).isNotNull()).withColumn(id_col, F.coalesce(id_col, _before(before) + number))
    values = [c for c in (*left.columns, *right.columns) if c != key]
    paired = numbered.groupBy("_range", id_col).agg(*[F.max(c).alias(c) for c in values], F.max("_left").alias("_l"), F.min("_left").alias("_r"))
    return paired.where("_l AND NOT _r").select(id_col, *values)
