"""Repeatable, bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def chosen(key: Column, share: float | Column, salt: str) -> Column:
    """True for about ``share`` of the keys, the same ones each time."""
    draw = F.pmod(F.xxhash64(key.cast("string"), F.lit(salt)), F.lit(STEPS))
    return draw < (share if isinstance(share, Column) else F.lit(float(share))) * STEPS


def sample_per_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, all if there are fewer.

    The labels themselves must be few: their counts come to the driver.
    """
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0.0)
    for r in counts:
        share = F.when(F.col(label) == F.lit(r[label]), min(1.0, per_label / r["count"])).otherwise(share)
    return rows.where(F.col(label).isNotNull() & chosen(F.col(key), share, label))
