"""Array column helpers: order one array by another, corpus text round trip."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_by_key(items, keys) -> Column:
    """``items`` reordered by the parallel ``keys`` array, ascending.

    Ties keep the item order as a second key, so the result is repeatable.
    """
    zipped = F.arrays_zip(_col(keys).alias("k"), _col(items).alias("v"))
    return F.transform(F.array_sort(zipped), lambda z: z["v"])


def join_sequence(items, sep: str = " ") -> Column:
    """A sequence as one corpus line."""
    return F.array_join(_col(items), sep)


def split_sequence(text, sep: str = " ") -> Column:
    """A corpus line back into its items (items holding ``sep`` do not survive)."""
    return F.split(_col(text), r"\Q" + sep + r"\E")
