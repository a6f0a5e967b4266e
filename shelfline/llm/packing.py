"""Packing documents into few token sequences of a fixed length.

Bin packing by linear grouping, on counts instead of documents. Lengths are at
most the sequence length, so the whole problem is a histogram of that many
rows, however many documents there are. Large lengths are put in groups of
equal cardinality and rounded up to each group's longest. Configurations, the
ways to fill a sequence with few rounded sizes, are chosen by how well they
fill it and repeated while their groups last. Actual documents then take the
places of the rounded ones, and small documents go where they fit best.

The plan says which ranks among the pieces of one length go to which
sequences, so its size depends on the sequence length alone, and each task
places its own pieces.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.tokens import token_ids
from shelfline.runtime import materialize

END = b"\0\0\0\0"  # id 0 ends each document
# Pieces over 1/share of a sequence are large; they form so many groups.
GROUPINGS = ((2, 64), (3, 512), (4, 512))  # (share, groups)

# (count, lengths): so many sequences that hold pieces of these lengths.
Bins = list[tuple[int, tuple[int, ...]]]


def _groups(counts: dict[int, int], n_groups: int) -> list[list[list[int]]]:
    """Lengths from long to short in groups of about equal cardinality: [length, count]."""
    left = [[size, counts[size]] for size in sorted(counts, reverse=True)]
    per = -(-sum(n for _, n in left) // n_groups) if left else 1
    groups, room = [], 0
    for size, n in left:
        while n:
            if not room:
                groups.append([])
                room = per
            take = min(n, room)
            groups[-1].append([size, take])
            n, room = n - take, room - take
    return groups


def _configuration(first: int, sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The fullest set of rounded sizes that holds group ``first``: group -> number.

    ``best[room]`` is how much of that room the groups seen so far can fill;
    at most capacity * groups steps with the number of copies bounded by what
    fits and by what is left.
    """
    room = capacity - sizes[first]
    reach: dict[int, tuple[tuple[int, int], ...]] = {0: ()}
    for g in range(first, len(sizes)):
        available = left[g] - (g == first)
        if not available:
            continue
        for filled, chosen in list(reach.items()):
            for copies in range(1, min((room - filled) // sizes[g], available) + 1):
                reach.setdefault(filled + copies * sizes[g], (*chosen, (g, copies)))
        if room in reach:
            break
    chosen = dict(reach[max(reach)])
    chosen[first] = chosen.get(first, 0) + 1
    return chosen


def _substitute(groups: list[list[list[int]]], use: dict[int, int], times: int) -> Bins:
    """Take the actual lengths for ``times`` uses of a configuration, longest first."""
    slots = [g for g, copies in use.items() for _ in range(copies)]
    runs = []
    for g in slots:
        run, need = [], times
        while need:
            size, n = groups[g][0]
            take = min(n, need)
            run.append([size, take])
            need -= take
            groups[g][0][1] -= take
            if not groups[g][0][1]:
                groups[g].pop(0)
        runs.append(run)
    bins = []
    while times:
        n = min(run[0][1] for run in runs)
        bins.append((n, tuple(run[0][0] for run in runs)))
        for run in runs:
            run[0][1] -= n
            if not run[0][1]:
                run.pop(0)
        times -= n
    return bins


def _fill(bins: Bins, small: dict[int, int], capacity: int) -> Bins:
    """Best fit for small pieces, longest first: each takes the tightest room left."""
    by_room: dict[int, Bins] = {}
    for n, sizes in bins:
        by_room.setdefault(capacity - sum(sizes), []).append((n, sizes))
    rooms = sorted(by_room)
    for size in sorted(small, reverse=True):
        left = small[size]
        while left:
            at = bisect.bisect_left(rooms, size)
            if at == len(rooms):
                per = min(capacity // size, left)
                times = left // per
                found, room = [(times, (size,) * per)], capacity - per * size
                left -= times * per
            else:
                old = rooms[at]
                n, sizes = by_room[old].pop()
                per = min(old // size, left)  # as many copies as fit keep this the tightest room
                times = min(n, left // per)
                found, room = [(times, (*sizes, *(size,) * per))], old - per * size
                left -= times * per
                if n > times:
                    by_room[old].append((n - times, sizes))
                if not by_room[old]:
                    del by_room[old], rooms[at]
            if room not in by_room:
                by_room[room] = []
                bisect.insort(rooms, room)
            by_room[room] += found
    return [b for found in by_room.values() for b in found]


def plan_bins(histogram: dict[int, int], capacity: int) -> Bins:
    """Sequences for pieces given as length -> count, the fewest of several groupings."""
    best: Bins | None = None
    for share, n_groups in GROUPINGS:
        large = {s: n for s, n in histogram.items() if s > capacity // share}
        small = {s: n for s, n in histogram.items() if s <= capacity // share}
        groups, bins = _groups(large, n_groups), []
        sizes = [g[0][0] for g in groups]
        left = [sum(n for _, n in g) for g in groups]
        for first in range(len(groups)):
            while left[first]:
                use = _configuration(first, sizes, left, capacity)
                times = min(left[g] // copies for g, copies in use.items())
                bins += _substitute(groups, use, times)
                for g, copies in use.items():
                    left[g] -= times * copies
        bins = _fill(bins, small, capacity)
        if best is None or sum(n for n, _ in bins) < sum(n for n, _ in best):
            best = bins
    return best or []


def placements(bins: Bins) -> dict[str, np.ndarray]:
    """Where the pieces go: sorted by length and first rank, one row per run of ranks."""
    rows, ranks, sequence = [], {}, 0
    for n, sizes in bins:
        offset = 0
        for size in sizes:
            rank = ranks.get(size, 0)
            rows.append((size, rank, sequence, offset))
            ranks[size] = rank + n
            offset += size
        sequence += n
    table = np.array(sorted(rows), dtype="int64").reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece, numbered within its task among the pieces of its length."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), {}
        for frame in frames:
            rows = []
            for doc, ids in zip(frame["doc_id"], token_ids(frame["text"], tokenizer)):
                ids += END
                n = len(ids) // 4
                first = n % capacity or capacity
                start = 0
                for piece, end in enumerate(range(first, n + 1, capacity)):
                    length = end - start
                    number = seen[length] = seen.get(length, -1) + 1
                    crc = zlib.crc32(ids[4 * start : 4 * end])
                    rows.append((doc, piece, start, length, crc, task, number))
                    start = end
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])
            yield out.astype({"doc_id": "Int64"})

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInPandas(cut, columns)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens and pack these.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only
    documents longer than a sequence are cut; of their pieces the first takes
    what is left over. Null and empty texts are one piece, the end token.
    Repeated rows are each packed; an empty table gives no rows; other columns
    are ignored.
    """
    pieces = materialize(_pieces(docs, tokenizer, capacity, id_col, text_col))
    per_task = pieces.groupBy("length", "task").count()
    totals = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = placements(plan_bins(totals, capacity))
    key = plan["length"] << 44 | plan["rank"]
    sequences, offsets, ranks = plan["sequence"], plan["offset"], plan["rank"]
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select(
        "length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, length.to_numpy() << 44 | rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    ranked = pieces.join(firsts, ["length", "task"])
    return ranked.withColumn("place", place("length", F.col("before") + F.col("number"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )
