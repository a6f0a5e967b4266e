"""Recommendations without learned vectors: by shared tags, and by popularity in a country."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.cleaning import strip
from shelfline.operators.ordering import with_positions
from shelfline.runtime import materialize

SETS_AT_ONCE = 100_000  # sets of tags that a task holds
BLOCK_ENTRIES = 2_000_000  # tags of sets, times viewers, that are compared at once
TASK_ENTRIES = 200_000_000  # and that are worth a task of their own


def tag_matches(profiles: DataFrame, items: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """(user_id, rec_rank, movie_id, cosine): the k unrated items whose tags best match each profile.

    ``profiles`` has (user_id, tag_indexes, tag_counts), ``items`` (movie_id,
    tag_indexes, n_lines) and ``rated`` distinct (user_id, movie_id). Ties go to
    the item with more lines, then to the smaller id.

    Items with equal tags have equal cosines, so profiles are compared with the
    distinct sets of tags, see ``matching_sets``. Only the sets that can reach the
    first k places are then opened, each no further than k unrated items. Equal
    cosines are told exactly while a profile's counts add up to less than 90 million.
    """
    order = ["tag_indexes", F.col("n_lines").desc(), "movie_id"]
    at = materialize(with_positions(items.where(F.size("tag_indexes") > 0), order, "at"))
    first = F.min(F.struct((-F.col("n_lines")).alias("n"), "movie_id")).alias("first")
    sets = materialize(at.groupBy("tag_indexes").agg(F.min("at").alias("tag_set"), F.count(F.lit(1)).alias("n_items"), first))
    placed = materialize(
        at.join(sets, "tag_indexes").select("tag_set", (F.col("at") - F.col("tag_set")).alias("place"), "movie_id", "n_lines")
    )

    seen = rated.join(placed, "movie_id").groupBy("user_id", "tag_set").agg(F.count(F.lit(1)).alias("n_rated"))
    seen = seen.groupBy("user_id").agg(F.collect_list(F.struct("tag_set", "n_rated")).alias("seen"))
    seen = seen.select("user_id", F.transform("seen", lambda s: s["tag_set"]).alias("seen_sets"), F.transform("seen", lambda s: s["n_rated"]).alias("n_rated"))
    viewers = materialize(profiles.where(F.size("tag_indexes") > 0).select("user_id", "tag_indexes", "tag_counts").join(seen, "user_id", "left"))
    n_viewers, n_sets = viewers.count(), sets.count()
    parts = max(1, math.ceil(n_sets / SETS_AT_ONCE))
    opened = None
    for part in range(parts):
        some = sets.where(F.pmod(F.xxhash64("tag_set"), F.lit(parts)) == part)
        more = matching_sets(viewers, n_viewers, some, k)
        opened = more if opened is None else opened.unionByName(more)

    found = opened.withColumn("place", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_places") - 1)))
    found = found.join(placed, ["tag_set", "place"]).join(rated, ["user_id", "movie_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("match"), F.desc("n_lines"), "movie_id")
    ranked = found.withColumn("rec_rank", F.row_number().over(best)).where(F.col("rec_rank") <= k)
    return ranked.select("user_id", "rec_rank", "movie_id", "cosine")


def matching_sets(viewers: DataFrame, n_viewers: int, sets: DataFrame, k: int) -> DataFrame:
    """(user_id, tag_set, n_places, match, cosine): the sets that may hold one of a viewer's k best unrated items.

    Each viewer meets all ``sets`` inside one task, and only the best leave it.
    ``n_places`` is how far a set has to be opened; ``match`` orders like the cosine.
    """
    held = sets.toArrow().sort_by("tag_set").combine_chunks()
    ids, n_items = held["tag_set"].to_numpy(), held["n_items"].to_numpy()
    tags = held["tag_indexes"].combine_chunks()
    n_tags = tags.value_lengths().to_numpy()
    heads = [(h["n"], h["movie_id"]) for h in held["first"].to_pylist()]
    head = np.empty(len(ids), "int64")
    head[sorted(range(len(ids)), key=heads.__getitem__)] = np.arange(len(ids))
    shared = viewers.sparkSession.sparkContext.broadcast((ids, n_items, n_tags, tags.flatten().to_numpy(), head))
    n_entries = int(n_tags.sum())
    block = max(1, BLOCK_ENTRIES // max(1, n_entries))

    def rows_of(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The lists' values, and the row of each."""
        return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, n_items, n_tags, tags, head = shared.value
        starts = np.cumsum(n_tags) - n_tags
        for batch in (b.slice(at, block) for b in batches for at in range(0, b.num_rows if len(ids) else 0, block)):
            tag, row = rows_of(batch.column("tag_indexes"))
            counts = np.zeros((batch.num_rows, max(tag.max(), tags.max()) + 1))
            counts[row, tag] = batch.column("tag_counts").flatten().to_numpy()
            dots = np.add.reduceat(counts[:, tags], starts, axis=1)
            match = dots * dots / n_tags
            n_rated = np.zeros(match.shape, "int64")
            seen, row = rows_of(batch.column("seen_sets"))
            at = np.searchsorted(ids, seen).clip(max=len(ids) - 1)
            known = ids[at] == seen
            n_rated[row[known], at[known]] = batch.column("n_rated").flatten().to_numpy()[known]
            match[n_rated >= n_items] = 0
            # Every set left has an unrated item, so k of them are enough, with those that tie.
            least = np.partition(match, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
            row, at = np.nonzero((match >= least[:, None]) & (match > 0))
            by = np.lexsort((head[at], -match[row, at], row))
            row, at = row[by], at[by]
            matched, rated = match[row, at], n_rated[row, at]

            def before(values: np.ndarray, group: np.ndarray) -> np.ndarray:
                """Sum of the viewer's values that stand before each row's group."""
                total = np.cumsum(values) - values
                return total[group] - total[np.searchsorted(row, row)]

            new = np.r_[True, (row[1:] != row[:-1]) | (matched[1:] != matched[:-1])][: len(row)]
            tie = np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
            better = before(n_items[at] - rated, tie)
            # Among equal matches, an unrated first item comes before all items of the later sets.
            kept = (better < k) & (before((rated == 0).astype("int64"), np.arange(len(row))) < k)
            row, at, matched, rated, better = (x[kept] for x in (row, at, matched, rated, better))
            lengths = np.sqrt((counts * counts).sum(1))
            yield pa.RecordBatch.from_pydict({
                "user_id": batch.column("user_id").take(pa.array(row)),
                "tag_set": ids[at],
                "n_places": np.minimum(n_items[at], rated + k - better),
                "match": matched,
                "cosine": dots[row, at] / (lengths[row] * np.sqrt(n_tags[at])),
            })

    tasks = max(1, min(n_viewers, n_viewers * n_entries // TASK_ENTRIES))
    return viewers.repartition(tasks, "user_id").mapInArrow(search, "user_id long, tag_set long, n_places long, match double, cosine double")


def country(location: str) -> Column:
    """Lower-case text after the last comma; empty if there is none or it is "n/a"."""
    last = F.lower(strip(F.substring_index(location, ",", -1)))
    return F.when(F.contains(F.col(location), F.lit(",")) & (last != "n/a"), last).otherwise("")


def popular_by_country(likes: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """(country, rec_rank, isbn, country_likes, total_likes): the k books most liked in each country.

    ``likes`` has distinct (user_id, isbn) and ``users`` (user_id, location). The
    country "" stands for an unknown one and counts the likes of all. Ties go to
    the book with more likes in all, then to the smaller ISBN; places without a
    like in the country are filled in the same order.
    """
    homes = users.select("user_id", country("location").alias("country")).distinct()
    totals = materialize(likes.groupBy("isbn").agg(F.count(F.lit(1)).alias("total_likes")))
    # The k most liked of all are enough to fill any country's list.
    top = totals.orderBy(F.desc("total_likes"), "isbn").limit(k).collect()
    filler = F.array(*[F.struct(F.lit(r["isbn"]), F.lit(r["total_likes"])) for r in top]).cast(
        "array<struct<isbn:string,total_likes:bigint>>"
    )
    countries = homes.select("country").union(homes.sparkSession.createDataFrame([("",)], "country string")).distinct()
    fill = countries.select("country", F.inline(filler))
    fill = fill.withColumn("country_likes", F.when(F.col("country") == "", F.col("total_likes")).otherwise(0))
    own = likes.join(homes.where("country != ''"), "user_id").groupBy("country", "isbn").agg(F.count(F.lit(1)).alias("country_likes"))
    columns = ["country", "isbn", "country_likes", "total_likes"]
    own = own.join(totals, "isbn").select(columns)
    order = Window.partitionBy("country").orderBy(F.desc("country_likes"), F.desc("total_likes"), "isbn")
    # Each country's own k best come first, so that its list is short when the fillers join it.
    own = own.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")
    both = own.unionByName(fill.select(columns)).groupBy("country", "isbn").agg(
        F.max("country_likes").alias("country_likes"), F.max("total_likes").alias("total_likes")
    )
    ranked = both.withColumn("rec_rank", F.row_number().over(order)).where(F.col("rec_rank") <= k)
    return ranked.select("country", "rec_rank", "isbn", "country_likes", "total_likes")
