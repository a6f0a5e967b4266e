"""Feature encoders: per-item rating statistics, buckets, scaling, one-hot,
multi-hot, vocabulary and identity categories, and frequency indexes.

Fitted state (bucket splits, count range, tag labels) lives in standard
``pyspark.ml`` models so it can be saved once and applied unchanged to later
inputs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Bucketizer,
    CountVectorizerModel,
    MinMaxScaler,
    OneHotEncoder,
    QuantileDiscretizer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.ordering import with_positions, with_running_totals
from shelfline.operators.sequences import rated_lines
from shelfline.runtime import gathered, materialize

# The fixed genre vocabulary of the ranking model, in index order.
GENRE_VOCABULARY = [
    "Film-Noir",
    "Action",
    "Adventure",
    "Horror",
    "Romance",
    "War",
    "Comedy",
    "Western",
    "Documentary",
    "Sci-Fi",
    "Drama",
    "Thriller",
    "Crime",
    "Fantasy",
    "Animation",
    "IMAX",
    "Mystery",
    "Children",
    "Musical",
]

# Identity-category bounds of the ranking model's id inputs.
USER_BOUND = 300000
BOOK_BOUND = 100000
AGE_BOUND = 1000

NUM_RATING_BUCKETS = 100
APPROX_RELATIVE_ERROR = 0.001


# ---------------------------------------------------------------- statistics


def item_rating_stats(raw_ratings: DataFrame, item_col: str = "isbn") -> DataFrame:
    """Per item: lines (valid or not), mean and sample variance of valid ratings.

    Count, sum and sum of squares are exact integers, so the variance
    ``(n*ss - s*s) / (n*(n-1))`` is one correctly rounded division: no
    cancellation error and the same bits on every engine and partitioning.
    """
    lines = rated_lines(raw_ratings)
    return stats_from_sums(
        lines.groupBy(item_col).agg(*rating_sums(F.col("rating")))
    ).withColumnRenamed(item_col, "isbn")


def rating_sums(rating) -> list:
    """Aggregates whose values can be added across batches."""
    return [
        F.count(F.lit(1)).alias("rating_count"),
        F.count(rating).alias("n_valid"),
        F.sum(rating.cast("bigint")).alias("rating_sum"),
        F.sum((rating * rating).cast("bigint")).alias("rating_sumsq"),
    ]


def stats_from_sums(sums: DataFrame) -> DataFrame:
    n = F.col("n_valid").cast("double")
    s = F.col("rating_sum").cast("double")
    ss = F.col("rating_sumsq").cast("double")
    keys = [c for c in sums.columns if c not in ("rating_count", "n_valid", "rating_sum", "rating_sumsq")]
    return sums.select(
        *keys,
        F.col("rating_count").cast("bigint").alias("rating_count"),
        F.when(n > 0, s / n).alias("avg_rating"),
        F.when(n > 1, (n * ss - s * s) / (n * (n - 1))).alias("rating_var"),
    )


def rating_history(book_ratings: DataFrame, key: str, name: str) -> DataFrame:
    """(book_ratings_id, <name>_count, <name>_avg): the ratings with the same ``key`` before each one.

    Totals run over all ratings in order of (key, book_ratings_id), so one key
    with a large share of them is spread over many tasks; what stood before a
    key's first rating is then taken off. Rows without a key have no history.
    """
    rating = F.col("book_rating")
    rows = book_ratings.where(F.col(key).isNotNull()).select(
        key, "book_ratings_id", F.coalesce(rating, F.lit(0)).cast("bigint").alias("points"), rating.isNotNull().cast("bigint").alias("valid")
    )
    running = with_running_totals(rows, [key, "book_ratings_id"], ["points", "valid"], position_col="rows_cum")
    before = materialize(
        running.select(
            key, "book_ratings_id", "rows_cum",
            (F.col("points_cum") - F.col("points")).alias("points_cum"),
            (F.col("valid_cum") - F.col("valid")).alias("valid_cum"),
        )
    )
    totals = ("rows", "points", "valid")
    first = before.groupBy(key).agg(*[F.min(f"{c}_cum").alias(f"{c}_first") for c in totals])
    rows_, points, valid = [F.col(f"{c}_cum") - F.col(f"{c}_first") for c in totals]
    return before.join(first, key).select(
        "book_ratings_id", rows_.alias(f"{name}_count"), F.when(valid > 0, points / valid).alias(f"{name}_avg")
    )


def min_max_scaled(df: DataFrame, col: str, out_col: str) -> DataFrame:
    """(x - min) / (max - min) over all rows; 0.5 everywhere when max == min."""
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi")).first()
    lo, hi = bounds["_lo"], bounds["_hi"]
    x = F.col(col).cast("double")
    if lo is None or hi == lo:
        scaled = F.when(x.isNotNull(), F.lit(0.5))
    else:
        scaled = (x - F.lit(float(lo))) / F.lit(float(hi - lo))
    return df.withColumn(out_col, scaled)


# ------------------------------------------------------------------- buckets


def exact_quantile_splits(df: DataFrame, col: str, num_buckets: int = NUM_RATING_BUCKETS) -> list[float]:
    """Equal-frequency splits with exact ranks, computed without one task.

    Split i (1..num_buckets-1) is the value at rank ceil(i*n/num_buckets) of
    the sorted non-null values. Equal values are counted first, so a value that
    most rows share is one row; running totals then give each value its range
    of ranks, and those whose range holds a wanted rank come to the driver.
    Repeated splits are dropped and -inf / +inf bound the result. Without any
    value there is a single split at zero.
    """
    values = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("v"))
    ranked = materialize(with_running_totals(values.agg(F.count("*").alias("n")), ["v"], ["n"]))
    total = ranked.agg(F.max("n_cum")).first()[0]
    if not total:
        return [float("-inf"), 0.0, float("inf")]
    # ceil(i*total/num_buckets) <= rank holds for the first rank*num_buckets div total splits.
    reached = lambda rank: f"least(({rank}) * {num_buckets} div {total}, {num_buckets - 1})"
    picked = ranked.where(f"{reached('n_cum')} > {reached('n_cum - n')}").select("v").collect()
    return [float("-inf"), *sorted(r["v"] for r in picked), float("inf")]


def exact_bucketizer(df: DataFrame, col: str, out_col: str, num_buckets: int = NUM_RATING_BUCKETS) -> Bucketizer:
    """A fitted ``Bucketizer`` with exact equal-frequency splits."""
    return Bucketizer(
        splits=exact_quantile_splits(df, col, num_buckets),
        inputCol=col,
        outputCol=out_col,
        handleInvalid="keep",
    )


def approx_bucketizer(
    df: DataFrame,
    col: str,
    out_col: str,
    num_buckets: int = NUM_RATING_BUCKETS,
    relative_error: float = APPROX_RELATIVE_ERROR,
) -> Bucketizer:
    """Equal-frequency buckets from mergeable quantile sketches.

    Each split's rank is within ``relative_error * n`` of the exact rank; the
    sketches are merged per partition, so nothing data-sized is collected.
    """
    non_null = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias(col))
    return QuantileDiscretizer(
        numBuckets=num_buckets,
        inputCol=col,
        outputCol=out_col,
        relativeError=relative_error,
        handleInvalid="keep",
    ).fit(non_null)


def rating_feature_model(
    stats: DataFrame,
    num_buckets: int = NUM_RATING_BUCKETS,
    exact: bool = True,
) -> PipelineModel:
    """Fit the rating-feature model once: bucket splits and count range.

    Stages: mean-rating ``Bucketizer`` (exact or sketched splits), then a
    ``MinMaxScaler`` over the rating count. The model is a ``PipelineModel``
    that can be saved and applied unchanged to later statistics.
    """
    stats = stats.withColumn("rating_count_d", F.col("rating_count").cast("double"))
    if exact:
        bucketizer = exact_bucketizer(stats, "avg_rating", "avg_rating_bucket", num_buckets)
    else:
        bucketizer = approx_bucketizer(stats, "avg_rating", "avg_rating_bucket", num_buckets)
    assembler = VectorAssembler(inputCols=["rating_count_d"], outputCol="_count_vec", handleInvalid="keep")
    scaler = MinMaxScaler(inputCol="_count_vec", outputCol="_count_scaled")
    return Pipeline(stages=[bucketizer, assembler, scaler]).fit(stats)


def apply_rating_features(model: PipelineModel, stats: DataFrame) -> DataFrame:
    """Apply a fitted rating-feature model to per-item statistics."""
    prepared = stats.withColumn("rating_count_d", F.col("rating_count").cast("double"))
    out = model.transform(prepared)
    return out.select(
        *stats.columns,
        F.col("avg_rating_bucket").cast("double"),
        vector_to_array("_count_scaled")[0].alias("scaled_rating_count"),
    )


# ------------------------------------------------------------------- one-hot


def year_one_hot(books: DataFrame, year_col: str = "year_of_publication") -> DataFrame:
    """Value-as-position one-hot of the year; invalid years get no vector.

    The encoder is fitted on valid years (non-null, >= 0), so its width is the
    largest valid year plus one and no category is dropped.
    """
    valid = F.col(year_col).isNotNull() & (F.col(year_col) >= 0)
    fit_rows = books.where(valid).select(F.col(year_col).cast("double").alias("_year"))
    if fit_rows.limit(1).count() == 0:
        size = 0
    else:
        encoder = OneHotEncoder(inputCol="_year", outputCol="_hot", dropLast=False).fit(fit_rows)
        size = int(encoder.categorySizes[0])
    return books.select(
        "isbn",
        year_col,
        F.lit(size).cast("int").alias("vector_size"),
        F.when(valid, F.col(year_col)).cast("int").alias("hot_index"),
    )


# ---------------------------------------------------------------------- tags


def explode_tags(items: DataFrame, id_col: str = "movie_id", tags_col: str = "genres", delimiter: str = "|") -> DataFrame:
    """One row per delimited piece, as written; empty pieces stay."""
    pattern = "\\" + delimiter if delimiter in "|.^$*+?()[]{}\\" else delimiter
    return items.where(F.col(tags_col).isNotNull()).select(
        id_col,
        F.posexplode(F.split(F.col(tags_col), pattern, -1)).alias("_pos", "tag"),
    ).select(id_col, (F.col("_pos") + 1).cast("int").alias("seq_pos"), "tag")


def tag_index(tags: DataFrame, tag_col: str = "tag") -> DataFrame:
    """(tag, tag_count, tag_index) with index 0 for the most frequent tag.

    Counting is a grouped aggregate; the ordering runs over the distinct tag
    vocabulary with range partitioning, never over the exploded rows.
    """
    counts = tags.groupBy(tag_col).agg(F.count(F.lit(1)).alias("tag_count"))
    ranked = with_positions(counts, [F.col("tag_count").desc(), F.col(tag_col).asc()], "_pos")
    return ranked.select(
        F.col(tag_col).alias("tag"),
        "tag_count",
        F.col("_pos").cast("int").alias("tag_index"),
    )


def multi_hot(items: DataFrame, tags: DataFrame, index: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """Per item: vector width and the sorted distinct tag indexes.

    The index is a vocabulary table (one row per distinct tag), joined by
    tag; items without tags get an empty list.
    """
    size = index.agg(F.count(F.lit(1))).first()[0]
    per_item = (
        tags.join(index.select("tag", "tag_index"), "tag")
        .groupBy(id_col)
        .agg(F.array_sort(F.collect_set("tag_index")).alias("tag_indexes"))
    )
    return (
        items.select(id_col)
        .join(per_item, id_col, "left")
        .select(
            id_col,
            F.lit(size).cast("int").alias("vector_size"),
            F.coalesce("tag_indexes", F.array().cast("array<int>")).alias("tag_indexes"),
        )
    )


def tag_profiles(lines: DataFrame, item_tags: DataFrame, index: DataFrame, size: int, user_col: str = "user_id", id_col: str = "movie_id", top: int = 5) -> DataFrame:
    """Per reader: the sum of the multi-hot vectors of all their lines' items.

    ``item_tags`` is what ``multi_hot`` returns. Lines are counted per reader
    and item first, so a heavy reader's lines never meet in one task; the final
    lists are no longer than the tag vocabulary. ``top_tags`` names the tags with
    the largest sums, ties by index. Readers without any tag have empty lists.
    """
    counted = gathered(lines, user_col, id_col).groupBy(user_col, id_col).agg(F.count(F.lit(1)).alias("n"))
    sums = (
        counted.join(item_tags.select(id_col, "tag_indexes"), id_col, "left")
        .select(user_col, "n", F.explode_outer("tag_indexes").alias("tag_index"))
        .groupBy(user_col, "tag_index")
        .agg(F.sum("n").alias("n"))
        .join(index.select("tag_index", "tag"), "tag_index", "left")
    )
    entry = F.when(F.col("tag_index").isNotNull(), F.struct("tag_index", "n", "tag"))
    by_sum = F.array_sort(F.transform("_t", lambda t: F.struct((-t["n"]).alias("n"), t["tag_index"], t["tag"])))
    return (
        sums.groupBy(user_col)
        .agg(F.array_sort(F.collect_list(entry)).alias("_t"))
        .select(
            user_col,
            F.lit(size).cast("int").alias("vector_size"),
            F.transform("_t", lambda t: t["tag_index"]).alias("tag_indexes"),
            F.transform("_t", lambda t: t["n"]).alias("tag_counts"),
            F.transform(F.slice(by_sum, 1, top), lambda t: t["tag"]).alias("top_tags"),
        )
    )


def multi_hot_vectors(
    df: DataFrame, tags_col: str, vocabulary: list[str], out_col: str = "multi_hot"
) -> DataFrame:
    """Sparse 0/1 vectors over a fixed tag vocabulary (repeats count once).

    ``tags_col`` is an array of tags; unknown tags are ignored.
    """
    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tags_col, outputCol=out_col, binary=True)
    return model.transform(df)


def vocabulary_index(df: DataFrame, col: str, vocabulary: list[str], out_col: str) -> DataFrame:
    """Index against a fixed vocabulary; other values get len(vocabulary)."""
    model = StringIndexerModel.from_labels(
        vocabulary, inputCol=col, outputCol="_vocab_index", handleInvalid="keep"
    )
    return model.transform(df).withColumn(out_col, F.col("_vocab_index").cast("int")).drop("_vocab_index")


# -------------------------------------------------------- bounded categories


def identity_category(col, bound: int):
    """The value itself when 0 <= value < bound, else the extra category ``bound``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull() & (c >= 0) & (c < bound), c).otherwise(F.lit(bound)).cast("int")


def frequency_index(df: DataFrame, field: str, col: str) -> DataFrame:
    """(field, value, value_count, value_index): index 0 for the most frequent."""
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
    ranked = with_positions(counts, [F.col("value_count").desc(), F.col("value").asc()], "_pos")
    return ranked.select(
        F.lit(field).alias("field"),
        "value",
        "value_count",
        F.col("_pos").cast("int").alias("value_index"),
    )
