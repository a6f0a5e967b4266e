"""Ranking jobs: split, model inputs, supervised vectors, ranker, scores, store.

All of them start from the samples table as ``build_training_samples``
writes it. Training uses the train split only; evaluation uses the test split.
"""

from __future__ import annotations

import datetime
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators import categories, features, metrics, ranking
from shelfline.plans.common_sql import SAMPLES, with_ctes
from shelfline.plans.prepare import SAMPLES_SCHEMA, build_training_samples, samples_table
from shelfline.runtime import new_output_dir
from shelfline.sources.files import SAMPLE_MISSING_TOKEN, read_csv, write_and_read, write_table
from shelfline.sources.raw import read_raw

SPLITS = ("train", "validation", "test")
TUNED_WIDTHS = (32, 64, 128)
# Beside the rating line's id, these tell the samples of one line apart.
SAMPLE_NAMES = ("book_id", "location", "age")


def _out(spark: SparkSession, name: str, output_dir: str | None) -> str:
    return output_dir or new_output_dir(spark, name)


def model_version(today: datetime.date | None = None) -> str:
    """Version folder name: the training date as YYYYMMDD."""
    return (today or datetime.datetime.now(datetime.timezone.utc).date()).strftime("%Y%m%d")


def load_labeled_samples(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Typed training rows with a binary label from the written samples CSV.

    The field text "0" marks a missing value: missing numbers read as 0 and
    missing text as the empty string. Records with the wrong number of fields
    or an unparsable number are dropped. Spark checks only the columns that a
    query reads, so the whole records are read once into ``table_path``.
    """
    rows = read_csv(spark, path, SAMPLES_SCHEMA, nullValue=SAMPLE_MISSING_TOKEN, mode="DROPMALFORMED")
    numbers = [f.name for f in rows.schema.fields if f.dataType.typeName() in ("long", "integer")]
    texts = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
    filled = rows.fillna(0, subset=numbers).fillna("", subset=texts)
    return write_and_read(filled.withColumn("label", (F.col("book_rating") >= 6).cast("double")), table_path)


def labeled_sample_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the written samples back as labelled training rows."""
    out = _out(spark, "labeled_sample_load", output_dir)
    build_training_samples(spark, data_dir, out)
    return load_labeled_samples(spark, out + "/samples", out + "/labeled_samples")


def dataset_split(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Disjoint train / validation / test sets, written as three tables."""
    out = _out(spark, "dataset_split", output_dir)
    split = ranking.dataset_split(samples_table(spark, data_dir, out))
    for name in SPLITS:
        write_table(split.where(F.col("split") == name).drop("split"), f"{out}/{name}")
    return split.select("book_ratings_id", "split")


def ranker_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Model inputs of every sample with a rating."""
    out = _out(spark, "ranker_features", output_dir)
    return ranking.ranker_features(samples_table(spark, data_dir, out))


def _split_features(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Model inputs with their split, which follows from the key alone."""
    samples = samples_table(spark, data_dir, out)
    ranking.scaling_ranges(samples).write.mode("overwrite").parquet(out + "/scaling_ranges")
    feats = ranking.dataset_split(ranking.ranker_features(samples, keep=SAMPLE_NAMES))
    return write_and_read(feats, out + "/ranker_features")


def _train(spark: SparkSession, data_dir: str, out: str):
    feats = _split_features(spark, data_dir, out)
    train = feats.where(F.col("split") == "train").cache()
    fm = write_and_read(ranking.fit_supervised_embeddings(train), out + "/supervised_embeddings_model")
    emb = write_and_read(ranking.embedding_table(fm, spark), out + "/supervised_embeddings")
    mlp = ranking.fit_ranker(train, emb)
    train.unpersist()
    return feats, fm, emb, mlp


def supervised_embeddings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """10-wide vectors per reader, book and age category, learned from the label."""
    out = _out(spark, "supervised_embeddings", output_dir)
    train = _split_features(spark, data_dir, out).where(F.col("split") == "train").cache()
    fm = ranking.fit_supervised_embeddings(train)
    train.unpersist()
    return ranking.embedding_table(fm, spark)


def user_cold_start_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Readers and books that the ranker doesn't know, counted per field."""
    out = _out(spark, "user_cold_start_report", output_dir)
    train = _split_features(spark, data_dir, out).where(F.col("split") == "train")
    users, books = spark.read.parquet(out + "/users"), spark.read.parquet(out + "/books")
    return ranking.cold_start_counts(users, train, "user", "user_id", "user_category", features.USER_BOUND).unionByName(
        ranking.cold_start_counts(books, train, "book", "book_id", "book_category", features.BOOK_BOUND)
    )


def ranker_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, widths: tuple[int, ...] = TUNED_WIDTHS
) -> DataFrame:
    """Choose the width of the ranker's hidden layers by loss on the validation set.

    All models share the vectors learned from the train set. Only the chosen one
    is measured on the test set; ties go to the smaller width.
    """
    out = _out(spark, "ranker_tuning", output_dir)
    feats = _split_features(spark, data_dir, out)
    train = feats.where(F.col("split") == "train").cache()
    emb = write_and_read(
        ranking.embedding_table(ranking.fit_supervised_embeddings(train), spark), out + "/supervised_embeddings"
    )

    def measure(model, split: str, width: int) -> tuple[float, float]:
        rows = feats.where(F.col("split") == split)
        scores = write_and_read(ranking.score(model, rows, emb), f"{out}/scores/{split}-{width}")
        return metrics.loss_and_accuracy(scores).first()["loss"], metrics.roc_auc(scores).first()[0]

    models = {w: ranking.fit_ranker(train, emb, hidden_layers=(w, w)) for w in sorted(widths)}
    train.unpersist()
    validation = {w: measure(model, "validation", w) for w, model in models.items()}
    best = min(models, key=lambda w: math.inf if validation[w][0] is None else validation[w][0])
    test = measure(models[best], "test", best)
    return spark.createDataFrame(
        [(w, *validation[w], w == best, *(test if w == best else (None, None))) for w in models],
        "hidden_units INT, validation_loss DOUBLE, validation_roc_auc DOUBLE, chosen BOOLEAN, "
        "test_loss DOUBLE, test_roc_auc DOUBLE",
    )


def save_models(fm: DataFrame, emb: DataFrame, mlp, path: str, ranges: DataFrame | None = None) -> str:
    """Write the fitted models and vectors under one version folder, replacing it.

    With ``ranges``, the folder can also scale and score new pairs of reader and book.
    """
    if ranges is not None:
        ranges.write.mode("overwrite").parquet(path + "/scaling_ranges")
    fm.write.mode("overwrite").parquet(path + "/supervised_embeddings_model")
    emb.write.mode("overwrite").parquet(path + "/supervised_embeddings")
    mlp.write().overwrite().save(path + "/ranker")
    return path


def load_models(spark: SparkSession, path: str):
    fm = spark.read.parquet(path + "/supervised_embeddings_model")
    emb = spark.read.parquet(path + "/supervised_embeddings")
    mlp = MultilayerPerceptronClassificationModel.load(path + "/ranker")
    return fm, emb, mlp


def ranker_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Train on the train split, evaluate on the test split, save the models.

    Prints the first twelve test scores beside their labels and returns one
    row of training/test sizes and test loss, accuracy, ROC and PR areas.
    """
    out = _out(spark, "ranker_training", output_dir)
    feats, fm, emb, mlp = _train(spark, data_dir, out)
    ranges = spark.read.parquet(out + "/scaling_ranges")
    save_models(fm, emb, mlp, f"{out}/models/{version or model_version()}", ranges)
    test = feats.where(F.col("split") == "test")
    scores = write_and_read(ranking.score(mlp, test, emb), out + "/test_scores")
    metrics.prediction_report(scores, 12, "book_ratings_id").show(12, truncate=False)
    return _evaluation(feats, scores)


def _evaluation(feats: DataFrame, scores: DataFrame) -> DataFrame:
    """One row: sizes of the train and test sets, and the metrics of the test scores."""
    la = metrics.loss_and_accuracy(scores).first()
    roc, pr = metrics.roc_auc(scores).first()[0], metrics.pr_auc(scores).first()[0]
    n_train = feats.where(F.col("split") == "train").count()
    return feats.sparkSession.createDataFrame(
        [(n_train, la["n_rows"], la["loss"], la["accuracy"], roc, pr)],
        "n_train BIGINT, n_test BIGINT, loss DOUBLE, accuracy DOUBLE, roc_auc DOUBLE, pr_auc DOUBLE",
    )


def ranker_training_all_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, version: str | None = None
) -> DataFrame:
    """Train and evaluate the ranker with text categories beside reader, book and age.

    The rows, network and metrics are those of ``ranker_training``. The vectors
    of all categories and the network are saved under ``all_features`` in the
    output folder.
    """
    out = _out(spark, "ranker_training_all_features", output_dir)
    texts = ("location", "book_title", "book_author", "publisher")
    rows = ranking.ranker_features(samples_table(spark, data_dir, out), keep=texts)
    feats = write_and_read(ranking.dataset_split(rows), out + "/features")
    train = feats.where(F.col("split") == "train")
    path = f"{out}/all_features/{version or model_version()}"
    vectors = write_and_read(categories.learn_vectors(train), path + "/category_vectors")
    model = ranking.fit_network(categories.with_vectors(train, vectors))
    model.write().overwrite().save(path + "/ranker")
    test = model.transform(categories.with_vectors(feats.where(F.col("split") == "test"), vectors))
    scores = test.select("book_ratings_id", "label", vector_to_array("probability")[1].alias("score"))
    return _evaluation(feats, write_and_read(scores, out + "/test_scores"))


def batch_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Probability of a good rating for every held-out (test) sample.

    A rating line may have several samples, numbered by ``sample_no`` from 1.
    ``model_path`` is a version folder of ``save_models``; without one a model
    is trained first.
    """
    out = _out(spark, "batch_score", output_dir)
    if model_path:
        feats = _split_features(spark, data_dir, out)
    else:
        ranker_training(spark, data_dir, out, version="current")
        feats, model_path = spark.read.parquet(out + "/ranker_features"), out + "/models/current"
    _, emb, mlp = load_models(spark, model_path)
    scored = ranking.with_score(mlp, feats.where(F.col("split") == "test"), emb)
    number = F.row_number().over(Window.partitionBy("book_ratings_id").orderBy(*SAMPLE_NAMES))
    return scored.select("book_ratings_id", number.alias("sample_no"), *SAMPLE_NAMES, "label", "score")


def model_store(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the feature model and the ranker under a version folder and reload.

    Returns, per stored model, its path and whether the reloaded copy
    reproduces the original's output on the test rows.
    """
    out = _out(spark, "model_store", output_dir)
    version_dir = f"{out}/models/{model_version()}"
    feats, fm, emb, mlp = _train(spark, data_dir, out)
    stats = write_and_read(features.item_rating_stats(read_raw(spark, data_dir, "raw_ratings")), out + "/item_stats")
    rating_model = features.rating_feature_model(stats)
    rating_model.write().overwrite().save(version_dir + "/rating_feature_model")
    save_models(fm, emb, mlp, version_dir)
    fm2, emb2, mlp2 = load_models(spark, version_dir)
    rating_model2 = PipelineModel.load(version_dir + "/rating_feature_model")
    test = write_and_read(
        feats.where(F.col("split") == "test").withColumn("_row", F.monotonically_increasing_id()),
        out + "/check_rows",
    )
    first = mlp.transform(ranking.with_embeddings(test, emb)).select(
        "_row", vector_to_array("probability")[1].alias("a")
    )
    second = mlp2.transform(ranking.with_embeddings(test, emb2)).select(
        "_row", vector_to_array("probability")[1].alias("b")
    )
    diff = first.join(second, "_row").agg(F.count("*"), F.max(F.abs(F.col("a") - F.col("b")))).first()
    fm_first = ranking.factor_probability(fm, test).select("_row", F.col("fm_probability").alias("a"))
    fm_second = ranking.factor_probability(fm2, test).select("_row", F.col("fm_probability").alias("b"))
    fm_diff = fm_first.join(fm_second, "_row").agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    rated = features.apply_rating_features(rating_model, stats).select(
        "isbn", F.coalesce("avg_rating_bucket", F.lit(-1.0)).alias("a"), F.col("scaled_rating_count").alias("x")
    )
    rated2 = features.apply_rating_features(rating_model2, stats).select(
        F.col("isbn").alias("isbn2"), F.coalesce("avg_rating_bucket", F.lit(-1.0)).alias("b"), F.col("scaled_rating_count").alias("y")
    )
    apart = F.greatest(F.abs(F.col("a") - F.col("b")), F.abs(F.col("x") - F.col("y")))
    rating_diff = rated.join(rated2, F.col("isbn").eqNullSafe(F.col("isbn2"))).agg(F.count("*"), F.max(apart)).first()
    return spark.createDataFrame(
        [
            ("ranker", version_dir + "/ranker", int(diff[0]), float(diff[1] or 0.0)),
            ("supervised_embeddings_model", version_dir + "/supervised_embeddings_model", int(diff[0]), float(fm_diff or 0.0)),
            ("rating_feature_model", version_dir + "/rating_feature_model", int(rating_diff[0]), float(rating_diff[1] or 0.0)),
        ],
        "model STRING, path STRING, n_checked BIGINT, max_abs_diff DOUBLE",
    )


# Reference SQL (DuckDB) for the exact jobs of this module.

DATASET_SPLIT_SQL = with_ctes(
    SAMPLES,
    "SELECT CAST(book_ratings_id AS BIGINT) AS book_ratings_id, "
    "CASE WHEN h < 8 THEN 'train' WHEN h < 9 THEN 'validation' ELSE 'test' END AS split FROM ("
    "SELECT book_ratings_id, CAST('0x' || substr(md5(concat_ws(':', 42, book_ratings_id)), 1, 15) AS BIGINT) % 10 "
    "AS h FROM samples)",
)

USER_COLD_START_REPORT_SQL = with_ctes(
    SAMPLES
    + """, train AS (
  SELECT user_id, book_id FROM samples WHERE book_rating IS NOT NULL
    AND CAST('0x' || substr(md5(concat_ws(':', 42, book_ratings_id)), 1, 15) AS BIGINT) % 10 < 8
), ids AS (
  SELECT DISTINCT 'user' AS field, user_id AS id, user_id BETWEEN 0 AND 299999 AS inside,
         user_id IN (SELECT user_id FROM train) AS seen FROM users
  UNION ALL
  SELECT 'book', book_id, book_id BETWEEN 0 AND 99999, book_id IN (SELECT book_id FROM train) FROM books
)""",
    "SELECT field, count(*) AS n_ids, count(*) FILTER (WHERE NOT inside) AS n_out_of_range, "
    "count(*) FILTER (WHERE inside AND NOT seen) AS n_no_vector, "
    "count(*) FILTER (WHERE NOT inside OR NOT seen) AS n_unknown FROM ids GROUP BY field",
)

RANKER_FEATURES_SQL = with_ctes(
    SAMPLES
    + """, rated_samples AS (SELECT * FROM samples WHERE book_rating IS NOT NULL
), b AS (
  SELECT min(year_of_publication) AS ylo, max(year_of_publication) AS yhi,
         min("timestamp") AS tlo, max("timestamp") AS thi FROM rated_samples
)""",
    """SELECT CAST(book_ratings_id AS BIGINT) AS book_ratings_id,
  CASE WHEN book_rating >= 6 THEN 1.0 ELSE 0.0 END AS label,
  CASE WHEN year_of_publication IS NULL THEN 0.0 WHEN yhi = ylo THEN 0.5
       ELSE CAST(year_of_publication - ylo AS DOUBLE) / CAST(yhi - ylo AS DOUBLE) END AS year_scaled,
  CASE WHEN "timestamp" IS NULL THEN 0.0 WHEN thi = tlo THEN 0.5
       ELSE CAST("timestamp" - tlo AS DOUBLE) / CAST(thi - tlo AS DOUBLE) END AS timestamp_scaled,
  CAST(CASE WHEN user_id < 300000 THEN user_id ELSE 300000 END AS INTEGER) AS user_category,
  CAST(CASE WHEN age >= 0 AND age < 1000 THEN age ELSE 1000 END AS INTEGER) AS age_category,
  CAST(CASE WHEN book_id < 100000 THEN book_id ELSE 100000 END AS INTEGER) AS book_category
FROM rated_samples, b""",
)

LABELED_SAMPLE_LOAD_SQL = with_ctes(
    SAMPLES,
    """SELECT CAST(book_ratings_id AS BIGINT) AS book_ratings_id, coalesce(user_id, 0) AS user_id,
  CASE WHEN location IS NULL OR location = '0' THEN '' ELSE location END AS location,
  coalesce(age, 0) AS age, CAST(book_id AS BIGINT) AS book_id,
  CASE WHEN isbn IS NULL OR isbn = '0' THEN '' ELSE isbn END AS isbn,
  CASE WHEN book_title IS NULL OR book_title = '0' THEN '' ELSE book_title END AS book_title,
  CASE WHEN book_author IS NULL OR book_author = '0' THEN '' ELSE book_author END AS book_author,
  coalesce(year_of_publication, 0) AS year_of_publication,
  CASE WHEN publisher IS NULL OR publisher = '0' THEN '' ELSE publisher END AS publisher,
  coalesce(book_rating, 0) AS book_rating, coalesce("timestamp", 0) AS "timestamp",
  CASE WHEN coalesce(book_rating, 0) >= 6 THEN 1.0 ELSE 0.0 END AS label
FROM samples""",
)
