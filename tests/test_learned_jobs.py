"""Properties of the jobs whose values are learned or approximate."""

import math

from pyspark.sql import functions as F

from oracle import data_dir
from shelfline.operators import features
from shelfline.plans import features as feature_jobs, ranking
from shelfline.sources.raw import read_raw


def test_approx_buckets_within_allowed_error(spark):
    path = data_dir("sf0.01")
    exact = {r.isbn: r.bucket for r in feature_jobs.avg_rating_buckets(spark, path).collect()}
    approx = feature_jobs.avg_rating_buckets_approx(spark, path).collect()
    assert {r.isbn for r in approx} == set(exact)
    assert all(abs(r.bucket - exact[r.isbn]) <= 1 for r in approx)
    stats = features.item_rating_stats(read_raw(spark, path, "raw_ratings"))
    values = sorted(r.avg_rating for r in stats.where("avg_rating IS NOT NULL").collect())
    n = len(values)
    splits = features.approx_bucketizer(stats, "avg_rating", "b").getSplits()[1:-1]
    targets = [-(-i * n // 100) for i in range(1, 100)]
    for split in splits:
        ranks = [k + 1 for k, v in enumerate(values) if v == split]
        assert any(abs(r - t) <= 0.001 * n + 1 for r in ranks for t in targets)


def test_ranking_jobs(spark, tmp_path):
    path = data_dir("sf0.001")
    out = str(tmp_path / "rank")
    summary = ranking.ranker_training(spark, path, out, version="20240101").first()
    assert summary.n_train > 0 and summary.n_test > 0
    assert 0 <= summary.roc_auc <= 1 and 0 <= summary.accuracy <= 1 and summary.loss > 0
    scores = spark.read.parquet(out + "/test_scores")
    assert scores.count() == summary.n_test
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    emb = spark.read.parquet(out + "/models/20240101/supervised_embeddings")
    assert emb.where(F.size("embedding") != 10).count() == 0
    assert emb.groupBy("field", "category").count().where("count > 1").count() == 0
    store = ranking.model_store(spark, path, str(tmp_path / "store")).collect()
    assert {r.model for r in store} == {"ranker", "supervised_embeddings_model", "rating_feature_model"}
    assert all(r.max_abs_diff == 0.0 for r in store)


def test_batch_scores_lead_back_to_their_samples(spark, sf0001, tmp_path):
    scores = ranking.batch_score(spark, sf0001, str(tmp_path)).cache()
    assert scores.columns == ["book_ratings_id", "sample_no", "book_id", "location", "age", "label", "score"]
    assert scores.select("book_ratings_id", "sample_no").distinct().count() == scores.count() > 0
    per_line = scores.groupBy("book_ratings_id").agg(F.max("sample_no").alias("last"), F.count("*").alias("n"))
    assert per_line.where("last != n").count() == 0
    names = ["book_ratings_id", "book_id", "location", "age"]
    assert scores.select(names).exceptAll(spark.read.parquet(str(tmp_path / "samples_table")).select(names)).count() == 0
