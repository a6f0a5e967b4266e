"""The corpus pipeline from end to end, and models that don't learn from held-out labels."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from shelfline.llm import queries
from shelfline.runtime import materialize


def test_each_stage_works_on_what_the_last_one_kept(spark, sf0001):
    docs = queries.read_documents(spark, sf0001)
    n_docs, columns = docs.count(), docs.columns
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        kept = materialize(stage(spark, docs, sf0001))
        assert kept.columns == columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0, name
        assert docs.count() / 2 < kept.count() <= docs.count(), name
        docs = kept
    assert docs.count() < n_docs
    pieces = materialize(pack(spark, docs, sf0001))
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_labels_of_held_out_documents_change_no_score(spark, sf001, tmp_path):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    jobs = {"toxic": (queries.toxicity_scores, 4, 2), "quality": (queries.quality_scores, 3, 1)}
    for label, (job, parts, held) in jobs.items():
        scores = []
        for changed in (F.col(label), F.when(queries.held_out(parts, held), 1 - F.col(label)).otherwise(F.col(label))):
            folder = str(tmp_path / f"{label}{len(scores)}")
            queries.read_documents(spark, sf001).write.parquet(folder + "/documents.parquet")
            labels.withColumn(label, changed).coalesce(1).write.parquet(folder + "/labels.parquet")
            scores.append({r.doc_id: (r.held_out, round(r.score, 6)) for r in job(spark, folder).collect()})
        assert scores[0] == scores[1], label
        assert {h for h, _ in scores[0].values()} == {True, False}
