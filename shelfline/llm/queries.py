"""Jobs of ``(spark, data_dir)`` that apply the corpus operators to whole tables.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang) and
``labels.parquet`` (doc_id, quality, toxic). Tokenizer files are read from the
folder in ``TOKENIZER_DIR``. Classifiers are fitted on one part of the
documents, chosen by a checksum of the id, and report the rest as held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    alignment,
    bpe,
    decontamination,
    fingerprints,
    language,
    packing,
    pii,
    quality_model,
    quality_rules,
    simhash,
    tokens,
    toxicity,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def held_out(folds: int, fold: int) -> Column:
    """True for the documents whose checksum falls into ``fold`` of ``folds``."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return checksum % folds == fold


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Confirmed toxic documents against all others of the learning folds.

    The class prior is the share of toxic ones among the labelled.
    """
    known = labels.where(~held_out(4, 2)).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0]
    return toxicity.fit_toxicity_model(docs.where(~held_out(4, 2)), known.where("toxic = 1"), prior or 0.0)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprints.fingerprint_documents(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    return packing.pack_documents(read_documents(spark, data_dir), path)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    return tokens.count_tokens(read_documents(spark, data_dir), path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_documents(spark, data_dir)
    model = language.fit_language_model(docs.where(~held_out(3, 1)))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "accepted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_documents(spark, data_dir)
    model = quality_model.fit_quality_model(docs, read_labels(spark, data_dir).where(~held_out(3, 1)))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return simhash.near_duplicates(read_documents(spark, data_dir), shingle=3, max_distance=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.judge_quality(read_documents(spark, data_dir))


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tokens.tokenizer_path("word_bpe_49k.json")
    return bpe.encode_and_decode(read_documents(spark, data_dir), path)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return pii.report_personal_data(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(docs, fit_toxicity(docs, read_labels(spark, data_dir)))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and a digest of their ids."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.benchmark_overlaps(read_documents(spark, data_dir), benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document, with a digest of their groups."""
    paths = map(tokens.tokenizer_path, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignment.align_tokenizers(read_documents(spark, data_dir), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
