"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but
the last return the columns of ``docs``; what a stage returns is written as
Parquet and is the next one's ``docs``. Empty tables, null texts and repeated
rows are handled as the operators in ``shelfline.llm`` state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import language, packing, pii, queries, simhash, tokens, toxicity
from shelfline.runtime import materialize


def in_a_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters go."""
    model = language.fit_language_model(docs.where(~queries.held_out(3, 1)))
    return docs.where(language.language_column(model)["accepted"])


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = queries.fit_toxicity(docs, queries.read_labels(spark, data_dir))
    return docs.where(toxicity.toxicity_column(model) < 0.3)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.keep_one_per_group(docs, shingle=3, max_distance=2)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pii.remove_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokens.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", in_a_known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = queries.read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
