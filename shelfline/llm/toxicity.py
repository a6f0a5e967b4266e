"""Toxicity from confirmed examples and unlabelled text.

Only some toxic texts are known and no text is known to be clean, so ordinary
text can't serve as the negative class: part of it is toxic too. The risk of
calling clean text toxic is estimated as the risk on unlabelled text less the
share that toxic text has in it, by the class prior. That difference can't be
negative in truth; where the estimate falls below zero the model has begun to
overfit, and the step is taken back (non-negative risk).

Features are a text's distinct words and word beginnings. Those much more
frequent in confirmed examples than elsewhere enter the linear model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.sampling import chosen
from shelfline.runtime import materialize

BEGINNINGS = (4, 5)
BLOCK = 1 << 18
POSITIVES, UNLABELLED = 2000, 6000  # sampled documents, about
CERTAIN = 0.6
SPACE = re.compile(r"\s")


@lru_cache(maxsize=None)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which code points belong to words; powers of an odd number and of its inverse."""
    word = np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)
    base = 0x9E3779B97F4A7C15
    powers = [np.cumprod(np.full(2 * BLOCK, b, "u8")) for b in (base, pow(base, -1, 1 << 64))]
    return word, *powers


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks that end at white space where there is any near."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + BLOCK, start + 2 * BLOCK - 1)
        end = space.end() if space else start + 2 * BLOCK - 1
        yield text[start:end]
        start = end


def word_features(text: str) -> np.ndarray:
    """Distinct 32-bit hashes of the whole text's words and word beginnings."""
    word, powers, inverse = _tables()
    found = [np.zeros(0, "u4")]
    for block in _blocks(text.lower()):
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), "<u4")
        inside = np.concatenate([[False], word[codes], [False]])
        starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        ends = np.flatnonzero(~inside[1:] & inside[:-1])
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(codes * powers[: len(codes)])])
        for size in (0, *BEGINNINGS):
            a, b = starts, ends
            if size:
                long = b - a > size
                a, b = a[long], a[long] + size
            hashed = (sums[b] - sums[a]) * inverse[a] + np.uint64(size)
            hashed = (hashed ^ hashed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((hashed >> np.uint64(32)).astype("u4"))
    return np.unique(np.concatenate(found))


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        found = np.flatnonzero(np.isin(self.features, word_features(text), assume_unique=True))
        return float(1 / (1 + np.exp(-np.clip(self.weights[found].sum() + self.bias, -500, 500))))


def fit_nonnegative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model by the non-negative risk, logistic loss.

    Inputs are 0/1 matrices of documents by features. Adam with small decay.
    """
    p = np.hstack([positive, np.ones((len(positive), 1))]).astype("f4")
    u = np.hstack([unlabelled, np.ones((len(unlabelled), 1))]).astype("f4")
    w = np.zeros(p.shape[1], "f4")
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -60, 60)))
    for t in range(1, steps + 1):
        fp, fu = p @ w, u @ w
        toxic_as_clean = prior * np.logaddexp(0, fp).mean()
        clean_risk = np.logaddexp(0, fu).mean() - toxic_as_clean
        clean_gradient = sigmoid(fu) @ u / len(u) - prior * (sigmoid(fp) @ p) / len(p)
        if clean_risk >= 0:
            gradient = clean_gradient - prior * (sigmoid(-fp) @ p) / len(p)
        else:
            gradient = -clean_gradient
        gradient[:-1] += 1e-4 * w[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    positives: int = POSITIVES,
    unlabelled: int = UNLABELLED,
) -> ToxicityModel:
    """Fit on confirmed toxic documents and others from ``docs``.

    ``toxic_ids`` has the confirmed ids in its column ``id_col``; ``prior`` is
    the share of toxic texts among all. About ``positives`` confirmed and
    ``unlabelled`` other documents are sampled. Without confirmed examples
    every text scores the prior.
    """
    prior = min(max(prior, 0.001), 0.9)
    toxic = toxic_ids.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    toxic = toxic.where(chosen(F.col("id"), positives / max(toxic.count(), positives), "toxic"))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([word_features(t).view("i4") for t in texts])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordinary = chosen(F.col("id"), unlabelled / max(docs.count(), unlabelled), "unlabelled")
    # At most about ``positives`` ids, so the texts needn't be shuffled to meet them.
    marked = rows.join(F.broadcast(toxic.withColumn("toxic", F.lit(True))), "id", "left").select(
        "text", F.col("toxic").isNotNull().alias("p"), F.coalesce(ordinary, F.lit(False)).alias("u")
    )
    sample = materialize(marked.where("p or u").select("p", "u", features("text").alias("features")))
    sizes = sample.agg(F.count_if("p").alias("p"), F.count_if("u").alias("u")).first()
    empty = ToxicityModel(np.zeros(0, "u4"), np.zeros(0, "f4"), float(np.log(prior / (1 - prior))))
    if not sizes["p"] or not sizes["u"]:
        return empty
    # A telling feature is toxic in at least CERTAIN of its texts, and so frequent among the
    # confirmed that chance would hardly bring it there once for all features (Poisson tail).
    each = sample.select("p", "u", F.explode("features").alias("feature"))
    n_features = max(each.agg(F.approx_count_distinct("feature")).first()[0], 1)
    counted = each.groupBy("feature").agg(F.count_if("p").alias("in_p"), F.count_if("u").alias("in_u"))
    expected = (F.col("in_u") + 1) / sizes["u"] * sizes["p"]
    evidence = F.col("in_p") * F.log(F.col("in_p") / expected) - F.col("in_p") + expected
    # All of them are kept; there are no more than the sampled texts have.
    telling = counted.where((F.col("in_p") * prior >= CERTAIN * expected) & (evidence >= F.log(F.lit(n_features))))
    kept = np.sort(np.array([r["feature"] for r in telling.collect()], "i4").view("u4"))
    if not len(kept):
        return empty

    @F.pandas_udf("array<int>")
    def positions(found: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(np.isin(kept, np.asarray(f, "i4").view("u4"))).astype("i4") for f in found])

    small = sample.select("p", "u", positions("features").alias("at")).toPandas()
    x = np.zeros((len(small), len(kept)), bool)
    for row, at in zip(x, small["at"]):
        row[np.asarray(at, "i4")] = True
    weights, bias = fit_nonnegative(x[small["p"].to_numpy(bool)], x[small["u"].to_numpy(bool)], prior)
    return ToxicityModel(kept, weights, bias)


def toxicity_column(model: ToxicityModel, text_col: str = "text"):
    """Score of each whole text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(F.col(text_col), F.lit("")))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, score and predicted (1 from ``threshold`` on) per document.

    Null and empty texts score as a text without telling words. Repeated rows
    are each returned; an empty table gives no rows; other columns are ignored.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), toxicity_column(model, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
