"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its character n-grams, hashed into
buckets, and a linear softmax over that mean names its language. Embeddings and
softmax are fitted together by stochastic gradient descent on a bounded sample.
For scoring both fold into one table of buckets by languages, since the mean of
products is the product of the mean.

Part of the sample calibrates the scores: a temperature makes them match how
often they are right. A prediction that is more likely wrong than right is
rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.sampling import sample_per_label

BUCKETS = 1 << 15
GRAMS = (2, 3, 4)
WIDTH = 16
PER_LANGUAGE = 500  # sampled documents for each language
BLOCK = 1 << 18
UNKNOWN = "und"


def subwords(text: str) -> list[np.ndarray]:
    """Bucket of every n-gram of the whole lower-cased text, block by block."""
    text = text.lower()
    found = []
    for start in range(0, len(text), BLOCK):
        block = text[max(start - max(GRAMS) + 1, 0) : start + BLOCK]
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), "<u4")
        fresh = min(start, max(GRAMS) - 1)  # characters that belong to the block before
        for n in GRAMS:
            first = max(fresh - n + 1, 0)
            if len(codes) - first < n:
                continue
            hashed = np.full(len(codes) - first - n + 1, n, "u4")
            for j in range(n):
                hashed = (hashed ^ codes[first + j : len(codes) - n + 1 + j]) * np.uint32(0x9E3779B1)
            found.append((hashed >> np.uint32(17)).astype("i4"))
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # buckets by languages, already divided by the temperature
    accept: float = 0.5

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, accepted); texts without letters are ``und`` and rejected."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0, False
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            total += self.table[buckets].sum(axis=0, dtype="float64")
            n += len(buckets)
        scores = _softmax(total / max(n, 1))
        best = int(scores.argmax())
        return self.languages[best], float(scores[best]), bool(scores[best] >= self.accept)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_numpy(shares: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, n_labels: int, epochs: int = 12, batch: int = 16) -> np.ndarray:
    """Gradient descent on (bucket ids, shares of the text's n-grams) rows.

    Returns the folded table; rows are seen in a fixed random order.
    """
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.3, (BUCKETS, WIDTH)).astype("f4")
    softmax = np.zeros((WIDTH, n_labels), "f4")
    steps = epochs * -(-len(y) // batch)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at : at + batch]
            rate = 4.0 * (1 - step / steps)
            step += 1
            hidden = np.stack([shares[r][1] @ embeddings[shares[r][0]] for r in rows])
            error = _softmax(hidden @ softmax)
            error[np.arange(len(rows)), y[rows]] -= 1
            back = error @ softmax.T
            softmax -= rate / len(rows) * hidden.T @ error
            for r, gradient in zip(rows, back):
                embeddings[shares[r][0]] -= rate * 16 * np.outer(shares[r][1], gradient)
    return embeddings @ softmax


def _temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the raw scores under which the true labels are likeliest."""
    choices = np.geomspace(0.02, 20, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE
) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language.

    The driver gets each sampled document as counts of hash buckets, whose
    number is bounded whatever the text's length. Rows without text, letters or
    language aren't used; without any row every text is ``und``.
    """

    @F.pandas_udf("ids binary, counts binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids, counts = np.unique(np.concatenate([*subwords(text), np.zeros(0, "i4")]), return_counts=True)
            rows.append((ids.astype("i4").tobytes(), counts.astype("i4").tobytes()))
        return pd.DataFrame(rows, columns=["ids", "counts"])

    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = sample_per_label(rows.where(F.col("text").rlike(r"\p{L}")), "id", "lang", per_language)
    sample = rows.select("id", "lang", count("text").alias("c")).select("id", "lang", "c.*").toPandas()
    sample = sample[sample["ids"].map(len) > 0].sort_values("id")
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), "f4"))
    y = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    read = lambda column: [np.frombuffer(b, "i4") for b in sample[column]]
    shares = [(i, (c / c.sum()).astype("f4")) for i, c in zip(read("ids"), read("counts"))]
    check = np.arange(len(y)) % 5 == 4  # a fifth calibrates
    fit = [i for i in range(len(y)) if not check[i] or len(y) < 20]
    table = fit_numpy([shares[i] for i in fit], y[fit], len(languages))
    held = np.flatnonzero(check) if len(y) >= 20 else np.arange(len(y))
    raw = np.stack([shares[i][1] @ table[shares[i][0]] for i in held])
    return LanguageModel(languages, (table / _temperature(raw, y[held])).astype("f4"))


def language_column(model: LanguageModel, text_col: str = "text"):
    """Struct column (lang_pred, score, accepted) of each whole text."""

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return predict(F.coalesce(F.col(text_col), F.lit("")))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred, score and accepted per document.

    Null, empty and letterless texts are ``und`` with score 0. Repeated rows are
    each returned; an empty table gives no rows; other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("doc_id"), language_column(model, text_col).alias("r")).select("doc_id", "r.*")
