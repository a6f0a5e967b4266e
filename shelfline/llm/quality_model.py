"""Quality classifier as a sparse ensemble of rules.

Small boosted trees over text statistics propose rules: each path from a root
is a conjunction of thresholds. A logistic model with an absolute-value penalty
then keeps few of them, and the result is a Spark column expression, so scoring
runs without Python and the rules can be read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.sampling import sample_per_label
from shelfline.llm.text import text_statistics

STATISTICS = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "variety": "n_distinct_words / n_words",
    "symbols": "n_symbols / n_words",
    "exclaims": "n_exclaims / n_words",
    "upper": "n_upper / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
}
PER_LABEL = 5000  # sampled documents of either label
TREES, DEPTH = 40, 3

# (statistic, above, threshold): one condition of a rule.
Rule = tuple[tuple[int, bool, float], ...]


def quality_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the ratios above; a text without words has zero in each."""
    stats = text_statistics(docs, id_col, text_col)
    ratio = lambda e: F.when(F.col("n_words") > 0, F.expr(e).cast("double")).otherwise(0.0)
    return stats.select("doc_id", *[ratio(e).alias(name) for name, e in STATISTICS.items()])


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for column, above, threshold in rule:
        out &= (x[:, column] > threshold) == above
    return out


def _grow(x: np.ndarray, rest: np.ndarray, path: Rule, rules: dict[Rule, None]) -> np.ndarray:
    """Fit one tree to what is left to explain; returns its values, adds its paths."""
    value = np.full(len(x), rest.mean())
    if len(path) == DEPTH or len(x) < 20:
        return value
    best = (1e-9, None)
    for column in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, column], np.linspace(0.02, 0.98, 33))):
            right = x[:, column] > cut
            n = right.sum()
            if 5 <= n <= len(x) - 5:
                gain = n * (len(x) - n) / len(x) * (rest[right].mean() - rest[~right].mean()) ** 2
                best = max(best, (gain, (column, float(cut))), key=lambda b: b[0])
    if best[1]:
        column, cut = best[1]
        for above in (False, True):
            side = (x[:, column] > cut) == above
            rule = (*path, (column, above, cut))
            rules[rule] = None
            value[side] = _grow(x[side], rest[side], rule, rules)
    return value


def propose_rules(x: np.ndarray, y: np.ndarray) -> list[Rule]:
    """Paths of boosted trees, each grown on a random half of the rows."""
    rng, rules = np.random.default_rng(5), {}
    score = np.zeros(len(y))
    for _ in range(TREES):
        half = rng.random(len(y)) < 0.5
        if half.sum() < 20:
            half[:] = True
        found: dict[Rule, None] = {}
        rest = y - 1 / (1 + np.exp(-score))
        _grow(x[half], rest[half], (), found)
        leaves = [r for r in found if not any(o != r and o[: len(r)] == r for o in found)]
        for rule in leaves:
            inside = holds(rule, x)
            score[inside] += 2 * rest[inside & half].mean() if (inside & half).any() else 0
        rules |= found
    return list(rules)


def fit_lasso(r: np.ndarray, y: np.ndarray, penalty: float = 0.002, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Logistic weights with an absolute-value penalty, by accelerated proximal steps."""
    x = np.hstack([r, np.ones((len(r), 1))])
    w = ahead = np.zeros(x.shape[1])
    rate = 4 / max(np.linalg.norm(x, 2) ** 2 / len(x), 1e-9)
    t = 1.0
    for _ in range(steps):
        new = ahead - rate * x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -60, 60))) - y) / len(x)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / t_new * (new - w), new, t_new
    return w[:-1], float(w[-1])


@dataclass
class QualityModel:
    rules: list[tuple[Rule, float]]
    bias: float

    def score(self) -> Column:
        """The model over the columns of ``quality_statistics``."""
        names, total = list(STATISTICS), F.lit(self.bias)
        for rule, weight in self.rules:
            conditions = [F.col(names[c]) > t if above else F.col(names[c]) <= t for c, above, t in rule]
            every = conditions[0]
            for condition in conditions[1:]:
                every = every & condition
            total = total + F.when(every, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_label: int = PER_LABEL
) -> QualityModel:
    """Fit on about ``per_label`` documents of either label (1 good, 0 bad).

    Only their statistics reach the driver. Without labels every text scores a
    half; with one label only, near that label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("y")).where("y in (0, 1)")
    counts = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    chosen = F.broadcast(sample_per_label(known, "id", "y", per_label))  # about 2 * per_label ids
    stats = quality_statistics(docs.join(chosen, docs[id_col] == chosen["id"], "left_semi"), id_col, text_col)
    sample = stats.join(chosen, stats["doc_id"] == chosen["id"]).drop("id").toPandas().sort_values("doc_id")
    if sample.empty:
        return QualityModel([], 0.0)
    x, y = sample[list(STATISTICS)].to_numpy("float64"), sample["y"].to_numpy("float64")
    rules = propose_rules(x, y)
    matrix = np.column_stack([holds(r, x) for r in rules]).astype("float64") if rules else np.zeros((len(y), 0))
    weights, bias = fit_lasso(matrix, y)
    # The sample may hold a larger share of one label than the labelled rows do.
    drawn = {label: max((y == label).sum(), 1) for label in (0, 1)}
    bias += np.log(max(counts.get(1, 0), 1) / drawn[1]) - np.log(max(counts.get(0, 0), 1) / drawn[0])
    return QualityModel([(r, float(w)) for r, w in zip(rules, weights) if w], float(bias))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score and predicted (1 from a half on) per document.

    Null and empty texts score as texts with all statistics zero. Repeated rows
    are each returned; an empty table gives no rows; other columns are ignored.
    """
    scored = quality_statistics(docs, id_col, text_col).select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
