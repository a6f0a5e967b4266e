"""Quality filtering by weak supervision.

Each rule looks at one statistic of a text and votes good, bad or abstains. No
rule is trusted outright: expectation-maximisation over how often the rules
agree estimates how each votes on good and on bad texts, and a text is kept if
its posterior probability of being good is at least a half.

Texts are reduced to statistics in one pass; the estimation needs only the
number of texts with each combination of votes, at most 3 ** rules rows at any
corpus size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.text import text_statistics
from shelfline.runtime import materialize

GOOD, BAD, ABSTAIN = 1, -1, 0
VOTES = (GOOD, BAD, ABSTAIN)

# A fault votes bad from this value of its statistic and abstains below it: a
# text without one kind of fault may well have another.
FAULTS = {
    "symbols": ("n_symbols / n_words", 0.2),
    "shouting": ("n_upper / word_chars", 0.5),
    "repeats": ("n_repeat_words / n_words", 0.45),
    "lines": ("n_dup_lines / n_lines", 0.5),
    "long_words": ("word_chars / n_words", 15.0),
}
# A text votes good here if every statistic is well below its fault's threshold.
CLEAN_SHARE = 0.8
RULES = (*FAULTS, "plain")


def votes() -> list[Column]:
    """One column per rule; a text without words gets abstentions."""
    out, clean = [], F.col("n_words") > 0
    for name, (statistic, bad) in FAULTS.items():
        value = F.when(F.col("n_words") > 0, F.expr(statistic))
        out.append(F.when(value >= bad, BAD).otherwise(ABSTAIN).alias("vote_" + name))
        clean = clean & (value < CLEAN_SHARE * bad)
    return [*out, F.when(clean, GOOD).otherwise(ABSTAIN).alias("vote_plain")]


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Fit the two-class vote model to (votes, number of texts) rows.

    Returns the share of good texts and, for each rule, vote -> (probability on
    good texts, on bad texts). The start says that faults are rare in good
    texts, which fixes which class is the good one. The counts that stand
    for this belief are a fixed share of the corpus, so results don't depend on
    its size.
    """
    total = sum(n for _, n in patterns) or 1
    n_rules = len(RULES)
    share = 0.85
    fault = {GOOD: (0.0, 0.0), BAD: (0.005, 0.2), ABSTAIN: (0.995, 0.8)}
    plain = {GOOD: (0.8, 0.2), BAD: (0.0, 0.0), ABSTAIN: (0.2, 0.8)}
    start = [*[fault] * len(FAULTS), plain]
    table = [dict(t) for t in start]
    weight = 0.001 * total
    for _ in range(rounds):
        sums = [{v: [weight * start[r][v][0], weight * start[r][v][1]] for v in VOTES} for r in range(n_rules)]
        good_total = 0.0
        for seen, n in patterns:
            p = posterior(seen, share, table)
            good_total += n * p
            for r, v in enumerate(seen):
                sums[r][v][0] += n * p
                sums[r][v][1] += n * (1 - p)
        new_share = min(max(good_total / total, 0.01), 0.99)
        for r in range(n_rules):
            all_good, all_bad = (sum(sums[r][v][c] for v in VOTES) for c in (0, 1))
            if all_good and all_bad:
                table[r] = {v: (sums[r][v][0] / all_good, sums[r][v][1] / all_bad) for v in VOTES}
        if abs(new_share - share) < 1e-9:
            break
        share = new_share
    return share, table


def posterior(seen: tuple[int, ...], share: float, table: list[dict[int, tuple[float, float]]]) -> float:
    odds = math.log(share / (1 - share))
    for rule, vote in zip(table, seen):
        good, bad = rule[vote]
        odds += math.log(max(good, 1e-9) / max(bad, 1e-9))
    return 1 / (1 + math.exp(-max(min(odds, 500), -500)))


def posterior_column(share: float, table: list[dict[int, tuple[float, float]]]) -> Column:
    odds = F.lit(math.log(share / (1 - share)))
    for name, rule in zip(RULES, table):
        logs = {v: math.log(max(g, 1e-9) / max(b, 1e-9)) for v, (g, b) in rule.items()}
        vote = F.col("vote_" + name)
        odds = odds + F.when(vote == GOOD, logs[GOOD]).when(vote == BAD, logs[BAD]).otherwise(logs[ABSTAIN])
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, votes, posterior quality and the verdict of each document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, quality and the votes. Texts under 50 words or with more
    than half of their words in repeated windows fail outright, so null and
    empty texts are not kept. Repeated rows are judged alike; an empty table
    gives no rows; other columns are ignored.
    """
    stats = text_statistics(docs, id_col, text_col)
    stats = materialize(stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *votes()
    ))
    names = ["vote_" + name for name in RULES]
    counted = stats.groupBy(*names).count().collect()
    share, table = estimate([(tuple(r[name] for name in names), r["count"]) for r in counted])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = stats.withColumn("base_failed", failed).withColumn("quality", posterior_column(share, table))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality", *names,
    )
