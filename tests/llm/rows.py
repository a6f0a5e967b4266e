"""Small documents made up for the tests, with the odd rows every operator must take."""

from __future__ import annotations

import random

ODD = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (5, "it's  ONE\n\none two\r\nthree 'll"),
    (6, "é ́a İstanbul ΣΑΣ 日本語 \x85 \x1c x　y"),
    (7, "a<|endoftext|>b  <|endoftext|>  <|startoftext|>"),
    (8, "x" * 3000),
    (9, "same words again " * 40),
    (10, "same words again " * 40),
    (10, "same words again " * 40),
    (None, "a row without an id"),
]


def sentences(n: int, seed: int = 1, words: int = 60) -> list[str]:
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choice(stems) for _ in range(words)) for _ in range(n)]


def documents(spark, rows=ODD):
    """Documents with extra columns whose names operators use for their own."""
    wide = [(i, t, "en", 0.5, "own", 7) for i, t in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, lang string, score double, fingerprint string, length long")
