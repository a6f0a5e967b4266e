"""Exact BPE encoding and decoding of texts with very long unbroken stretches.

White space always ends a token, so texts are split there and each distinct
word is encoded once. A stretch without white space can't be split that way,
and its cost may grow faster than its length. Its halves are encoded apart,
down to short leaves that the tokenizer encodes side by side, and joined again
as a tree. Around each join a window of the text is encoded anew and grows
until it begins with the very tokens that the left side has there and ends with
those of the right side, ``AGREE`` of them each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tokens import WHITE, Remembered, batches, load_tokenizer, pack_ids

WORDS = re.compile(f"[^{WHITE}]+")
LEAF_CHARS = 16384
WINDOW = 64
AGREE = 16

# A token: its id and where its characters begin and end in the text.
Token = tuple[int, int, int]
# Tokens of a stretch of the text, and where the stretch begins and ends.
Part = tuple[list[Token], int, int]


def _encode(tokenizer, text: str, start: int) -> list[Token]:
    encoding = tokenizer.encode(text, add_special_tokens=False)
    return [(i, start + a, start + b) for i, (a, b) in zip(encoding.ids, encoding.offsets)]


def _join(tokenizer, text: str, left: Part, right: Part) -> Part:
    (left_tokens, lo, _), (right_tokens, _, hi) = left, right
    width = WINDOW
    while True:
        a, b = max(len(left_tokens) - width, 0), min(width, len(right_tokens))
        start = left_tokens[a][1] if a else lo
        end = right_tokens[b][1] if b < len(right_tokens) else hi
        middle = _encode(tokenizer, text[start:end], start)
        left_agrees = a == 0 or middle[:AGREE] == left_tokens[a : a + AGREE]
        right_agrees = b == len(right_tokens) or middle[-AGREE:] == right_tokens[b - AGREE : b]
        if left_agrees and right_agrees:
            return left_tokens[:a] + middle + right_tokens[b:], lo, hi
        width *= 2


def tree_encode(tokenizer, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Ids of an unbroken text, equal to encoding it whole."""
    cuts = list(range(0, len(text), leaf_chars))
    leaves = tokenizer.encode_batch([text[c : c + leaf_chars] for c in cuts], add_special_tokens=False)
    parts = [
        ([(i, c + a, c + b) for i, (a, b) in zip(e.ids, e.offsets)], c, min(c + leaf_chars, len(text)))
        for c, e in zip(cuts, leaves)
    ]
    while len(parts) > 1:
        pairs = zip(parts[::2], parts[1::2])
        parts = [_join(tokenizer, text, a, b) for a, b in pairs] + parts[len(parts) // 2 * 2 :]
    return [token[0] for token in parts[0][0]] if parts else []


@lru_cache(maxsize=None)
def _words(path: str) -> Remembered:
    """Each word's ids as bytes and its decoded text."""
    tokenizer = load_tokenizer(path)
    shown = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]

    def encode(words: list[str]):
        short = [w for w in words if len(w) <= LEAF_CHARS]
        ids = dict(zip(short, (e.ids for e in tokenizer.encode_batch_fast(short, add_special_tokens=False))))
        found = [ids[w] if w in ids else tree_encode(tokenizer, w) for w in words]
        for i in found:
            yield pack_ids(i), " ".join([shown[k] for k in i])

    return Remembered(encode)


def round_trip(texts: Iterable[str], path: str) -> list[tuple[int, str, str]]:
    """(number of ids, SHA-256 of the ids, SHA-256 of the decoded text) of each text."""
    words, out = _words(path), []
    for batch in batches(texts):
        parts = [WORDS.findall(t) for t in batch]
        words.learn(set().union(*parts))
        for p in parts:
            found = [words[w] for w in p]
            ids = b"".join([f[0] for f in found])
            decoded = " ".join([f[1] for f in found if f[0]])
            out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    return out


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every whole text.

    For tokenizers that drop white space and decode with a space between
    tokens. Null and empty texts have no ids and decode to the empty text;
    repeated rows are each returned; an empty table gives no rows; other
    columns are ignored.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(round_trip(texts, tokenizer), columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), encode(text).alias("r")).select("doc_id", "r.*")
