"""Token ids and counts of whole texts, with each distinct word encoded once.

Splitting a text at white space never changes its byte-level BPE tokens if a
single space stays with the word after it, so words are encoded apart and
remembered in the worker. Words not yet seen are encoded in batches of bounded
size. Texts that hold one of the tokenizer's special strings are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode white space, as the tokenizers' patterns define it.
WHITE = "\t-\r \x85\xa0  -     　"
PIECES = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
BATCH_CHARS = 1 << 20
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def batches(texts: Iterable[str], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Group texts so that each batch has about ``chars`` characters, one text at least."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > chars:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


@lru_cache(maxsize=None)
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=None)
def special_strings(path: str) -> re.Pattern:
    found = [t.content for t in load_tokenizer(path).get_added_tokens_decoder().values()]
    return re.compile("|".join(map(re.escape, found)) or r"(?!)")


class Remembered(dict):
    """Value of each piece of text, computed in batches when first met.

    The first ``limit`` pieces stay, which holds the frequent ones; others
    last for one batch of texts.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = REMEMBERED):
        self.encode, self.limit = encode, limit
        self.passing: list[str] = []

    def learn(self, pieces: set[str]) -> None:
        """Make sure that all of ``pieces`` can be looked up until the next call."""
        for piece in self.passing:
            del self[piece]
        self.passing = []
        for batch in batches([p for p in pieces if p not in self]):
            for piece, value in zip(batch, self.encode(batch)):
                if len(self) >= self.limit or len(piece) > LONGEST_REMEMBERED:
                    self.passing.append(piece)
                self[piece] = value


@lru_cache(maxsize=None)
def _counts(path: str) -> Remembered:
    tokenizer = load_tokenizer(path)
    return Remembered(lambda ps: map(len, tokenizer.encode_batch_fast(ps, add_special_tokens=False)))


def token_counts(texts: Iterable[str], path: str) -> list[int]:
    """Number of tokens of each whole text, as the tokenizer's own encoding has."""
    special, counts, out = special_strings(path), _counts(path), []
    for batch in batches(texts):
        pieces = [None if special.search(t) else PIECES.findall(t) for t in batch]
        counts.learn(set().union(*[p for p in pieces if p is not None]))
        for text, parts in zip(batch, pieces):
            if parts is None:
                out.append(len(load_tokenizer(path).encode(text, add_special_tokens=False)))
            else:
                out.append(sum(map(counts.__getitem__, parts)))
    return out


@lru_cache(maxsize=None)
def _merger(path: str):
    """The file's own merges run by tiktoken, about three times as fast.

    In this kind of file ids follow the order of merges, and each byte has a
    printable stand-in: itself, or the next free character from U+0100 on.
    """
    import tiktoken

    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["content"] for t in content["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


class Encoded(dict):
    """Packed ids of each piece of text, encoded when first met; the first ``REMEMBERED`` short ones stay."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = pack_ids(self.encode(piece))
        if len(self) < REMEMBERED and len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids


@lru_cache(maxsize=None)
def _ids(path: str) -> Encoded:
    return Encoded(_merger(path).encode_ordinary)


def token_ids(texts: Iterable[str], path: str) -> Iterator[bytes]:
    """Ids of each whole text as little-endian unsigned 32-bit integers."""
    special, ids = special_strings(path), _ids(path)
    for text in texts:
        if special.search(text):
            yield pack_ids(load_tokenizer(path).encode(text, add_special_tokens=False).ids)
        else:
            yield b"".join(map(ids.__getitem__, PIECES.findall(text)))


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit``) per document.

    Texts go to the workers in Arrow batches and only lengths come back. Null
    and empty texts have zero tokens; repeated rows are each counted; an empty
    table gives no rows; other columns are ignored.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(token_counts(texts, tokenizer), dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        count(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
