"""Passages of benchmark items in training documents, found through FM-indexes.

The corpus is cut into shards of about a million words, and each becomes one
row of an index table: its vocabulary, the wavelet matrix of its
Burrows-Wheeler transform over words, and sampled positions. A phrase is
searched backwards, one word at a time, at a cost that doesn't depend on the
shard's length. The table can be kept and searched again for later benchmarks.

Benchmark texts are searched in blocks of bounded size, each against all shards.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.bits import Bits, pack
from shelfline.runtime import materialize

WIDTH = 10  # words of a phrase
SHARD_WORDS = 1 << 20  # at most 2 ** 21 with the last text, as three ranks share 63 bits
RUN_BYTES = 1 << 20  # a longer text is cut into runs
BLOCK_BYTES = 1 << 21  # benchmark text that is searched at once
SAMPLED = 8  # every so many positions are stored
# Letters A-Z fold to lower case; ASCII characters other than letters and digits separate words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

INDEX = (
    "pieces array<struct<document: long, id: string, start: long, n_words: long, at: long>>, length long, "
    "vocabulary binary, first binary, levels binary, sampled binary, positions binary"
)
HITS = "document long, id string, n_words long, starts array<long>, ends array<long>, items array<string>"


def word_runs(text: bytes | None, width: int = WIDTH, size: int = RUN_BYTES) -> Iterator[tuple[int, int, list[bytes]]]:
    """(position of the first word, number of new words, words) of each run of a text, one at least.

    A run begins with the last ``width - 1`` words of the one before it, so
    every phrase stands whole in some run.
    """
    folded = (text or b"").translate(FOLD)
    at, start, words = 0, 0, []
    while True:
        end = folded.find(b" ", at + size)
        end = len(folded) if end < 0 else end
        new, kept = folded[at:end].split(), words[max(0, len(words) - width + 1) :]
        start += len(words) - len(kept)
        words = kept + new
        yield start, len(new), words
        if end == len(folded):
            return
        at = end


def first_of(text: np.ndarray) -> np.ndarray:
    """How many symbols of the text are smaller than each symbol."""
    times = np.bincount(text)
    return np.cumsum(times) - times


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; zeros end them, and differ from each other.

    Ranks by one symbol become ranks by three, nine and so on. Only suffixes
    that are still tied are sorted again.
    """
    n, ends = len(text), np.flatnonzero(text == 0)
    rank = first_of(text)[text]
    rank[ends] = np.arange(len(ends))
    tied, step = np.flatnonzero(text), 1
    while len(tied):
        second, third = (rank[np.minimum(tied + k * step, n - 1)] for k in (1, 2))
        key = rank[tied] << 42 | second << 21 | third
        by = np.argsort(key)
        tied, key = tied[by], key[by]
        group, at = key >> 42, np.arange(len(tied))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.concatenate([[True], group[1:] != group[:-1]])
        rank[tied] = group + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(first, at, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        step *= 3
    order = np.empty(n, "int64")
    order[rank] = np.arange(n)
    return order


def index_text(text: np.ndarray, starts: np.ndarray) -> dict:
    """FM-index of word numbers; zeros end the texts that begin at ``starts``."""
    order = suffix_order(text)
    before = text[order - 1].astype("int32")
    levels = []
    for bit in reversed(range(int(text.max()).bit_length())):
        ones = (before >> bit & 1).astype(bool)
        levels.append(pack(ones).tobytes())
        before = np.concatenate([before[~ones], before[ones]])
    sampled = np.arange(len(text)) % SAMPLED == 0
    sampled[starts] = True
    sampled = sampled[order]
    return {
        "length": len(text),
        "first": first_of(text).astype("int32").tobytes(),
        "levels": b"".join(levels),
        "sampled": pack(sampled).tobytes(),
        "positions": order[sampled].astype("int32").tobytes(),
    }


class Shard:
    """Phrase search over one row of the index table."""

    def __init__(self, length: int, first: bytes, levels: bytes, sampled: bytes, positions: bytes):
        self.length, self.first = length, np.frombuffer(first, "int32").astype("int64")
        self.sampled, self.positions = Bits(np.frombuffer(sampled, "<u8")), np.frombuffer(positions, "int32")
        self.depth, self.stride = (len(self.first) - 1).bit_length(), 8 * len(sampled)
        self.levels = Bits(np.frombuffer(levels, "<u8"))
        self.ones = self.levels.rank(np.arange(self.depth + 1) * self.stride)

    def descend(self, level: int, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Where rows go below a level of the wavelet matrix, zeros before ones."""
        ones = self.levels.rank(level * self.stride + rows) - self.ones[level]
        zeros = self.length - self.ones[level + 1] + self.ones[level]
        return np.where(bits == 1, zeros + ones, rows - ones)

    def prepend(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that begin with ``symbols`` and go on like ``rows``."""
        start = np.zeros(len(rows), "int64")
        for level in range(self.depth):
            bits = symbols >> (self.depth - 1 - level) & 1
            rows, start = self.descend(level, rows, bits), self.descend(level, start, bits)
        return self.first[symbols] + rows - start

    def symbols_before(self, rows: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(rows), "int64")
        for level in range(self.depth):
            bits = self.levels.at(level * self.stride + rows)
            symbols, rows = symbols << 1 | bits, self.descend(level, rows, bits)
        return symbols

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of each occurrence; a phrase is a row of word numbers above 0."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), "int64"), np.full(len(phrases), self.length)
        for column in reversed(phrases.T):
            both = self.prepend(np.concatenate([low[alive], high[alive]]), np.tile(column[alive], 2))
            low[alive], high[alive] = np.split(both, 2)
            alive = alive[low[alive] < high[alive]]
        times = high[alive] - low[alive]
        rows = np.arange(times.sum()) + np.repeat(low[alive] - np.cumsum(times) + times, times)
        position, left, steps = np.zeros(len(rows), "int64"), np.arange(len(rows)), 0
        while len(left):
            known = self.sampled.at(rows) == 1
            position[left[known]] = self.positions[self.sampled.rank(rows[known])] + steps
            left, rows, steps = left[~known], rows[~known], steps + 1
            rows = self.prepend(rows, self.symbols_before(rows))
        return np.repeat(alive, times), position


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The index table of whole texts, with a row for each ``shard_words`` words or so.

    ``pieces`` says which run of which document begins where in a shard. Every
    document has one at least, with null and empty texts as well.
    """

    def shards(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        document = TaskContext.get().partitionId() << 40
        pieces, texts, length, numbers = [], [], 0, defaultdict(count(1).__next__)
        for batch in chain(batches, [None]):
            for key, text in [] if batch is None else zip(batch["id"], batch["text"]):
                document += 1
                for start, n_words, words in word_runs(text):
                    pieces.append({"document": document, "id": key, "start": start, "n_words": n_words, "at": length})
                    texts.append(np.fromiter(chain(map(numbers.__getitem__, words), [0]), "int64", len(words) + 1))
                    length += len(words) + 1
                    if length >= shard_words:
                        yield index_row(pieces, texts, numbers)
                        pieces, texts, length, numbers = [], [], 0, defaultdict(count(1).__next__)
            if batch is None and pieces:
                yield index_row(pieces, texts, numbers)

    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return materialize(rows.mapInPandas(shards, INDEX))


def index_row(pieces: list[dict], texts: list[np.ndarray], vocabulary: Iterable[bytes]) -> pd.DataFrame:
    index = index_text(np.concatenate(texts), np.array([p["at"] for p in pieces]))
    return pd.DataFrame([{"pieces": pieces, "vocabulary": b" ".join(vocabulary), **index}])


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans as spans that neither overlap nor touch."""
    by = np.argsort(starts)
    starts, ends = starts[by], np.maximum.accumulate(ends[by])
    first = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    return starts[first], ends[np.append(first[1:], True)[: len(ends)]]


class Phrases:
    """All runs of ``width`` words of some texts; a text with fewer words is one phrase."""

    def __init__(self, texts: Iterable[tuple[list[str], bytes]], width: int = WIDTH):
        numbers, found = defaultdict(count().__next__), defaultdict(list)
        self.items: list[list[str]] = []
        for items, text in texts:
            words = np.array([numbers[w] for w in text.split()])
            runs = np.lib.stride_tricks.sliding_window_view(words, min(width, len(words)))
            found[runs.shape[1]].append((np.full(len(runs), len(self.items)), runs))
            self.items.append(items)
        self.numbers = dict(numbers)
        # For each length: distinct phrases, and the texts that hold each one.
        self.groups = []
        for pairs in found.values():
            owners, runs = map(np.concatenate, zip(*pairs))
            distinct, phrase = np.unique(runs, axis=0, return_inverse=True)
            held = np.unique(np.stack([phrase.reshape(-1), owners], axis=1), axis=0)
            self.groups.append((distinct, np.split(held[:, 1], np.searchsorted(held[:, 0], np.arange(1, len(distinct))))))

    def search(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What the documents of each shard hold, one row per document with a phrase."""
        for row in chain.from_iterable(batch.itertuples() for batch in batches):
            shard = Shard(row.length, row.first, row.levels, row.sampled, row.positions)
            known = np.zeros(len(self.numbers), "int64")
            for number, word in enumerate(row.vocabulary.split(b" "), 1):
                if word in self.numbers:
                    known[self.numbers[word]] = number
            at = np.array([p["at"] for p in row.pieces])
            hits = defaultdict(lambda: ([], [], set()))
            for distinct, owners in self.groups:
                present = np.flatnonzero((known[distinct] > 0).all(axis=1))
                phrase, position = shard.find(known[distinct[present]])
                piece = np.searchsorted(at, position, "right") - 1
                by = np.argsort(piece)
                cuts = np.flatnonzero(np.diff(piece[by])) + 1
                for group in np.split(by, cuts) if len(by) else []:
                    place = row.pieces[piece[group[0]]]
                    starts, ends, texts = hits[place["document"]]
                    starts.append(position[group] - place["at"] + place["start"])
                    ends.append(starts[-1] + distinct.shape[1])
                    texts.update(*[owners[p].tolist() for p in np.unique(present[phrase[group]])])
            rows = []
            for document, (starts, ends, texts) in hits.items():
                starts, ends = merged(np.concatenate(starts), np.concatenate(ends))
                items = sorted(set().union(*[self.items[t] for t in texts]))
                rows.append((document, None, 0, starts, ends, items))
            yield pd.DataFrame(rows, columns=["document", "id", "n_words", "starts", "ends", "items"])


def phrase_blocks(items: DataFrame, id_col: str, text_col: str, width: int, block_bytes: int) -> Iterator[Phrases]:
    """Item texts in blocks of about ``block_bytes``. Equal texts count once, long ones are cut into runs."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["id"], batch["text"]):
                runs = [(start, words) for start, _, words in word_runs(text, width, block_bytes)]
                whole = [words for start, words in runs if len(words) >= width] or [runs[-1][1]]
                yield pd.DataFrame([(item, b" ".join(words)) for words in whole if words], columns=["item", "words"])

    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text"))
    texts = materialize(
        rows.where("id IS NOT NULL").mapInPandas(cut, "item string, words binary").groupBy("words").agg(F.collect_set("item").alias("items"))
    )
    blocks = math.ceil((texts.agg(F.sum(F.octet_length("words"))).first()[0] or 0) / block_bytes)
    for block in range(blocks):
        chosen = texts.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        yield Phrases([(r["items"], bytes(r["words"])) for r in chosen], width)


def find_passages(
    index: DataFrame,
    items: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    width: int = WIDTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """id (text), n_words, spans and items of each document in an index table.

    ``spans`` are the document's words, numbered from 0, that stand in a run of
    ``width`` words which some item has too; an item with fewer words must occur
    whole. They are sorted and apart, so they can be removed as they are.
    ``items`` are the ids of these items as sorted text. Items without an id or
    words are never found, and an id on several rows counts once. ``width`` may
    be as in ``word_runs`` when the index was built, or less.
    """

    @F.pandas_udf("array<struct<start: long, end: long>>")
    def union(starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"start": a, "end": b} for a, b in zip(*map(np.ndarray.tolist, merged(s, e)))] for s, e in zip(starts, ends)]
        )

    nothing = [F.array().cast(t).alias(n) for n, t in (("starts", "array<long>"), ("ends", "array<long>"), ("items", "array<string>"))]
    rows = index.select(F.explode("pieces").alias("p")).select("p.document", "p.id", "p.n_words", *nothing)
    for phrases in phrase_blocks(items, id_col, text_col, width, block_bytes):
        rows = rows.unionByName(index.mapInPandas(phrases.search, HITS))
    together = lambda name: F.flatten(F.collect_list(name))
    return (
        rows.groupBy("document")
        .agg(
            F.max("id").alias("id"),
            F.sum("n_words").alias("n_words"),
            together("starts").alias("starts"),
            together("ends").alias("ends"),
            F.array_sort(F.array_distinct(together("items"))).alias("items"),
        )
        .select("id", "n_words", union("starts", "ends").alias("spans"), "items")
    )


def benchmark_overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``find_passages`` of a corpus that is indexed for it, with ``doc_id`` in its own type.

    Null and empty texts have no words, repeated rows are each reported, an
    empty table gives no rows, and other columns are ignored.
    """
    found = find_passages(build_index(docs, id_col, text_col), items)
    return found.select(F.col("id").cast(docs.schema[id_col].dataType).alias("doc_id"), "n_words", "spans", "items")
