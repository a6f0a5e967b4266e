"""Which tokens of two tokenizers stand for the same bytes, and how usual that is.

Both tokenizers cover the same bytes. Where both end a token, a group of each
one's tokens ends, and all pairs within a group are linked. A first pass finds
the distinct pairs of the corpus and numbers them by a minimal perfect hash.
The documents that hold a pair are then counted in dense vectors with a place
for each number, which are summed as a tree. A second pass aligns the
documents again and looks the counts up.

Neither tokenizer joins the end of a word with the white space after it, so
words are aligned apart and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import tokens
from shelfline.llm.bits import Bits, pack
from shelfline.runtime import materialize

UNITS = re.compile(f"[{tokens.WHITE}]*[^{tokens.WHITE}]+|[{tokens.WHITE}]+")
BUCKETS = 256  # parts of all pairs, by the first tokenizer's id
FAN_IN = 32  # vectors summed at once
LOOKED_UP = 1 << 22  # pairs whose counts a task holds at once; one bucket at least
GATHERED = 1 << 21  # pairs counted at once within a task
REMEMBERED = 600_000  # units whose links a worker keeps, as encoding is most of the work
FLUSHED = 1 << 22  # distinct pairs after which a task writes its counts


class Links(NamedTuple):
    """Aligned tokens of many units, each array with an element per token, or per link."""

    a: np.ndarray
    b: np.ndarray
    unit_a: np.ndarray
    unit_b: np.ndarray
    last_a: np.ndarray  # whether a group ends with the token
    last_b: np.ndarray
    pair: np.ndarray
    unit: np.ndarray


class Aligner:
    """Ids of a byte-level BPE file and of a sentencepiece model for the same text."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.encode_a = tokens._merger(path_a).encode_ordinary
        self.pieces = SentencePieceProcessor(model_file=path_b)
        ids = range(self.pieces.vocab_size())
        names = map(self.pieces.id_to_piece, ids)
        self.bytes_b = [
            bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in zip(ids, names)
        ]
        self.sizes_b = np.array(list(map(len, self.bytes_b)))
        merger = tokens._merger(path_a)
        self.sizes_a = np.zeros(merger.n_vocab, "int64")
        for token in merger.token_byte_values():
            self.sizes_a[merger.encode_single_token(token)] = len(token)

    def ids_b(self, units: list[str]) -> list[list[int]]:
        """Ids of units as they stand in a text, behind a word: "x", one token with the space before it."""
        return [ids[1:] for ids in self.pieces.encode(["x" + u for u in units], num_threads=1)]

    def align(self, units: list[str]) -> tuple[list[bool], Links]:
        """Whether each unit's tokens spell it, and the links of those that do."""
        ids_b = self.ids_b(units)
        spelled = [b"".join(map(self.bytes_b.__getitem__, b)) == u.encode("utf-8", "replace") for u, b in zip(units, ids_b)]
        ids_a = [self.encode_a(u) if known else [] for u, known in zip(units, spelled)]
        ids_b = [b if known else [] for b, known in zip(ids_b, spelled)]
        a, b = (np.fromiter(chain.from_iterable(ids), "int64") for ids in (ids_a, ids_b))
        unit_a, unit_b = (np.repeat(np.arange(len(units)), list(map(len, ids))) for ids in (ids_a, ids_b))
        end_a, end_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        both = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), bool)
        both[0, end_a], both[1, end_b] = True, True
        last_a, last_b = both[1, end_a], both[0, end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        in_b = np.bincount(group_b)
        times = in_b[group_a]
        first = (np.cumsum(in_b) - in_b)[group_a]
        partner = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        pair = np.repeat(a, times) << 32 | b[partner]
        return spelled, Links(a, b, unit_a, unit_b, last_a, last_b, pair, np.repeat(unit_a, times))


load_aligner = lru_cache(maxsize=1)(Aligner)


@lru_cache(maxsize=1)
def unit_pairs(path_a: str, path_b: str) -> tokens.Remembered:
    """Pairs of each unit as packed 64-bit integers; None if it isn't spelled by its tokens."""

    def encode(units: list[str]) -> Iterator[bytes | None]:
        spelled, links = load_aligner(path_a, path_b).align(units)
        data, ends = links.pair.tobytes(), 8 * np.cumsum(np.bincount(links.unit, minlength=len(units)))
        return (data[start:end] if known else None for known, start, end in zip(spelled, [0, *ends], ends))

    return tokens.Remembered(encode, REMEMBERED)


def aligned_texts(texts: Iterable[str | None], units: tokens.Remembered, once: bool = False) -> Iterator[list]:
    """What is remembered of the units of each text; nothing if the tokens don't spell one of them.

    With ``once``, a unit that occurs again in the text is left out.
    """
    kept = set if once else list
    for batch in tokens.batches(t or "" for t in texts):
        parts = [kept(UNITS.findall(" " + text)) if text else [] for text in batch]
        units.learn(set(chain.from_iterable(parts)))
        for part in parts:
            found = list(map(units.__getitem__, part))
            yield [] if None in found else found


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype("int64")


def scatter(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    """A place below ``size`` for each key, another one at each level."""
    x = keys.astype("uint64") + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ x >> np.uint64(30)) * np.uint64(factor)
    return ((x ^ x >> np.uint64(31)) % np.asarray(size).astype("uint64")).astype("int64")


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """(sizes of levels, bits, keys by number) of a minimal perfect hash of distinct keys.

    At each level, keys with a place to themselves set its bit; the others go
    on to the next. A key's number is how many bits stand before its own.
    """
    sizes, bits, ordered = [], [], []
    while len(keys):
        sizes.append(2 * len(keys))
        place = scatter(keys, len(sizes) - 1, sizes[-1])
        alone = np.bincount(place, minlength=sizes[-1]) == 1
        bits.append(alone)
        chosen = alone[place]
        ordered.append(keys[chosen][np.argsort(place[chosen])])
        keys = keys[~chosen]
    return sizes, np.concatenate(bits), np.concatenate(ordered)


class PairCounts:
    """Numbers of documents for the pairs of some buckets, found by perfect hash."""

    def __init__(self, rows: list):
        levels = max(len(r["sizes"]) for r in rows)
        self.sizes = np.zeros((BUCKETS, levels + 1), "int64")
        self.starts = np.zeros((BUCKETS, levels + 1), "int64")
        start = 0
        for r in rows:
            self.sizes[r["bucket"], : len(r["sizes"])] = r["sizes"]
            self.starts[r["bucket"]] = start + np.cumsum(self.sizes[r["bucket"]]) - self.sizes[r["bucket"]]
            start += 8 * len(r["bits"])
        self.bits = Bits(np.frombuffer(b"".join(r["bits"] for r in rows), "<u8"))
        self.keys = np.frombuffer(b"".join(r["keys"] for r in rows), "int64")
        self.counts = np.frombuffer(b"".join(r["counts"] for r in rows), "int64") if "counts" in rows[0] else None

    def numbers(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair, -1 for unknown ones."""
        found, left, bucket = np.full(len(pairs), -1), np.arange(len(pairs)), (pairs >> 32) % BUCKETS
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[bucket[left], level] > 0]
            place = self.starts[bucket[left], level] + scatter(pairs[left], level, self.sizes[bucket[left], level])
            hit = self.bits.at(place) == 1
            found[left[hit]] = self.bits.rank(place[hit])
            left = left[~hit]
        found[self.keys[found] != pairs] = -1
        return found

    def with_texts(self, path_a: str, path_b: str) -> tokens.Remembered:
        """Totals and groups of each unit, remembered for as long as the counts are."""
        if not hasattr(self, "units"):
            best = np.zeros(int(self.keys.max() >> 32) + 1, "int64")
            np.maximum.at(best, self.keys >> 32, self.counts)
            unit_pairs.cache_clear()  # the first pass is over
            self.units = tokens.Remembered(lambda units: self.describe(best, units, load_aligner(path_a, path_b)), REMEMBERED)
        return self.units

    def describe(self, best: np.ndarray, units: list[str], aligner: Aligner) -> Iterator[tuple | None]:
        spelled, links = aligner.align(units)
        number = self.numbers(links.pair)
        count = np.where(number >= 0, self.counts[number], 0)
        usual = (number >= 0) & (count == best[np.minimum(links.pair >> 32, len(best) - 1)])
        total = lambda unit, weight=None: np.bincount(unit, weight, len(units)).astype("int64").tolist()
        side = np.repeat([0, 1], [len(links.a), len(links.b)])
        last = np.concatenate([links.last_a, links.last_b])
        group = np.concatenate([np.cumsum(x) - x for x in (links.last_a, links.last_b)])
        by = np.argsort(2 * group + side, kind="stable")
        mark = np.array([",", ",", "|", ";"])[2 * last + side][by].tolist()
        named = [f"{i}{m}" for i, m in zip(np.concatenate([links.a, links.b])[by].tolist(), mark)]
        n_a, n_b = total(links.unit_a), total(links.unit_b)
        ends = np.cumsum(np.add(n_a, n_b)).tolist()
        texts = ("".join(named[start:end]) for start, end in zip([0, *ends], ends))
        rows = zip(
            n_a, n_b, total(links.unit_a, links.last_a), total(links.unit), total(links.unit, usual), total(links.unit, count), texts
        )
        return (row if known else None for known, row in zip(spelled, rows))


def as_tree(rows: DataFrame, merge: Callable[[pd.DataFrame], pd.DataFrame], nodes: int) -> DataFrame:
    """Merge the rows of each bucket, those of at most ``FAN_IN`` nodes at a time."""
    while True:
        parents = rows.withColumn("node", F.floor(F.col("node") / FAN_IN))
        rows = materialize(parents.groupBy("bucket", "node").applyInPandas(merge, rows.schema))
        nodes = (nodes - 1) // FAN_IN + 1
        if nodes <= 1:
            return rows


def count_pairs(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """bucket, sizes, bits, keys and counts: documents with each linked pair, by its hash."""

    def gather(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, units = TaskContext.get().partitionId(), unit_pairs(path_a, path_b)
        keys, counts, new, size = np.zeros(0, "int64"), np.zeros(0, "int64"), [], 0

        def written() -> pd.DataFrame:
            by = np.argsort((keys >> 32) % BUCKETS, kind="stable")
            cuts = np.searchsorted(((keys >> 32) % BUCKETS)[by], np.arange(1, BUCKETS))
            rows = [(b, task, keys[i].tobytes(), counts[i].tobytes()) for b, i in enumerate(np.split(by, cuts)) if len(i)]
            return pd.DataFrame(rows, columns=["bucket", "node", "keys", "counts"])

        for batch in batches:
            for parts in aligned_texts(batch["text"], units, once=True):
                new.append(np.unique(np.frombuffer(b"".join(parts), "int64")))
                size += len(new[-1])
                if size >= GATHERED:
                    keys, counts = summed([keys, *new], [counts, np.ones(size)])
                    new, size = [], 0
                if len(keys) >= FLUSHED:
                    yield written()
                    keys, counts = keys[:0], counts[:0]
        keys, counts = summed([keys, *new], [counts, np.ones(size)])
        yield written()

    def union(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(np.frombuffer(b"".join(rows["keys"]), "int64"))
        return rows[["bucket", "node"]].head(1).assign(keys=[keys.tobytes()])

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [perfect_hash(np.frombuffer(keys, "int64")) for keys in batch["keys"]]
            rows = [(b, sizes, pack(bits).tobytes(), keys.tobytes()) for b, (sizes, bits, keys) in zip(batch["bucket"], found)]
            yield pd.DataFrame(rows, columns=["bucket", "sizes", "bits", "keys"])

    def dense(rows: pd.DataFrame, hashes: pd.DataFrame) -> pd.DataFrame:
        table = PairCounts(hashes.to_dict("records"))
        vector = np.zeros(len(table.keys), "int64")
        for keys, counts in zip(rows["keys"], rows["counts"]):
            vector[table.numbers(np.frombuffer(keys, "int64"))] += np.frombuffer(counts, "int64")
        return rows[["bucket", "node"]].head(1).assign(vector=[vector.tobytes()])

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        vector = sum(np.frombuffer(v, "int64") for v in rows["vector"])
        return rows[["bucket", "node"]].head(1).assign(vector=[vector.tobytes()])

    found = materialize(texts.mapInPandas(gather, "bucket long, node long, keys binary, counts binary"))
    nodes = (found.agg(F.max("node")).first()[0] or 0) + 1
    distinct = as_tree(found.select("bucket", "node", "keys"), union, nodes)
    hashes = materialize(distinct.mapInPandas(hashed, "bucket long, sizes array<long>, bits binary, keys binary"))
    leaves = found.withColumn("node", F.floor(F.col("node") / FAN_IN))
    copies = materialize(hashes.join(leaves.select("bucket", "node").distinct(), "bucket"))
    vectors = leaves.groupBy("bucket", "node").cogroup(copies.groupBy("bucket", "node"))
    vectors = materialize(vectors.applyInPandas(dense, "bucket long, node long, vector binary"))
    sums = as_tree(vectors, total, (nodes - 1) // FAN_IN + 1)
    return hashes.join(sums.select("bucket", F.col("vector").alias("counts")), "bucket")


def align_tokenizers(
    docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text", looked_up: int = LOOKED_UP
) -> DataFrame:
    """How each text's tokens by two tokenizers correspond, and how usual their links are.

    ``path_a`` is a byte-level BPE file and is given a space and the text;
    ``path_b`` is a sentencepiece model that adds the space itself. Special
    tokens in texts are plain text. Returns doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links with the count that is the highest of their
    first id), count_sum (over links) and groups (``a1,a2|b1;a3|b2,b3``). The
    count of a link is the number of documents with its pair of ids.

    Null and empty texts, and texts that the tokens don't spell byte for byte,
    have zeros and empty groups. Repeated rows each count as a document, an
    empty table gives no rows, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    counts = materialize(count_pairs(texts, path_a, path_b))
    sizes = sorted((r["bucket"], r["n"]) for r in counts.select("bucket", (F.octet_length("keys") / 8).alias("n")).collect())
    parts, held = [[]], 0
    for bucket, n in sizes:
        if held + n > looked_up and parts[-1]:
            parts.append([])
            held = 0
        parts[-1].append(bucket)
        held += n

    totals = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def looked_up_in(buckets: list[int]) -> DataFrame:
        rows = counts.where(F.col("bucket").isin(buckets)).collect()
        table = docs.sparkSession.sparkContext.broadcast(PairCounts([r.asDict() for r in rows]))

        def describe(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            units = table.value.with_texts(path_a, path_b)
            for batch in batches:
                ids, rows, size = iter(batch["doc_id"]), [], 0
                for parts in aligned_texts(batch["text"], units):
                    *numbers, groups = zip(*parts) if parts else [()] * 7
                    rows.append((next(ids), *map(sum, numbers), "".join(groups)[:-1]))
                    size += len(rows[-1][-1])
                    if size > tokens.BATCH_CHARS:
                        yield pd.DataFrame(rows, columns=["doc_id", *totals, "groups"])
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=["doc_id", *totals, "groups"])

        return texts.mapInPandas(describe, ", ".join(["doc_id string", *[f"{t} long" for t in totals], "groups string"]))

    if not sizes:
        zeros = [F.lit(0).cast("long").alias(t) for t in totals]
        found = texts.select("doc_id", *zeros, F.lit("").alias("groups"))
    else:
        found = looked_up_in(parts[0])
        # Equal groups have equal totals, so those of further buckets are added by the groups' hash.
        for buckets in parts[1:]:
            more = looked_up_in(buckets).select(F.sha2("groups", 256).alias("same"), F.col("n_best").alias("b"), F.col("count_sum").alias("c"))
            found = found.withColumn("same", F.sha2("groups", 256)).join(more.dropDuplicates(["same"]), "same")
            found = found.withColumns({"n_best": F.col("n_best") + F.col("b"), "count_sum": F.col("count_sum") + F.col("c")}).drop("same", "b", "c")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
