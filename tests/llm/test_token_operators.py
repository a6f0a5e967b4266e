"""Token ids, counts, packing and BPE round trips against the tokenizer library."""

import hashlib
import random
import struct
import zlib

import pytest

from shelfline.llm import bpe, packing, tokens
from rows import ODD, documents, sentences

BYTES, WORDS = (tokens.tokenizer_path(n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def library_ids(path, text):
    return tokens.load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_counts_match_the_library(spark):
    found = tokens.count_tokens(documents(spark), BYTES, limit=50).collect()
    expected = [(i, len((t or "").encode()), len(library_ids(BYTES, t))) for i, t in ODD]
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(str((*e, e[2] > 50)) for e in expected)


def test_packing_places_every_token_once(spark):
    rows = ODD + [(100 + i, t) for i, t in enumerate(sentences(60))]
    found = packing.pack_documents(documents(spark, rows), BYTES, capacity=256).toPandas()
    for doc, text in rows[11:]:
        ids = struct.pack(f"<{len(library_ids(BYTES, text)) + 1}I", *library_ids(BYTES, text), 0)
        pieces = found[found["doc_id"].isna() if doc is None else found["doc_id"] == doc].sort_values("piece")
        assert pieces["length"].sum() * 4 == len(ids)
        assert list(pieces["length"].iloc[1:]) == [256] * (len(pieces) - 1)
        for p in pieces.itertuples():
            assert zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)]) == p.ids_crc32
    for _, sequence in found.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256
    assert packing.pack_documents(documents(spark).where("false"), BYTES).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_every_piece_and_few_sequences(seed):
    rng = random.Random(seed)
    histogram = {min(2048, int(rng.lognormvariate(6, 1)) + 1): rng.randint(1, 500) for _ in range(900)}
    bins, used = packing.plan_bins(histogram, 2048), {}
    for n, sizes in bins:
        assert n > 0 and sum(sizes) <= 2048
        for s in sizes:
            used[s] = used.get(s, 0) + n
    assert used == histogram
    assert sum(n for n, _ in bins) <= 1.01 * sum(s * n for s, n in histogram.items()) / 2048 + 1


def test_round_trips_match_the_library(spark):
    found = bpe.encode_and_decode(documents(spark), WORDS).collect()
    expected = []
    for doc, text in ODD:
        ids = library_ids(WORDS, text)
        decoded = tokens.load_tokenizer(WORDS).decode(ids, skip_special_tokens=False)
        hashes = [hashlib.sha256(b).hexdigest() for b in (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())]
        expected.append((doc, len(ids), *hashes))
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, expected))


def test_joined_halves_equal_the_whole():
    rng, tokenizer = random.Random(1), tokens.load_tokenizer(WORDS)
    parts = ["a", "the", "'s", "1", "é", "é", "!!", "<|endoftext|>", "日本", "ing", "İ", "가"]
    for _ in range(100):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 200)))
        assert bpe.tree_encode(tokenizer, text, rng.choice([7, 16, 50])) == library_ids(WORDS, text)


def test_pieces_are_encoded_once_while_there_is_room(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 2)
    asked = []
    ids = tokens.Encoded(lambda piece: asked.append(piece) or [len(piece)])
    pieces = ["one", " two", "one", " three", " two", " three", "x" * 100]
    assert b"".join(map(ids.__getitem__, pieces)) == tokens.pack_ids(list(map(len, pieces)))
    assert asked == ["one", " two", " three", " three", "x" * 100] and len(ids) == 2
