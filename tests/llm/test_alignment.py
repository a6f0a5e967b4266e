"""Aligned tokens against both libraries' own ids and plain Python."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece

from shelfline.llm import alignment, tokens
from rows import ODD, documents, sentences

A, B = (tokens.tokenizer_path(n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
EXTRA = [
    " a  b\n\nc \t d ", "½ ﬁ ​x", "日本語 テキスト、です", "naïve café 😀 😀😀", "under▁score", "<s> </s> <0x0A> <unk>", " ", "\n", "　x　 y",
    "tab\tand\r\nline", "a\x00b", "x" * 50 + " 12345678 !!!???", "\xa0 \xa0a", "don't  'll", " a \x85 b",
]


def plain_groups(text):
    """Pairs of id lists between common token ends; none if the bytes differ."""
    if not text:
        return []
    tokenizer = tokens.load_tokenizer(A)
    pieces = sentencepiece.SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    ids_a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    tokenizer.encode_special_tokens = False
    merger = tokens._merger(A)
    spelled_a = [merger.decode_single_token_bytes(i) for i in ids_a]
    ids_b = pieces.encode(text)
    names = [pieces.id_to_piece(i) for i in ids_b]
    spelled_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids_b, names)]
    if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return []
    ends_a, ends_b = (list(np.cumsum(list(map(len, s)))) for s in (spelled_a, spelled_b))
    common, groups, start = sorted(set(ends_a) & set(ends_b)), [], 0
    for end in common:
        groups.append(tuple([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
        start = end
    return groups


def plain_rows(rows):
    found = [(doc, plain_groups(text)) for doc, text in rows]
    links = [[(a, b) for x, y in groups for a in x for b in y] for _, groups in found]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    for (doc, groups), pairs in zip(found, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        n_a, n_b = (sum(len(g[i]) for g in groups) for i in (0, 1))
        usual = sum(counts[p] == best[p[0]] for p in pairs)
        yield doc, n_a, n_b, len(groups), len(pairs), usual, sum(counts[p] for p in pairs), text


@pytest.mark.parametrize("looked_up", [1 << 22, 50])
def test_groups_and_counts_match_plain_python(spark, looked_up):
    rows = ODD + [(100 + i, t) for i, t in enumerate(EXTRA + sentences(20))]
    found = alignment.align_tokenizers(documents(spark, rows).repartition(3), A, B, looked_up=looked_up)
    assert sorted(str(tuple(r)) for r in found.collect()) == sorted(str(r) for r in plain_rows(rows))


def test_empty_tables_and_texts(spark):
    assert alignment.align_tokenizers(documents(spark).where("false"), A, B).count() == 0
    found = alignment.align_tokenizers(documents(spark).where("doc_id < 3"), A, B).collect()
    assert sorted(tuple(r) for r in found) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]


def test_every_pair_has_a_number_of_its_own():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 5000))
    keys = keys[(keys >> 32) % alignment.BUCKETS == 3]
    sizes, bits, ordered = alignment.perfect_hash(keys)
    row = {"bucket": 3, "sizes": sizes, "bits": alignment.pack(bits).tobytes(), "keys": ordered.tobytes()}
    table = alignment.PairCounts([row])
    assert sorted(table.numbers(keys)) == list(range(len(keys)))
    assert set(table.numbers(keys + 1)) <= {-1} | set(table.numbers(np.intersect1d(keys, keys + 1)))
