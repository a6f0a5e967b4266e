"""Passages found through FM-indexes against a plain search of every phrase."""

import re

import numpy as np
import pytest

from shelfline.llm import decontamination
from rows import ODD, documents, sentences

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_passages(text, items):
    have, hit, found = words(text), set(), set()
    for item, phrase in items:
        wanted = words(phrase)
        width = min(10, len(wanted))
        runs = {tuple(wanted[i : i + width]) for i in range(len(wanted) - width + 1)} if width else set()
        for i in range(len(have) - width + 1):
            if tuple(have[i : i + width]) in runs:
                hit.update(range(i, i + width))
                found.add(str(item))
    return len(have), hit, sorted(found)


@pytest.mark.parametrize("block_bytes, shard_words", [(1 << 20, 1 << 20), (300, 500)])
def test_spans_and_items_match_a_plain_search(spark, block_bytes, shard_words):
    base = sentences(40, words=40)
    items = [(1, base[0]), (2, base[0]), (3, "short ONE"), (4, None), (5, " ?"), (5, base[1]), (6, base[2] + " " + base[3])]
    items += [(7, "same words again"), (None, base[5]), (8, " ".join(base[6:16])), (9, base[0][:60])]
    rows = ODD + [(100 + i, t) for i, t in enumerate(base)]
    rows += [(200, f"{base[7]} {base[0].upper()} {base[0]}"), (201, base[1].replace(" ", " -\n")), (202, "a short\none, x")]
    rows += [(203, base[8][:90] + base[0][30:180]), (204, "aé1 " * 900)]
    table = spark.createDataFrame(items, "item_id long, text string")
    index = decontamination.build_index(documents(spark, rows), shard_words=shard_words)
    found = decontamination.find_passages(index, table, block_bytes=block_bytes).collect()
    got = sorted(str((r["id"], r["n_words"], {w for s in r["spans"] for w in range(s["start"], s["end"])}, r["items"])) for r in found)
    known = [i for i in items if i[0] is not None]
    assert got == sorted(str((None if d is None else str(d), *plain_passages(t, known))) for d, t in rows)
    assert all(a["end"] < b["start"] for r in found for a, b in zip(r["spans"], r["spans"][1:]))


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert decontamination.benchmark_overlaps(documents(spark).where("false"), items).count() == 0
    found = decontamination.benchmark_overlaps(documents(spark), items.where("false"))
    assert found.count() == len(ODD) and found.where("size(items) > 0 or size(spans) > 0").count() == 0
    assert found.schema["doc_id"].dataType.typeName() == "long"


def test_runs_of_a_long_text_cover_every_phrase():
    text = " ".join(f"w{i}" for i in range(300)).encode()
    runs = list(decontamination.word_runs(text, size=50))
    assert sum(n for _, n, _ in runs) == 300 and len(runs) > 10
    assert all(w == b"w%d" % (start + i) for start, _, ws in runs for i, w in enumerate(ws))
    assert {tuple(ws[i : i + 10]) for _, _, ws in runs for i in range(len(ws) - 9)} == {
        tuple(text.split()[i : i + 10]) for i in range(291)
    }


def test_suffixes_in_order():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 3, 400), 0)
    text[50:150] = 1
    ends = iter(range(-len(text), 0))
    distinct = [next(ends) if c == 0 else int(c) for c in text]
    assert list(decontamination.suffix_order(text)) == sorted(range(len(text)), key=lambda i: distinct[i:])
