"""Usual spellings against all pairs of words."""

from shelfline.llm import spelling
from rows import ODD, documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1 :] or len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def plain_variants(words):
    out = []
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return sorted(map(str, out))


def test_forms_and_roots_match_all_pairs(spark):
    words = {"thought": 9000, "though": 8000, "thoughts": 700, "thughts": 100, "thouht": 5, "througt": 4000, "tthought": 5}
    words |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaaa": 625, "aaaaaaaaaa": 3125, "aaaaaaaaab": 15625}
    words |= {"élever": 30, "elever": 6, "eleverÉ": 7, "ùlever": 30, "baaaaa": 25, "listen": 50, "silent": 50, "lister": 5, "lısten": 5}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = spelling.spelling_variants(table).collect()
    assert sorted(str(tuple(r)) for r in found) == plain_variants(words)


def test_words_of_whole_texts(spark):
    texts = ODD + [(20, "Élan-Élan Straße×x straße STRASSE, Straße Straße Straße don't")] + [(21, "lettre " * 4 + "Lettre")] * 2
    words = spelling.letter_runs(documents(spark, texts)).where("doc_id = 20").collect()
    assert [r["word"] for r in words] == ["Élan", "Élan", "straße×x", "straße", "strasse", "straße", "straße", "straße", "don", "t"]
    found = spelling.group_spellings(documents(spark, texts)).collect()
    assert [tuple(r) for r in found if r["word"] == "lettre"] == [("lettre", None, "lettre", 10, 0, None)]
    assert {r["word"] for r in found} == {"lettre"}
    assert spelling.group_spellings(documents(spark).where("false")).count() == 0
