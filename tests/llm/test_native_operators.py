"""Fingerprints, quality statistics and personal data against plain Python."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.llm import fingerprints, pii, quality_rules
from rows import ODD, documents, sentences

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_each_text_is_edited_with_the_next_by_descending_id(spark):
    rows = [(i * 3, t) for i, t in enumerate(sentences(50, words=200))] + [(500, "short"), (501, ""), (502, None)]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(documents(spark, rows)).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    assert len(found) == len(rows)
    for (doc, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc]["n_chars"] == len(text)
    assert all(0.3 < found[i * 3]["near_edited"] < 0.7 for i in range(1, 50))


def test_equal_texts_have_equal_fingerprints_and_shared_passages_shared_anchors(spark):
    a, b, passage = sentences(3, seed=4, words=80)
    rows = [(1, f"{a} {passage}"), (2, f"{passage} {b}"), (3, f"{a} {passage}"), (4, b)]
    docs = documents(spark, rows).withColumn("set", fingerprints.anchors(F.col("text")))
    sets = {r["doc_id"]: set(r["set"]) for r in docs.collect()}
    assert sets[1] == sets[3]
    assert len(sets[1] & sets[2]) > 20 and not sets[1] & sets[4]


def test_a_passage_that_repeats_itself_counts_each_time(spark):
    passage, *others = sentences(9, seed=5, words=30)
    rows = [(2, " ".join([passage] * 8)), (1, " ".join(others))]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(documents(spark, rows)).collect()}
    assert 0.4 < found[2]["near_edited"] < 0.6
    assert found[2]["near_next"] == 0


def test_short_and_unspaced_texts_keep_anchors_in_the_unchanged_half(spark):
    texts = ["tiny", "two words", "three short words", "a few more words than that", "吾輩は猫である名前はまだ無いどこで生れたか", "abcdefghij" * 3 + "klmnopqrst" * 3]
    rows = [(2 * i, t) for i, t in enumerate(texts)] + [(2 * i + 1, "0123456789" * 9) for i in range(-1, len(texts))]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(documents(spark, rows)).collect()}
    likenesses = [found[2 * i]["near_edited"] for i in range(len(texts))]
    assert all(0.25 < x < 0.9 for x in likenesses), likenesses
    assert all(found[2 * i]["near_next"] == 0 for i in range(len(texts)))


def test_anchors_are_the_runs_with_their_lowest_character_at_an_end(spark):
    text, k = " ".join(sentences(1, seed=6, words=200)), fingerprints.K
    rank = {chr(int(code, 16)): i for i, codes in enumerate(fingerprints._ranks()) for code in codes.split(r"\x")[1:]}
    padded = fingerprints.START * (k - 1) + text
    runs = [padded[i : i + k] for i in range(len(padded) - k + 1)]
    lowest = lambda r: min(rank[c] for c in r)
    expected = [r for r in runs if lowest(r) in (rank[r[0]], rank[r[-1]]) and (rank[r[0]] == lowest(r) or lowest(r[:-1]) > rank[r[-1]])]
    hashed = spark.createDataFrame([(r,) for r in expected], "r string").select(F.hash("r")).collect()
    found = spark.createDataFrame([(text,)], "t string").select(fingerprints.anchors(F.col("t"))).first()[0]
    assert Counter(found) == Counter(r[0] for r in hashed)


def test_likeness_counts_what_both_have_as_often_as_both_have_it(spark):
    a, b = [1, 1, 1, -2, -2, 3, 7], [-2, 1, 1, 5, 1, 1, -2, -2]
    row = spark.createDataFrame([(a, b)], "a array<int>, b array<int>")
    shared = sum((Counter(a) & Counter(b)).values())
    assert row.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] == 2 * shared / (len(a) + len(b))


def test_odd_rows_keep_their_number(spark):
    docs = documents(spark)
    assert fingerprints.fingerprint_documents(docs).count() == len(ODD)
    assert quality_rules.judge_quality(docs).count() == len(ODD)
    assert pii.report_personal_data(docs).count() == len(ODD)
    assert pii.remove_personal_data(docs).columns == docs.columns
    assert {r[0] for r in pii.remove_personal_data(docs).where("doc_id = 1").select("text").collect()} == {None}


@pytest.mark.parametrize("operator", [fingerprints.fingerprint_documents, quality_rules.judge_quality, pii.report_personal_data, pii.remove_personal_data])
def test_empty_table(spark, operator):
    assert operator(documents(spark).where("false")).count() == 0


def test_statistics_match_plain_python(spark):
    rows = ODD + [(20, "a b c a b c a b c d"), (21, "x\nx\n\n \ny x\nx"), (22, "w w w w"), (23, "#a $$ |b <c>")]
    found = sorted(map(str, (tuple(r) for r in quality_rules.judge_quality(documents(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())))
    expected = []
    for doc, text in rows:
        text = text or ""
        words = WORD.findall(text)
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(grams)
        covered = {i + j for i, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        expected.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed))
    assert found == sorted(map(str, expected))


def test_rules_find_faults_that_only_one_of_them_sees(spark):
    clean = [(i, t) for i, t in enumerate(sentences(200))]
    marked = [(1000 + i, t.replace(" ", "### ")) for i, t in enumerate(sentences(15, seed=2))]
    loud = [(2000 + i, t.upper()) for i, t in enumerate(sentences(15, seed=3))]
    kept = {r["doc_id"] for r in quality_rules.judge_quality(documents(spark, clean + marked + loud)).where("kept").collect()}
    assert kept == {i for i, _ in clean}


# Personal data made up for the test.
PRIVATE = [
    (1, "Mail a.b@mail.example.com, x@y.z_u@v.w or 10.0.0.1.5 and 999.1.1.1; é +1 (456) 555-2186."),
    (2, "cards 4111 1111 1111 1111 and 4111-1111-1111-1112 or 12345678901234567890 +123 456"),
    (3, "a@b +1 +12345678901 00.001.2.255 @x.y ab@-.- +1-----------0"),
]


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [
        (m.start(), k, name, m.end())
        for k, (name, (pattern, valid)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text)
        if valid(m[0])
    ]
    return ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))


def test_spans_match_plain_python(spark):
    rows = PRIVATE + ODD
    found = sorted((str(r["doc_id"]), r["spans"], r["base_sha256"]) for r in pii.report_personal_data(documents(spark, rows)).collect())
    expected = [(str(i), s, hashlib.sha256(s.encode()).hexdigest()) for i, s in ((i, plain_spans(t or "")) for i, t in rows)]
    assert found == sorted(expected)


def test_a_name_that_reveals_an_address_goes_too(spark):
    # Names and addresses made up for the test.
    fill = sentences(40, seed=9, words=12)
    rows = [(i, f"{t} Zorblatt wrote from zb@mail.example.com {fill[-i - 1]}") for i, t in enumerate(fill[:6])]
    rows += [(100 + i, f"{t} wrote home") for i, t in enumerate(fill)] + [(999, "nobody but Zorblatt knew")]
    cleaned = {r["doc_id"]: r["text"] for r in pii.remove_personal_data(documents(spark, rows)).collect()}
    assert cleaned[999] == "nobody but [TERM] knew"
    assert "[TERM] wrote" in cleaned[0] and "[EMAIL]" in cleaned[0]
    assert cleaned[100] == rows[6][1]


def cleaned_texts(spark, rows):
    return [r["text"] for r in pii.remove_personal_data(documents(spark, rows)).orderBy("score", "doc_id").collect()]


def test_copies_of_a_text_do_not_hide_a_revealing_name(spark):
    # Names and addresses made up for the test.
    fill = sentences(12, seed=9, words=12)
    rows = [(i, f"{fill[i]} Zorblatt wrote from zb@mail.example.com {fill[-i - 1]}") for i in range(6)]
    rows += [(100 + i, "nobody but Zorblatt knew, and Zorblatt kept quiet") for i in range(20)]
    assert not any("Zorblatt" in text for text in cleaned_texts(spark, rows))


def test_a_name_in_a_fixed_signature_or_far_off_in_the_sentence_goes(spark):
    # Names, addresses and the company made up for the test.
    fill = sentences(12, seed=10, words=12)
    company = "Quux Widgets Limited, 12 Nowhere Lane, Farawaytown, all rights reserved"
    rows = [(i, f"{fill[i]}.\nZorblatt zb@mail.example.com {company}") for i in range(6)]
    rows += [(10 + i, f"Yelnick {fill[6 + i]} can be reached at yk@mail.example.com") for i in range(6)]
    assert not any("Zorblatt" in text or "Yelnick" in text for text in cleaned_texts(spark, rows))


def test_a_revealing_name_goes_from_rows_without_an_id(spark):
    # Names and addresses made up for the test.
    fill = sentences(12, seed=11, words=12)
    rows = [(i, f"{fill[i]} Zorblatt wrote from zb@mail.example.com {fill[-i - 1]}") for i in range(6)]
    assert cleaned_texts(spark, rows + [(None, "nobody but Zorblatt knew")])[0] == "nobody but [TERM] knew"
