"""SimHash groups against all pairs; classifiers on texts they haven't seen."""

import numpy as np
import xxhash

from pyspark.sql import functions as F

from shelfline.llm import language, quality_model, simhash, toxicity
from rows import ODD, documents, sentences


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    groups = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                old, new = groups[i], groups[j]
                groups = [new if g == old else g for g in groups]
    return groups


def test_groups_match_all_pairs(spark):
    base = sentences(20, words=150)
    rows = ODD + [(100 + i, t) for i, t in enumerate(base)]
    rows += [(200 + i, t.replace(t.split()[k], "changed")) for k in range(5) for i, t in enumerate(base)]
    prints = [plain_simhash(t) for _, t in rows]
    groups = plain_components(prints)
    expected = []
    for (doc, _), p, g in zip(rows, prints, groups):
        ids = [d for (d, _), other in zip(rows, groups) if other == g and d is not None]
        expected.append((doc, f"{p:016x}", min(ids, default=None)))
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, expected))
    kept = simhash.keep_one_per_group(documents(spark, rows))
    assert kept.count() == len(set(groups)) and kept.columns == documents(spark).columns
    assert simhash.keep_one_per_group(documents(spark).where("false")).count() == 0


def test_frequent_copies_get_the_same_groups(spark, monkeypatch):
    texts = sentences(10, words=40)
    docs = documents(spark, [(i, texts[0] if i % 2 else texts[i % 10]) for i in range(60)] + [(None, texts[0])])
    rows = lambda: sorted(map(repr, simhash.near_duplicates(docs).collect()))
    all_frequent = rows()
    monkeypatch.setattr(simhash, "FREQUENT", 3)
    assert rows() == all_frequent and len(all_frequent) == 61
    monkeypatch.setattr(simhash, "FREQUENT", 1)
    assert rows() == all_frequent


def test_long_chains_become_one_group(spark):
    chain = [(1 << i) - 1 for i in range(0, 62, 2)]
    prints = spark.createDataFrame([(c,) for c in chain + [-1]], "fingerprint long")
    groups = simhash.fingerprint_groups(prints)
    assert groups.select("component").distinct().count() == 1
    assert groups.count() == len(chain)


def test_language_of_unseen_texts(spark):
    # Two made-up languages with their own letters.
    first = [(i, t, "aa") for i, t in enumerate(sentences(80))]
    second = [(1000 + i, t.translate(str.maketrans("abcdefghij", "klmnopqrst")), "bb") for i, t in enumerate(sentences(80, seed=5))]
    rows = spark.createDataFrame(first + second, "doc_id long, text string, lang string")
    model = language.fit_language_model(rows.where("doc_id % 2 = 0"))
    found = language.identify_languages(rows, model).join(rows, "doc_id").where("doc_id % 2 = 1")
    assert found.where("lang_pred != lang or not accepted").count() == 0
    odd = language.identify_languages(documents(spark), model)
    assert odd.count() == len(ODD)
    assert {r[0] for r in odd.where("doc_id in (1, 2, 3)").select("lang_pred").collect()} == {"und"}
    numbers = documents(spark, [(1, "½ ² ① Ⅷ 12")])
    assert language.identify_languages(numbers, model).first()["lang_pred"] == "und"
    nothing = language.fit_language_model(rows.where("false"))
    assert language.identify_languages(rows, nothing).where("lang_pred != 'und'").count() == 0


def test_subwords_of_blocks_equal_those_of_the_whole(monkeypatch):
    text = sentences(1, words=100)[0]
    whole = np.sort(np.concatenate(language.subwords(text)))
    monkeypatch.setattr(language, "BLOCK", 37)
    assert np.array_equal(whole, np.sort(np.concatenate(language.subwords(text))))


def test_toxic_texts_are_found_from_confirmed_ones_alone(spark):
    # "zzvile" stands for an insult.
    rows = [(i, f"{t} zzvile{i % 3} end" if i % 8 == 0 else t) for i, t in enumerate(sentences(800, words=30))]
    docs = documents(spark, rows)
    known = docs.where("doc_id % 16 = 0").select("doc_id")
    model = toxicity.fit_toxicity_model(docs, known, prior=0.125)
    scored = toxicity.score_toxicity(docs, model)
    assert scored.where("(doc_id % 8 = 0) != (predicted = 1)").count() == 0
    assert toxicity.score_toxicity(documents(spark), model).count() == len(ODD)
    untaught = toxicity.fit_toxicity_model(docs, known.where("false"), prior=0.1)
    assert toxicity.score_toxicity(docs, untaught).where("abs(score - 0.1) > 1e-6").count() == 0


def test_all_telling_words_are_kept(spark):
    # Each word with "zzvile" stands for an insult.
    words = [f"{a}{b}zzvile" for a in "klmnopqrstuvwxy" for b in "klmnopqrst"]
    rows = [(i, t + " " + " ".join(words[i // 8 % 10 :: 10]) if i % 8 == 0 else t) for i, t in enumerate(sentences(1600, words=10))]
    docs = documents(spark, rows)
    model = toxicity.fit_toxicity_model(docs, docs.where("doc_id % 8 = 0").select("doc_id"), prior=0.125)
    assert len(model.features) > 400
    assert np.isin(toxicity.word_features(" ".join(words)), model.features).all()


def test_quality_of_unseen_texts(spark):
    good = [(i, t) for i, t in enumerate(sentences(150))]
    bad = [(1000 + i, t.upper() if i % 2 else t.replace(" ", "$$ ")) for i, t in enumerate(sentences(60, seed=6))]
    docs = documents(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    model = quality_model.fit_quality_model(docs, labels.where("doc_id % 3 != 0"))
    found = quality_model.score_quality(docs, model).join(labels, "doc_id")
    assert found.where("predicted != quality").count() == 0
    assert quality_model.score_quality(documents(spark), model).where("score is null").count() == 0
