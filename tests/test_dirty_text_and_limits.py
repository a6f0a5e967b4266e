"""White space of every kind, quoted CSV text, and counts at the edges."""

import pytest
from pyspark.sql import functions as F

from shelfline.functions import arrays, cleaning
from shelfline.operators import features, ordering
from shelfline.plans.prepare import SAMPLES_SCHEMA
from shelfline.plans.ranking import load_labeled_samples
from shelfline.sources import files
from shelfline.sources.files import write_csv
from shelfline.sources.raw import read_raw_csv


@pytest.mark.parametrize("space", ["\t", "\n", "\r", "\r\n", " ", " \t "])
def test_white_space_at_either_end_is_removed(spark, space):
    rows = spark.createDataFrame([(space + "8", "8" + space, space + "123456789x" + space)], "a string, b string, isbn string")
    found = rows.select(cleaning.rating_value("a"), cleaning.rating_value("b"), cleaning.isbn_clean("isbn")).first()
    assert tuple(found) == (8, 8, "123456789X")


def test_a_line_break_is_no_part_of_an_isbn(spark):
    rows = spark.createDataFrame([("123456789X",), ("123456789X\n",)], "isbn string")
    assert [r[0] for r in rows.select(cleaning.is_isbn10("isbn")).collect()] == [True, False]


@pytest.mark.parametrize("sep", ["|", ".", "\\", " ", "||"])
def test_sequences_split_at_any_separator(spark, sep):
    rows = spark.createDataFrame([(["ab", "cd", "e"],)], "items array<string>")
    assert rows.select(arrays.split_sequence(arrays.join_sequence("items", sep), sep)).first()[0] == ["ab", "cd", "e"]


def test_quoted_csv_text_stays_whole(spark, tmp_path):
    # A catalogue line made up for the test.
    (tmp_path / "books.csv").write_text(
        'ISBN,Title,Author,Year,Publisher,S,M,L\n0123456789,"say ""hi"", you\nagain",A,1999,P,s,m,l\n'
    )
    books = read_raw_csv(spark, str(tmp_path), "raw_books").collect()
    assert len(books) == 1
    assert (books[0]["book_title"], books[0]["book_author"]) == ('say "hi", you\nagain', "A")


def test_exact_splits_with_a_value_that_half_the_rows_share(spark):
    values = [0.0] * 500 + [i / 7 for i in range(1, 501)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    found = features.exact_quantile_splits(rows, "v", 40)
    ranks = sorted({values[-(-i * 1000 // 40) - 1] for i in range(1, 40)})
    assert found == [float("-inf"), *ranks, float("inf")]
    assert features.exact_quantile_splits(rows.where("false"), "v", 40) == [float("-inf"), 0.0, float("inf")]


def test_numbering_takes_one_bucket_and_no_rows(spark):
    rows = spark.range(10).select((F.col("id") * 3).alias("k"))
    numbered = ordering.dense_ids_by_number(rows, "k", "n", num_buckets=1)
    assert sorted(tuple(r) for r in numbered.collect()) == [(3 * i, i + 1) for i in range(10)]
    assert ordering.dense_ids_by_number(rows.where("false"), "k", "n").count() == 0


def test_exported_samples_keep_text_and_drop_malformed_records(spark, tmp_path):
    """Titles made up for the test: quotes, commas, line breaks, empty and missing."""
    titles = ['say ""hi"", you', 'a "b", c', "two\nlines", "old\r\nmac\rbreak", "", None, " padded "]
    rows = [(i, 7, "here", None, i, "isbn", t, "x", 1999, "p", 8, 5) for i, t in enumerate(titles)]
    path = str(tmp_path / "samples")
    write_csv(spark.createDataFrame(rows, SAMPLES_SCHEMA).coalesce(1), path)
    # Two malformed records: too few fields, and a year that is no number.
    bad = tmp_path / "samples" / "part-bad.csv"
    bad.write_text("h\n90,7,here\n91,7,here,,1,isbn,t,x,nineteen,p,8,5\n")
    read = load_labeled_samples(spark, path, str(tmp_path / "table"))
    assert read.count() == len(titles)
    assert read.select("user_id").count() == len(titles)
    assert {r.book_id: r.book_title for r in read.collect()} == {i: t or "" for i, t in enumerate(titles)}
    assert {r.age for r in read.collect()} == {0}


def test_exported_files_are_short(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "RECORDS_PER_FILE", 30)
    write_csv(spark.range(100).coalesce(1), str(tmp_path / "numbers"))
    assert len(list((tmp_path / "numbers").glob("part-*.csv"))) == 4
    assert files.read_csv(spark, str(tmp_path / "numbers"), "id BIGINT").count() == 100
