"""CSV exports keep text, and the reports on vectors, tuning and output tables hold their laws."""

from pyspark.sql import functions as F

from oracle import data_dir
from shelfline.plans import prepare, ranking
from shelfline.sources.raw import RAW_SCHEMAS, read_csv_export, read_raw, write_csv_export


def test_csv_export_keeps_every_text(spark, tmp_path):
    # Made-up titles with everything that a CSV file could spoil.
    texts = [None, "", " ", "\\N", "\\b\\n", 'say "hi", you', '"', "two\nlines", "a\r\nb", "\r", "\ttab ", "a\\", "é,ü ", "#", "0"]
    rows = [(f"{i:010d}", t, t, None, "", None, t, t) for i, t in enumerate(texts)]
    write_csv_export(spark.createDataFrame(rows, RAW_SCHEMAS["raw_books"]), str(tmp_path / "books"))
    back = read_csv_export(spark, str(tmp_path / "books"), "raw_books")
    assert sorted(map(tuple, back.collect())) == rows
    assert back.count() == back.select("isbn").count() == len(rows)


def test_validation_and_split_tables_hold_all_rows(spark, tmp_path):
    path = data_dir("odd")
    lines = prepare.validate_ratings(spark, path, str(tmp_path / "v"))
    clean = spark.read.parquet(str(tmp_path / "v/clean_ratings"))
    bad = spark.read.parquet(str(tmp_path / "v/quarantined_ratings"))
    assert clean.exceptAll(lines.where("status = 'ok'").select(clean.columns)).isEmpty()
    assert clean.count() == lines.where("status = 'ok'").count()
    raw = read_raw(spark, path, "raw_ratings").distinct()
    assert bad.count() == lines.where("status != 'ok'").count()
    assert bad.drop("reason").exceptAll(raw.select(bad.drop("reason").columns)).isEmpty()
    books = prepare.validate_books(spark, path, str(tmp_path / "b"))
    assert spark.read.parquet(str(tmp_path / "b/quarantined_books")).count() == books.where("status != 'ok'").count()
    split = ranking.dataset_split(spark, path, str(tmp_path / "s"))
    for name in ranking.SPLITS:
        stored = spark.read.parquet(str(tmp_path / "s" / name)).select("book_ratings_id")
        expected = split.where(F.col("split") == name).select("book_ratings_id")
        assert stored.exceptAll(expected).isEmpty() and stored.count() == expected.count()


def test_split_tables_are_compressed_like_the_samples(spark, tmp_path):
    ranking.dataset_split(spark, data_dir("odd"), str(tmp_path))
    for name in ("samples_table", *ranking.SPLITS):
        files = [f.name for f in (tmp_path / name).glob("*.parquet")]
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_tuning_chooses_by_validation_loss(spark, tmp_path):
    rows = ranking.ranker_tuning(spark, data_dir("sf0.001"), str(tmp_path), widths=(8, 4)).collect()
    assert [r.hidden_units for r in rows] == [4, 8]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].validation_loss == min(r.validation_loss for r in rows)
    assert all((r.test_loss is not None) == r.chosen for r in rows)
