"""Tasks that group rows get a bounded number of them, however many there are."""

import pytest

from shelfline import runtime
from shelfline.operators import features, prepare


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "MOST_ROWS", 100)


def test_copies_of_lines_are_removed_in_small_parts(spark, small_tasks):
    lines = spark.range(3000).selectExpr("id % 2000 AS line_no", "'a' AS isbn").coalesce(1)
    distinct = prepare.distinct_lines(lines)
    assert distinct.rdd.getNumPartitions() == 30
    assert distinct.count() == 2000


def test_viewers_lines_are_counted_in_small_parts(spark, small_tasks, capsys):
    lines = spark.range(3000).selectExpr("id % 7 AS user_id", "id % 11 AS movie_id")
    items = spark.range(11).selectExpr("id AS movie_id", "array(0) AS tag_indexes")
    profiles = features.tag_profiles(lines, items, spark.createDataFrame([(0, "Drama")], "tag_index INT, tag STRING"), 1)
    profiles.explain()
    assert ", 30), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sum(r["tag_counts"][0] for r in profiles.collect()) == 3000
