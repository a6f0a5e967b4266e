"""Small hand-built inputs with known answers, including awkward rows."""

import math

from pyspark.sql import functions as F

from shelfline.operators import features, graph, sequences
from shelfline.operators.ordering import dense_ids, with_positions, with_running_totals

RATINGS_SCHEMA = "line_no BIGINT, user_id BIGINT, isbn STRING, book_rating STRING"

# Twelve rating lines over readers 1-4 and 9 and books A-E and Z.
SMALL = [
    (1, 1, "A", "7"),
    (2, 1, "B", "10"),
    (3, 1, "C", "6"),
    (4, 2, "B", "8"),
    (5, 2, "A", "8"),
    (6, 2, "D", "0"),
    (7, 3, "C", "6"),
    (8, 3, "A", "9"),
    (9, 3, "D", "10"),
    (10, 4, "B", "6"),
    (11, 4, "Z", "5"),
    (12, 9, "A", "3"),
]


def ratings(spark, rows=SMALL):
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def test_sequences_by_rating_and_by_text(spark):
    liked = sequences.liked_lines(ratings(spark))
    got = {r.user_id: r.items for r in sequences.user_item_sequences(liked).collect()}
    assert got == {1: ["C", "A", "B"], 2: ["A", "B"], 3: ["C", "A", "D"], 4: ["B"]}
    text = sequences.user_item_sequences(liked, ("rating_text", "item", "line_no"))
    got = {r.user_id: r.items for r in text.collect()}
    assert got == {1: ["B", "C", "A"], 2: ["A", "B"], 3: ["D", "C", "A"], 4: ["B"]}


def test_adjacent_pairs_counts_and_probabilities(spark):
    liked = sequences.liked_lines(ratings(spark))
    pairs = sequences.adjacent_pairs(liked)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        (1, 1, "C", "A"),
        (1, 2, "A", "B"),
        (2, 1, "A", "B"),
        (3, 1, "C", "A"),
        (3, 2, "A", "D"),
    ]
    counts = graph.transition_counts(pairs)
    probs = {(r.src, r.dst): (r.pair_count, r.prob) for r in graph.transition_probabilities(counts).collect()}
    assert probs == {("C", "A"): (2, 1.0), ("A", "B"): (2, 2 / 3), ("A", "D"): (1, 1 / 3)}
    start = {r.item: r.prob for r in graph.start_distribution(counts).collect()}
    assert start == {"A": 3 / 5, "C": 2 / 5}


def test_self_pairs_and_dirty_lines(spark):
    # Made-up feed lines: a re-delivered copy, a re-rating that gives a
    # self-pair, padded and fractional ratings, a null reader, a blank ISBN.
    rows = [
        (1, 5, "A", "8"),
        (1, 5, "A", "8"),
        (2, 5, "A", " 8"),
        (3, 5, "B", "7.5"),
        (4, None, "C", "9"),
        (5, 5, " ", "9"),
        (6, 5, "C", "10 "),
    ]
    liked = sequences.liked_lines(ratings(spark, rows))
    seq = sequences.user_item_sequences(liked).collect()
    assert [(r.user_id, r.items) for r in seq] == [(5, ["A", "A", "C"])]
    pairs = sorted((r.src, r.dst) for r in sequences.adjacent_pairs(liked).collect())
    assert pairs == [("A", "A"), ("A", "C")]


def test_pairs_do_not_depend_on_partitioning(spark):
    # One bulk reader holds most lines, the situation range ordering handles.
    rows = [(i, 7 if i % 3 else i, f"{i % 17:010d}", str(6 + i % 5)) for i in range(1, 3000)]
    liked = sequences.liked_lines(ratings(spark, rows))
    a = sequences.adjacent_pairs(liked, num_partitions=2).collect()
    b = sequences.adjacent_pairs(liked.repartition(13), num_partitions=11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    arrays = sequences.array_adjacent_pairs(sequences.user_item_sequences(liked)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, arrays))


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    pos = with_positions(df, ["k"], num_partitions=7).collect()
    assert sorted(r.position for r in pos) == list(range(5000))
    assert all(r.position == r.k for r in pos)
    ids = dense_ids(df.union(df), ["k"], "id", num_partitions=3).collect()
    assert sorted(r.id for r in ids) == list(range(1, 10001))


def test_running_totals(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "k INT, v INT")
    got = {r.k: r.v_cum for r in with_running_totals(df, ["k"], ["v"], num_partitions=5).collect()}
    running = 0
    for k in range(100):
        running += k % 3
        assert got[k] == running


def test_item_stats_and_buckets(spark):
    stats = {r.isbn: r for r in features.item_rating_stats(ratings(spark)).collect()}
    assert stats["A"].rating_count == 4 and stats["A"].avg_rating == 6.75
    assert math.isclose(stats["A"].rating_var, 83 / 12)
    assert stats["D"].rating_var == 50 and stats["Z"].rating_var is None
    table = features.item_rating_stats(ratings(spark))
    splits = features.exact_quantile_splits(table, "avg_rating", 4)
    assert splits == [float("-inf"), 5.0, 6.0, 6.75, float("inf")]
    scaled = {r.isbn: r.s for r in features.min_max_scaled(table, "rating_count", "s").collect()}
    assert scaled == {"A": 1.0, "B": 2 / 3, "C": 1 / 3, "D": 1 / 3, "Z": 0.0}


def test_constant_count_scales_to_half(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3)], "isbn STRING, rating_count BIGINT")
    assert {r.s for r in features.min_max_scaled(df, "rating_count", "s").collect()} == {0.5}


def test_tags_index_and_multi_hot(spark):
    items = spark.createDataFrame(
        [(1, "b|c"), (2, "a|c|c"), (3, None), (4, "c|")], "movie_id BIGINT, genres STRING"
    )
    tags = features.explode_tags(items)
    assert sorted(tuple(r) for r in tags.collect()) == [
        (1, 1, "b"), (1, 2, "c"), (2, 1, "a"), (2, 2, "c"), (2, 3, "c"), (4, 1, "c"), (4, 2, ""),
    ]
    index = {r.tag: r.tag_index for r in features.tag_index(tags).collect()}
    assert index == {"c": 0, "": 1, "a": 2, "b": 3}
    hot = {r.movie_id: (r.vector_size, r.tag_indexes) for r in features.multi_hot(items, tags, features.tag_index(tags)).collect()}
    assert hot == {1: (4, [0, 3]), 2: (4, [0, 2]), 3: (4, []), 4: (4, [0, 1])}


def test_vocabulary_index_unknown(spark):
    df = spark.createDataFrame([("Drama",), ("drama",), ("",), ("Film-Noir",)], "tag STRING")
    got = {r.tag: r.category for r in features.vocabulary_index(df, "tag", features.GENRE_VOCABULARY, "category").collect()}
    assert got == {"Drama": 10, "drama": 19, "": 19, "Film-Noir": 0}


def test_sort_by_key_and_text_round_trip(spark):
    from shelfline.functions.arrays import join_sequence, sort_by_key, split_sequence

    df = spark.createDataFrame([([1, 2, 3], [7, 10, 6])], "items ARRAY<INT>, keys ARRAY<INT>")
    assert df.select(sort_by_key("items", "keys")).first()[0] == [3, 1, 2]
    seq = spark.createDataFrame([(["a", "b b", "c"],), (["x"],)], "items ARRAY<STRING>")
    back = seq.select(split_sequence(join_sequence("items")).alias("s")).collect()
    assert [r.s for r in back] == [["a", "b", "b", "c"], ["x"]]


def test_multi_hot_vectors_are_sparse_and_binary(spark):
    df = spark.createDataFrame([(["b", "c"],), (["a", "c", "c"],), ([],)], "tags ARRAY<STRING>")
    vecs = [r.multi_hot for r in features.multi_hot_vectors(df, "tags", ["c", "a", "b"]).collect()]
    assert [v.toArray().tolist() for v in vecs] == [[1.0, 0.0, 1.0], [1.0, 1.0, 0.0], [0.0, 0.0, 0.0]]
    assert all(v.size == 3 for v in vecs)


def test_raw_csv_export_reads_with_schema(spark, tmp_path):
    from shelfline.operators import prepare
    from shelfline.sources.raw import read_raw_csv

    path = tmp_path / "users.csv"
    # Made-up export rows: a quoted location with commas, a NULL text age.
    path.write_text('User-ID,Location,Age\n1,"nyc, new york, usa",NULL\n2,"porto, , portugal", 34\n')
    users = prepare.conform_users(read_raw_csv(spark, str(path), "raw_users")).collect()
    assert [tuple(r) for r in users] == [(1, "nyc, new york, usa", None), (2, "porto, , portugal", 34)]


def test_book_ids_repeat_under_repartitioning(spark):
    from shelfline.operators import prepare

    rows = [(f"{i % 40:010d}", f"t{i % 7}", None, str(1990 + i % 3), "p", None, None, None) for i in range(300)]
    # Made-up catalogue rows with exact copies and repeated ISBNs.
    books = spark.createDataFrame(
        rows,
        "isbn STRING, book_title STRING, book_author STRING, year_of_publication STRING, publisher STRING, "
        "image_url_s STRING, image_url_m STRING, image_url_l STRING",
    )
    a = prepare.conform_books(books, num_partitions=3).collect()
    b = prepare.conform_books(books.repartition(11), num_partitions=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r.book_id for r in a) == list(range(1, 301))


def test_global_next_row_crosses_partitions(spark):
    from shelfline.operators.ordering import with_next

    df = spark.range(0, 2000).select(((F.col("id") * 7919) % 2000).alias("k"), (F.col("id") % 3).alias("g"))
    got = {r.k: r.next_k for r in with_next(df, ["k"], ["k"], num_partitions=9).collect()}
    assert all(got[k] == (k + 1 if k < 1999 else None) for k in range(2000))


def test_dense_ids_by_number_skip_copies(spark):
    from shelfline.operators.ordering import dense_ids_by_number

    rows = [(k * 3, f"v{k}") for k in range(3000)] + [(k * 3, f"v{k}") for k in range(0, 3000, 7)]
    df = spark.createDataFrame(rows, "k BIGINT, v STRING").repartition(5)
    got = {r.k: r.id for r in dense_ids_by_number(df, "k", "id", num_buckets=6).collect()}
    assert len(got) == 3000 and all(got[k * 3] == k + 1 for k in range(3000))


def test_range_cuts_are_even_and_few(spark):
    """One value on a third of the rows doesn't move the boundaries."""
    from shelfline.operators.ordering import range_cuts

    rows = spark.range(60_000).selectExpr("CASE WHEN id % 3 = 0 THEN 5 ELSE id END AS k")
    cuts = range_cuts(rows, "k", 8)
    assert len(cuts) == 7
    assert all(abs(c - 7_500 * (i + 1)) < 2_500 for i, c in enumerate(cuts))
    assert range_cuts(rows, "k", 1) == [] and range_cuts(rows.where("false"), "k", 8) == []


def test_labels_carry_only_what_they_need(spark, tmp_path, capsys):
    rows = [(1, 5, "123456789X", "7"), (1, 5, "123456789X", "7"), (2, 5, "123456789X", "x"), (3, None, "y", "2")]
    spark.createDataFrame(rows, "line_no long, user_id long, isbn string, book_rating string").write.parquet(str(tmp_path / "r"))
    labels = sequences.binary_labels(spark.read.parquet(str(tmp_path / "r")))
    assert sorted(map(tuple, labels.collect())) == [(1, 7, 1.0), (3, 2, 0.0)]
    labels.explain()
    assert "isbn" not in capsys.readouterr().out


def test_rows_meet_by_place_after_one_shuffle_of_the_longer_table(spark, capsys):
    from shelfline.operators.ordering import joined_by_place

    left = [(k * 7, None if k % 5 == 0 else f"a{k}") for k in range(300)]
    right = [(k * 3 - 50, None if k % 4 == 0 else k) for k in range(260)]
    copies = left[::10] * 3
    a = spark.createDataFrame(left + copies, "k BIGINT, a STRING").repartition(5)
    b = spark.createDataFrame(right, "k BIGINT, b INT").repartition(3)
    for n in (1, 6):
        joined = joined_by_place(a, b, "k", "n", num_buckets=n)
        assert sorted(map(tuple, joined.collect()), key=lambda r: r[0]) == [(i + 1, left[i][1], right[i][1]) for i in range(260)]
    assert joined_by_place(a, b.where("false"), "k", "n").count() == joined_by_place(a.where("false"), b, "k", "n").count() == 0
    joined.select("*").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") - plan.count("RoundRobin") == 2
