"""Recommendations by tag and by country on small made-up rows."""

from shelfline.operators import features, recommend


def test_tag_matches_skip_rated_items_and_break_ties_by_lines(spark):
    items = spark.createDataFrame(
        [(1, [0], 5), (2, [0], 9), (3, [0], 9), (4, [0, 1], 1), (5, [2], 99), (6, [], 99)],
        "movie_id BIGINT, tag_indexes ARRAY<INT>, n_lines BIGINT",
    )
    profiles = spark.createDataFrame(
        [(7, [0, 1], [3, 1]), (8, [], [])], "user_id BIGINT, tag_indexes ARRAY<INT>, tag_counts ARRAY<BIGINT>"
    )
    rated = spark.createDataFrame([(7, 2)], "user_id BIGINT, movie_id BIGINT")
    rows = recommend.tag_matches(profiles, items, rated, 2).orderBy("rec_rank").collect()
    # Tag 0 alone matches (3, 1) better than both tags do; item 2 is rated already.
    assert [(r.user_id, r.rec_rank, r.movie_id) for r in rows] == [(7, 1, 3), (7, 2, 1)]
    everything = recommend.tag_matches(profiles, items, rated, 20).orderBy("rec_rank").collect()
    assert [r.movie_id for r in everything] == [3, 1, 4]
    assert recommend.tag_matches(profiles, items.where("false"), rated, 2).count() == 0


def test_sets_that_cannot_be_recommended_stay_in_their_task(spark):
    """Made-up items with a set of tags each, all of which share a tag with the viewer."""
    items = spark.createDataFrame(
        [(i, [0, i], i % 7) for i in range(1, 501)], "movie_id BIGINT, tag_indexes ARRAY<INT>, n_lines BIGINT"
    )
    profiles = spark.createDataFrame([(7, [0, 9], [3, 1])], "user_id BIGINT, tag_indexes ARRAY<INT>, tag_counts ARRAY<BIGINT>")
    rated = spark.createDataFrame([(7, 6), (7, 13)], "user_id BIGINT, movie_id BIGINT")
    sets = items.selectExpr("tag_indexes", "movie_id AS tag_set", "1L AS n_items", "struct(-n_lines AS n, movie_id) AS first")
    viewers = profiles.selectExpr("*", "array(6L, 13L) AS seen_sets", "array(1L, 1L) AS n_rated")
    assert recommend.matching_sets(viewers, 1, sets, 3).count() == 3
    rows = recommend.tag_matches(profiles, items, rated, 3).orderBy("rec_rank").collect()
    assert [r.movie_id for r in rows] == [9, 20, 27]


def test_country_is_the_text_after_the_last_comma(spark):
    texts = ["a, b,  USA ", "n/a, n/a, N/A", "x,", "spain", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "location STRING").select(recommend.country("location").alias("c"))
    assert [r.c for r in rows.collect()] == ["usa", "", "", "", "", ""]


def test_short_country_lists_are_filled_with_books_liked_elsewhere(spark):
    likes = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (9, "c")], "user_id BIGINT, isbn STRING")
    users = spark.createDataFrame([(1, "x, fr"), (2, "x, de"), (3, "x, de"), (4, "x, it")], "user_id BIGINT, location STRING")
    rows = recommend.popular_by_country(likes, users, 2).orderBy("country", "rec_rank").collect()
    assert [tuple(r) for r in rows] == [
        ("", 1, "b", 2, 2), ("", 2, "a", 1, 1),
        ("de", 1, "b", 2, 2), ("de", 2, "a", 0, 1),
        ("fr", 1, "a", 1, 1), ("fr", 2, "b", 0, 2),
        ("it", 1, "b", 0, 2), ("it", 2, "a", 0, 1),
    ]
    assert recommend.popular_by_country(likes.where("false"), users, 2).count() == 0


def test_history_holds_earlier_ratings_only(spark):
    rows = [(n, n % 2, "x", None if n == 3 else n) for n in range(1, 8)]
    ratings = spark.createDataFrame(rows, "book_ratings_id BIGINT, user_id BIGINT, isbn STRING, book_rating INT")
    got = {r.book_ratings_id: (r.user_count, r.user_avg) for r in features.rating_history(ratings, "user_id", "user").collect()}
    assert got == {1: (0, None), 3: (1, 1.0), 5: (2, 1.0), 7: (3, 3.0), 2: (0, None), 4: (1, 2.0), 6: (2, 3.0)}
