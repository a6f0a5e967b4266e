"""Shared SQL fragments for the reference SQL of the jobs.

The reference SQL states what a job returns, in plain SQL over the raw tables
(registered as views under their own names). It runs on DuckDB in the tests
and is the yardstick for the Spark jobs. Each fragment is a list of CTEs
without the leading ``WITH``.
"""

# Distinct feed lines, the parsed rating (0..10 or null) and the trimmed text.
RATED_LINES = """
lines AS (
  SELECT DISTINCT line_no, user_id, isbn, book_rating FROM raw_ratings
), rated AS (
  SELECT line_no, user_id, isbn, book_rating, trim(book_rating) AS rating_text,
         CASE WHEN regexp_matches(trim(book_rating), '^[0-9]+$')
                   AND TRY_CAST(trim(book_rating) AS INTEGER) <= 10
              THEN TRY_CAST(trim(book_rating) AS INTEGER) END AS rating
  FROM lines
)"""

# Lines that enter liked sequences.
LIKED_LINES = RATED_LINES + """, liked AS (
  SELECT user_id, isbn AS item, rating, rating_text, line_no FROM rated
  WHERE user_id IS NOT NULL AND trim(isbn) <> '' AND rating >= 6
)"""

# Adjacent pairs and their counts, sequences ordered by rating, item, line.
TRANSITION_COUNTS = LIKED_LINES + """, pairs AS (
  SELECT item AS src,
         lead(item) OVER (PARTITION BY user_id ORDER BY rating, item, line_no) AS dst
  FROM liked
), counts AS (
  SELECT src, dst, count(*) AS pair_count FROM pairs WHERE dst IS NOT NULL GROUP BY src, dst
)"""

# Dense numbering of distinct rating lines and donor lines, paired by number.
BOOK_RATINGS = RATED_LINES + """, numbered AS (
  SELECT row_number() OVER (ORDER BY line_no) AS book_ratings_id, user_id, isbn, rating
  FROM rated
), donor AS (
  SELECT row_number() OVER (ORDER BY line_no) AS book_ratings_id, "timestamp"
  FROM raw_context
), book_ratings AS (
  SELECT n.book_ratings_id, n.user_id, n.isbn, n.rating AS book_rating, d."timestamp"
  FROM numbered n JOIN donor d USING (book_ratings_id)
)"""

# Typed users and books; book_id follows all raw columns, nulls first.
USERS_BOOKS = """
users AS (
  SELECT user_id, location,
         CASE WHEN regexp_matches(trim(age), '^[0-9]+$') THEN TRY_CAST(trim(age) AS INTEGER) END AS age
  FROM raw_users
), books AS (
  SELECT row_number() OVER (ORDER BY isbn NULLS FIRST, book_title NULLS FIRST,
           book_author NULLS FIRST, year_of_publication NULLS FIRST, publisher NULLS FIRST,
           image_url_s NULLS FIRST, image_url_m NULLS FIRST, image_url_l NULLS FIRST) AS book_id,
         isbn, book_title, book_author,
         CASE WHEN regexp_matches(trim(year_of_publication), '^[0-9]+$')
              THEN TRY_CAST(trim(year_of_publication) AS INTEGER) END AS year_of_publication,
         publisher, image_url_s, image_url_m, image_url_l
  FROM raw_books
)"""

# Training samples from the typed tables.
SAMPLES = BOOK_RATINGS + "," + USERS_BOOKS + """, samples AS (
  SELECT r.book_ratings_id, r.user_id, u.location, u.age, b.book_id, r.isbn, b.book_title,
         b.book_author, b.year_of_publication, b.publisher, r.book_rating, r."timestamp"
  FROM book_ratings r JOIN users u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn
)"""

# Stand-in scored rows: score from the rating and reader, label from the rating.
SCORED = RATED_LINES + """, scored AS (
  SELECT line_no, CAST(1 + rating + (user_id % 9) AS DOUBLE) / 20 AS score,
         CASE WHEN rating >= 6 THEN 1.0 ELSE 0.0 END AS label
  FROM rated WHERE user_id IS NOT NULL AND rating IS NOT NULL
)"""


def with_ctes(fragment: str, body: str) -> str:
    """Join a CTE fragment and a final SELECT into one statement."""
    return "WITH " + fragment.strip() + "\n" + body.strip() + "\n"
