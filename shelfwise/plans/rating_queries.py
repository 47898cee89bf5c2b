"""Rating analytics queries over ``<data_dir>/{ratings,users,books}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import approx as A
from shelfwise.operators import ratings as R
from shelfwise.operators import authors, recommend, reconcile, report, shared_readers
from shelfwise.sources import tables as S


def rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of ratings rows."""
    return R.rating_count(S.ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per rating value."""
    return R.rating_histogram(S.ratings(spark, data_dir))


def implicit_explicit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit (0) against explicit ratings."""
    return R.implicit_explicit_counts(S.ratings(spark, data_dir))


def ratings_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with its user's location; unknown users drop out."""
    return R.ratings_with_location(S.ratings(spark, data_dir), S.users(spark, data_dir))


def ratings_with_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with its book's author; unknown books drop out."""
    return R.ratings_with_author(S.ratings(spark, data_dir), S.books(spark, data_dir))


def avg_rating_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating (zeros included) and count per location."""
    return R.avg_rating_by_location(S.ratings(spark, data_dir), S.users(spark, data_dir))


def location_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and their means per country of the user."""
    return R.location_country_summary(S.ratings(spark, data_dir), S.users(spark, data_dir))


def author_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books and ratings per author, with all spellings of the name brought together."""
    return authors.author_reconciliation(S.ratings(spark, data_dir), S.books(spark, data_dir))


def author_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered readers of each author, their median age and main location."""
    return authors.author_audience(S.ratings(spark, data_dir), S.books(spark, data_dir), S.users(spark, data_dir))


def recommend_books(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every user with ratings, the k unread books that a factor model ranks highest."""
    return recommend.recommend_books(S.ratings(spark, data_dir), S.books(spark, data_dir), k)


def similar_books(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every rated book, the k books that share the largest part of its readers."""
    return shared_readers.similar_books(shared_readers.reader_pairs(S.ratings(spark, data_dir)), k)


def recommendation_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings found by recommendations from shared readers, and by popularity."""
    return shared_readers.recommendation_eval(S.ratings(spark, data_dir))


def isbn_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per isbn in ratings, the known book it means, damaged spellings included."""
    return reconcile.isbn_reconciliation(S.ratings(spark, data_dir), S.books(spark, data_dir))


def explicit_avg_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of explicit ratings per location."""
    return R.explicit_avg_by_location(S.ratings(spark, data_dir), S.users(spark, data_dir))


def rating_histogram_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per (location, rating value)."""
    return R.rating_histogram_by_location(S.ratings(spark, data_dir), S.users(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k busiest locations (k = 1 by default)."""
    return R.top_locations(S.ratings(spark, data_dir), S.users(spark, data_dir), k)


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per user id, unknown users included."""
    return R.ratings_per_user(S.ratings(spark, data_dir))


def ratings_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and explicit ratings per isbn, unknown books included."""
    return R.ratings_per_book(S.ratings(spark, data_dir))


def ratings_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per exact author string of the rated books."""
    return R.ratings_per_author(S.ratings(spark, data_dir), S.books(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with most ratings."""
    return R.top_users(S.ratings(spark, data_dir), k)


def top_books(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated isbns with their titles."""
    return R.top_books(S.ratings(spark, data_dir), S.books(spark, data_dir), k)


def top_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k authors with most ratings."""
    return R.top_authors(S.ratings(spark, data_dir), S.books(spark, data_dir), k)


def author_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: ratings, explicit ratings and both means."""
    return R.author_rating_summary(S.ratings(spark, data_dir), S.books(spark, data_dir))


def book_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known book: ratings, explicit ratings and explicit mean."""
    return R.book_rating_summary(S.ratings(spark, data_dir), S.books(spark, data_dir))


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered user: location, age, ratings and explicit mean."""
    return R.user_rating_summary(S.ratings(spark, data_dir), S.users(spark, data_dir))


def location_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: users, raters and their ratings."""
    return R.location_activity(S.ratings(spark, data_dir), S.users(spark, data_dir))


def orphan_ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose user or book is missing from the dumps."""
    return R.orphan_ratings_summary(S.ratings(spark, data_dir), S.users(spark, data_dir),
                                    S.books(spark, data_dir))


def ratings_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, book) pairs rated more than once."""
    return R.ratings_duplicate_pairs(S.ratings(spark, data_dir))


def rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rating analytics report as (section, item) rows."""
    return report.rating_report(S.ratings(spark, data_dir), S.users(spark, data_dir),
                                S.books(spark, data_dir))


def approx_distinct_raters_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per isbn (HyperLogLog++)."""
    return A.approx_distinct_raters_per_book(S.ratings(spark, data_dir))


def approx_rating_quantiles_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of ratings per location."""
    return A.rating_quantiles_by_location(S.ratings(spark, data_dir), S.users(spark, data_dir))


def approx_top_books(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Books with at least ``min_share`` of all ratings."""
    return A.heavy_hitter_books(S.ratings(spark, data_dir), min_share)


def sample_ratings_by_rating(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """1% of implicit and 10% of each explicit rating value, per row at random."""
    return A.sample_ratings_by_rating(S.ratings(spark, data_dir), seed=seed)


# ---------------------------------------------------------------- result SQL
# DuckDB statements of what the queries above return, over views named
# ratings, users and books. Tests compare each query with its statement.

RATING_COUNT_SQL = "SELECT count(*) AS n_ratings FROM ratings"

RATING_HISTOGRAM_SQL = "SELECT book_rating, count(*) AS n_ratings FROM ratings GROUP BY book_rating"

IMPLICIT_EXPLICIT_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE book_rating = 0) AS n_implicit,
       count(*) FILTER (WHERE book_rating <> 0) AS n_explicit
FROM ratings"""

RATINGS_WITH_LOCATION_SQL = """
SELECT r.user_id, r.isbn, r.book_rating, u.location
FROM ratings r JOIN users u ON r.user_id = u.user_id"""

RATINGS_WITH_AUTHOR_SQL = """
SELECT r.user_id, r.isbn, r.book_rating, b.book_author
FROM ratings r JOIN books b ON r.isbn = b.isbn"""

AVG_RATING_BY_LOCATION_SQL = """
SELECT u.location, count(*) AS n_ratings, avg(r.book_rating) AS avg_rating
FROM ratings r JOIN users u ON r.user_id = u.user_id
GROUP BY u.location"""

EXPLICIT_AVG_BY_LOCATION_SQL = """
SELECT u.location, count(*) AS n_explicit, avg(r.book_rating) AS avg_explicit
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE r.book_rating <> 0
GROUP BY u.location"""

RATING_HISTOGRAM_BY_LOCATION_SQL = """
SELECT u.location, r.book_rating, count(*) AS n_ratings
FROM ratings r JOIN users u ON r.user_id = u.user_id
GROUP BY u.location, r.book_rating"""

TOP_LOCATIONS_SQL = """
WITH s AS (
  SELECT u.location, count(*) AS n_ratings, avg(r.book_rating) AS avg_rating
  FROM ratings r JOIN users u ON r.user_id = u.user_id
  GROUP BY u.location)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, location) AS INTEGER) AS rank,
       location, n_ratings, avg_rating
FROM s QUALIFY rank <= 1"""

RATINGS_PER_USER_SQL = "SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id"

RATINGS_PER_BOOK_SQL = """
SELECT isbn, count(*) AS n_ratings, count(*) FILTER (WHERE book_rating <> 0) AS n_explicit
FROM ratings GROUP BY isbn"""

RATINGS_PER_AUTHOR_SQL = """
SELECT b.book_author, count(*) AS n_ratings
FROM ratings r JOIN books b ON r.isbn = b.isbn
GROUP BY b.book_author"""

TOP_USERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS rank, user_id, n_ratings
FROM c QUALIFY rank <= 10"""

TOP_BOOKS_SQL = """
WITH c AS (SELECT isbn, count(*) AS n_ratings FROM ratings GROUP BY isbn),
     t AS (SELECT isbn, n_ratings, row_number() OVER (ORDER BY n_ratings DESC, isbn) AS rank
           FROM c QUALIFY rank <= 10),
     titles AS (SELECT isbn, min(book_title) AS book_title FROM books GROUP BY isbn)
SELECT CAST(t.rank AS INTEGER) AS rank, t.isbn, titles.book_title, t.n_ratings
FROM t LEFT JOIN titles ON t.isbn = titles.isbn"""

TOP_AUTHORS_SQL = """
WITH c AS (SELECT b.book_author, count(*) AS n_ratings
           FROM ratings r JOIN books b ON r.isbn = b.isbn GROUP BY b.book_author)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, book_author) AS INTEGER) AS rank,
       book_author, n_ratings
FROM c QUALIFY rank <= 10"""

AUTHOR_RATING_SUMMARY_SQL = """
SELECT b.book_author, count(*) AS n_ratings,
       count(*) FILTER (WHERE r.book_rating <> 0) AS n_explicit,
       avg(r.book_rating) AS avg_rating,
       avg(r.book_rating) FILTER (WHERE r.book_rating <> 0) AS avg_explicit
FROM ratings r JOIN books b ON r.isbn = b.isbn
GROUP BY b.book_author"""

BOOK_RATING_SUMMARY_SQL = """
WITH b AS (SELECT isbn, min(book_title) AS book_title, min(book_author) AS book_author
           FROM books GROUP BY isbn),
     r AS (SELECT isbn, count(*) AS n, count(*) FILTER (WHERE book_rating <> 0) AS nx,
                  avg(book_rating) FILTER (WHERE book_rating <> 0) AS ax
           FROM ratings GROUP BY isbn)
SELECT b.isbn, b.book_title, b.book_author, coalesce(r.n, 0) AS n_ratings,
       coalesce(r.nx, 0) AS n_explicit, r.ax AS avg_explicit
FROM b LEFT JOIN r ON b.isbn = r.isbn"""

USER_RATING_SUMMARY_SQL = """
WITH u AS (SELECT user_id, min(location) AS location, min(age) AS age FROM users GROUP BY user_id),
     r AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE book_rating <> 0) AS nx,
                  avg(book_rating) FILTER (WHERE book_rating <> 0) AS ax
           FROM ratings GROUP BY user_id)
SELECT u.user_id, u.location, u.age, coalesce(r.n, 0) AS n_ratings,
       coalesce(r.nx, 0) AS n_explicit, r.ax AS avg_explicit
FROM u LEFT JOIN r ON u.user_id = r.user_id"""

LOCATION_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT user_id, location FROM users),
     r AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id)
SELECT u.location, count(*) AS n_users, count(r.n) AS n_raters,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_ratings
FROM u LEFT JOIN r ON u.user_id = r.user_id
GROUP BY u.location"""

ORPHAN_RATINGS_SUMMARY_SQL = """
WITH ku AS (SELECT DISTINCT user_id FROM users),
     kb AS (SELECT DISTINCT isbn FROM books)
SELECT count(*) AS n_ratings,
       count(*) FILTER (WHERE ku.user_id IS NULL) AS n_unknown_user,
       count(*) FILTER (WHERE kb.isbn IS NULL) AS n_unknown_isbn,
       count(*) FILTER (WHERE ku.user_id IS NULL AND kb.isbn IS NULL) AS n_unknown_both
FROM ratings r LEFT JOIN ku ON r.user_id = ku.user_id LEFT JOIN kb ON r.isbn = kb.isbn"""

RATINGS_DUPLICATE_PAIRS_SQL = """
SELECT user_id, isbn, count(*) AS n_rows, count(DISTINCT book_rating) AS n_values,
       min(book_rating) AS min_rating, max(book_rating) AS max_rating
FROM ratings GROUP BY user_id, isbn HAVING count(*) >= 2"""

RATING_REPORT_SQL = """
WITH loc AS (
  SELECT u.location, count(*) AS n, avg(r.book_rating) AS a
  FROM ratings r JOIN users u ON r.user_id = u.user_id GROUP BY u.location)
SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS item, count(*) AS n_ratings,
       CAST(NULL AS DOUBLE) AS avg_rating FROM ratings
UNION ALL
SELECT 'rating', CAST(book_rating AS VARCHAR), count(*), NULL FROM ratings GROUP BY book_rating
UNION ALL
SELECT 'kind', CASE WHEN book_rating = 0 THEN 'implicit' ELSE 'explicit' END, count(*), NULL
FROM ratings GROUP BY 2
UNION ALL
SELECT 'location', location, n, a FROM loc
UNION ALL
SELECT 'top_location', location, n, a FROM (SELECT * FROM loc ORDER BY n DESC, location LIMIT 1)
UNION ALL
SELECT 'user', user_id, count(*), NULL FROM ratings GROUP BY user_id
UNION ALL
SELECT 'author', b.book_author, count(*), NULL
FROM ratings r JOIN books b ON r.isbn = b.isbn GROUP BY b.book_author"""


LOCATION_COUNTRY_SUMMARY_SQL = """
WITH j AS (SELECT lower(trim(split_part(u.location, ',', -1), ' ')) AS part, r.book_rating
           FROM ratings r JOIN users u ON r.user_id = u.user_id)
SELECT CASE WHEN part NOT IN ('', 'n/a') THEN part END AS country, count(*) AS n_ratings,
       avg(book_rating) AS avg_rating, count(*) FILTER (WHERE book_rating <> 0) AS n_explicit,
       avg(book_rating) FILTER (WHERE book_rating <> 0) AS avg_explicit
FROM j GROUP BY 1"""

ISBN_RECONCILIATION_SQL = """
WITH s AS (SELECT isbn, 'r' AS side, count(*) AS n FROM ratings GROUP BY isbn
           UNION ALL SELECT DISTINCT isbn, 'b', 0 FROM books),
     k AS (SELECT *, regexp_replace(isbn, '[^0-9Xx]', '', 'g') AS kept FROM s),
     d AS (SELECT *, CASE WHEN length(kept) > 10 AND kept LIKE '978%' THEN substr(kept, 4) ELSE kept END AS short FROM k),
     c AS (SELECT *, CASE WHEN length(short) IN (9, 10) AND regexp_matches(short, '^[0-9]{9}')
                     THEN substr(short, 1, 9) END AS core FROM d)
SELECT r.isbn, r.n AS n_ratings,
       CASE WHEN count(b.isbn) FILTER (WHERE b.isbn = r.isbn) > 0 THEN 'exact'
            WHEN count(b.isbn) > 0 THEN 'repaired' ELSE 'none' END AS match,
       coalesce(min(b.isbn) FILTER (WHERE b.isbn = r.isbn), min(b.isbn)) AS book_isbn
FROM (SELECT * FROM c WHERE side = 'r') r
LEFT JOIN (SELECT * FROM c WHERE side = 'b') b ON b.isbn = r.isbn OR b.core = r.core
GROUP BY r.isbn, r.n"""

AUTHOR_AUDIENCE_SQL = """
WITH p AS (SELECT DISTINCT b.book_author, r.user_id, u.location, u.age
           FROM ratings r JOIN books b ON r.isbn = b.isbn JOIN users u ON r.user_id = u.user_id),
     l AS (SELECT book_author, location, count(*) AS n,
                  row_number() OVER (PARTITION BY book_author ORDER BY count(*) DESC, location) AS place
           FROM p GROUP BY book_author, location)
SELECT p.book_author, count(*) AS n_readers, count(p.age) AS n_with_age, median(p.age)::DOUBLE AS median_age,
       l.location AS top_location, l.n AS n_top_location
FROM p JOIN l ON p.book_author = l.book_author AND l.place = 1
GROUP BY p.book_author, l.location, l.n"""

# Common table expressions that end in `alike`, the result of similar_books for a table of pairs.
_SIMILAR_BOOKS_OF = """
  sizes AS (SELECT isbn, count(*) AS readers FROM {pairs} GROUP BY isbn HAVING count(*) >= 3),
  kept AS (SELECT user_id, isbn, readers FROM {pairs} JOIN sizes USING (isbn)),
  links AS (
    SELECT a.isbn, b.isbn AS similar_isbn, count(*) AS n_common,
           count(*) / (any_value(a.readers) + any_value(b.readers) - count(*)) AS similarity
    FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.isbn <> b.isbn
    GROUP BY a.isbn, b.isbn HAVING count(*) >= 3),
  alike AS (
    SELECT isbn, CAST(row_number() OVER (
             PARTITION BY isbn ORDER BY similarity DESC, n_common DESC, similar_isbn) AS INTEGER) AS rank,
           similar_isbn, n_common, similarity
    FROM links QUALIFY rank <= 10)"""

SIMILAR_BOOKS_SQL = f"""
WITH pairs AS (SELECT DISTINCT user_id, isbn FROM ratings), {_SIMILAR_BOOKS_OF.format(pairs="pairs")}
SELECT * FROM alike
"""

RECOMMENDATION_EVAL_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT user_id, isbn,
           CAST('0x' || md5(user_id || '|' || isbn)[1:8] AS BIGINT) % 5 = 0 AS held FROM ratings),
  train AS (SELECT user_id, isbn FROM pairs WHERE NOT held), {_SIMILAR_BOOKS_OF.format(pairs="train")},
  evaluated AS (SELECT user_id FROM pairs GROUP BY user_id HAVING bool_or(held) AND NOT bool_and(held)),
  held_out AS (SELECT user_id, isbn FROM pairs SEMI JOIN evaluated USING (user_id) WHERE held),
  scores AS (
    SELECT 'similar' AS method, user_id, similar_isbn AS isbn, round(sum(similarity), 9) AS score
    FROM train JOIN alike USING (isbn) GROUP BY user_id, similar_isbn
    UNION ALL
    SELECT 'popular', user_id, isbn, n
    FROM evaluated CROSS JOIN (
      SELECT isbn, count(*) AS n FROM train GROUP BY isbn ORDER BY n DESC, isbn LIMIT 2000)),
  lists AS (
    SELECT method, user_id, isbn FROM scores ANTI JOIN train USING (user_id, isbn)
    QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, isbn) <= 10),
  hits AS (SELECT method, count(*) AS n FROM lists SEMI JOIN held_out USING (user_id, isbn) GROUP BY method),
  totals AS (SELECT (SELECT count(*) FROM evaluated) AS n_users, (SELECT count(*) FROM held_out) AS n_held_out)
SELECT method, n_users, n_held_out, coalesce(n, 0) AS n_hits, coalesce(n, 0) / nullif(n_held_out, 0) AS recall
FROM (VALUES ('similar'), ('popular')) AS methods(method) CROSS JOIN totals LEFT JOIN hits USING (method)
"""
