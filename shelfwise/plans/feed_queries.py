"""Export-feed queries over ``<data_dir>/feed_lines.parquet`` and the dumps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import feeds as FO
from shelfwise.operators import history
from shelfwise.operators import upserts as U
from shelfwise.session import materialize
from shelfwise.sources import feeds as FD
from shelfwise.sources import tables as S

# Default moment for rebuilding the users table as it stood in the past.
DEFAULT_AS_OF = datetime(2026, 2, 15, tzinfo=timezone.utc)


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw export line split into its fields."""
    return FO.delimited_scan(S.feed_lines(spark, data_dir))


def drop_marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without their feed's header word (substring rule)."""
    return FO.drop_marker_lines(S.feed_lines(spark, data_dir))


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the users export files."""
    return FD.load_users(S.feed_lines(spark, data_dir))


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the books export files."""
    return FD.load_books(S.feed_lines(spark, data_dir))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the ratings export files."""
    return FD.load_ratings(S.feed_lines(spark, data_dir))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected export data line with its reason."""
    return FD.rejected_lines(S.feed_lines(spark, data_dir))


def export_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, data lines, loaded and rejected lines per feed and export day."""
    return FO.export_daily_counts(S.feed_lines(spark, data_dir))


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: feed, export time, first landing, deliveries and line outcomes."""
    return FO.file_load_report(S.feed_lines(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed after a newer export of their feed."""
    return FO.late_files(S.feed_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once, and whether the copies agree."""
    return FO.redelivered_files(S.feed_lines(spark, data_dir))


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table merged with the users feed."""
    return U.upsert_users(S.users(spark, data_dir), S.feed_lines(spark, data_dir))


def upsert_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The books table merged with the books feed."""
    return U.upsert_books(S.books(spark, data_dir), S.feed_lines(spark, data_dir))


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table merged with the ratings feed."""
    return U.upsert_ratings(S.ratings(spark, data_dir), S.feed_lines(spark, data_dir))


def ratings_with_location_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exported rating with the location its user had at that time."""
    lines = S.feed_lines(spark, data_dir)
    ratings = materialize(FD.load_ratings(lines), "exported-ratings")
    return history.ratings_with_location_as_of(ratings, FD.load_users(lines), S.users(spark, data_dir))


def upsert_ratings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user's rating of a book, with the export that began it."""
    return history.rating_versions(FD.load_ratings(S.rating_exports(spark, data_dir)))


def users_as_of(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The users table as it stood at ``as_of``."""
    return U.users_as_of(S.users(spark, data_dir), S.feed_lines(spark, data_dir), as_of)


# ---------------------------------------------------------------- result SQL
# DuckDB statements over a view named feed_lines, for the queries that need
# no field parsing (parsed queries are checked against a line-by-line parser
# in the tests instead).

DROP_MARKER_LINES_SQL = """
SELECT line_id, feed, line FROM feed_lines
WHERE NOT contains(line, CASE feed WHEN 'books' THEN 'ISBN' ELSE 'User-ID' END)"""

LATE_FILES_SQL = """
WITH f AS (SELECT file_name, min(feed) AS feed, min(exported_at) AS exported_at, min(landed_at) AS landed_at
           FROM feed_lines GROUP BY file_name)
SELECT a.file_name, a.feed, a.exported_at, a.landed_at, count(*) AS n_overtaken
FROM f a JOIN f b ON a.feed = b.feed AND b.exported_at > a.exported_at AND b.landed_at < a.landed_at
GROUP BY a.file_name, a.feed, a.exported_at, a.landed_at"""

REDELIVERED_FILES_SQL = """
WITH d AS (SELECT file_name, min(feed) AS feed, count(DISTINCT landed_at) AS n,
                  min(landed_at) AS first_at, max(landed_at) AS last_at
           FROM feed_lines GROUP BY file_name HAVING count(DISTINCT landed_at) >= 2),
     p AS (SELECT l.file_name, l.line_no, l.line, count(DISTINCT l.landed_at) AS k
           FROM feed_lines l JOIN d ON l.file_name = d.file_name GROUP BY l.file_name, l.line_no, l.line),
     fl AS (SELECT l.file_name, count(*) AS n_lines
            FROM feed_lines l JOIN d ON l.file_name = d.file_name AND l.landed_at = d.first_at
            GROUP BY l.file_name)
SELECT d.file_name, d.feed, d.n AS n_deliveries, d.first_at AS first_landed_at, d.last_at AS last_landed_at,
       fl.n_lines, bool_and(p.k = d.n) AS identical
FROM d JOIN p ON p.file_name = d.file_name JOIN fl ON fl.file_name = d.file_name
GROUP BY d.file_name, d.feed, d.n, d.first_at, d.last_at, fl.n_lines"""
