"""Merging export feeds into the dumps: the newest export wins per key.

For every key found in the feed, its current line is the one with the latest
exported_at, then the greatest file_name, then the highest line_no; arrival
order never matters, so a late file cannot overwrite a newer export. The
winner per key is chosen with ``max_by`` in one partially aggregated
group-by, so a key repeated across many files is reduced map-side, and the
dump rows ride in the same aggregation with a lower priority.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources import feeds as FD

VERSION_COLUMNS = ("exported_at", "file_name", "line_no")


def version(priority: int | Column) -> Column:
    """Ordering key of a row: source priority, then the export version."""
    p = F.lit(priority) if isinstance(priority, int) else priority
    return F.struct(p.alias("priority"), *[F.col(c) for c in VERSION_COLUMNS])


def merge_latest(base: DataFrame, feed_rows: DataFrame, key: tuple[str, ...],
                 values: tuple[str, ...]) -> DataFrame:
    """One row per key of ``base`` or ``feed_rows``: feed keys take their
    current feed line's values, other keys keep their (identical) base values.

    ``feed_rows`` carries exported_at, file_name and line_no; ``base`` rows
    have none and lose to any feed row.
    """
    null_version = [F.lit(None).cast(t).alias(c) for c, t in
                    zip(VERSION_COLUMNS, ("timestamp", "string", "int"))]
    base_rows = base.select(*key, *values, *null_version).withColumn("_v", version(0))
    new_rows = feed_rows.select(*key, *values, *VERSION_COLUMNS).withColumn("_v", version(1))
    both = base_rows.unionByName(new_rows)
    merged = both.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("_v")).alias("_row"))
    return merged.select(*key, *[F.col(f"_row.{v}").alias(v) for v in values])


def current_feed_values(feed_rows: DataFrame, key: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """The current line's values (and version) per key of the feed."""
    ver = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    merged = feed_rows.groupBy(*key).agg(F.max_by(F.struct(*values, ver.alias("_ver")), ver).alias("_row"))
    return merged.select(*key, *[F.col(f"_row.{v}").alias(v) for v in values],
                         *[F.col(f"_row._ver.{c}").alias(c) for c in VERSION_COLUMNS])


def upsert_users(users: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """The current users table after merging the users feed."""
    return merge_latest(users, FD.load_users(feed_lines), ("user_id",), ("location", "age"))


def upsert_books(books: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """The current books table after merging the books feed."""
    values = tuple(f for f in FD.BOOKS.fields if f != "isbn")
    return merge_latest(books, FD.load_books(feed_lines), ("isbn",), values)


def merge_ratings(ratings: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Ratings rows whose (user_id, isbn) is not in the feed, unchanged with
    their repeats, plus one row per feed key carrying its current rating."""
    key = ("user_id", "isbn")
    current = current_feed_values(feed_rows, key, ("book_rating",)).select(
        *key, F.col("book_rating").cast("double").alias("book_rating")
    )
    kept = ratings.select(*key, F.col("book_rating").cast("double").alias("book_rating")).join(
        current.select(*key), list(key), "left_anti"
    )
    return kept.unionByName(current)


def upsert_ratings(ratings: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """The ratings table after merging the ratings feed (book_rating double)."""
    return merge_ratings(ratings, FD.load_ratings(feed_lines))


def landed_by(feed_lines: DataFrame, as_of) -> DataFrame:
    """Lines of files whose earliest copy had landed by ``as_of``, that copy only."""
    first = FD.first_copies(feed_lines)
    return first.filter(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))


def users_as_of(users: DataFrame, feed_lines: DataFrame, as_of) -> DataFrame:
    """The users table as it stood at ``as_of``: only files landed by then count."""
    counted = landed_by(feed_lines, as_of)
    return merge_latest(users, FD.load(counted, FD.USERS, dedupe=False), ("user_id",), ("location", "age"))
