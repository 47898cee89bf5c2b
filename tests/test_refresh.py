"""The nightly refresh: merged tables equal the upserts, a rerun changes
nothing, a stopped run is redone without loading any file twice, and a late
file landing in a later run still loses to a newer export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from shelfwise.operators import upserts as U
from shelfwise.plans import refresh
from shelfwise.sources import tables as S
from tests.conftest import assert_same_rows, rows_of_spark


def _inputs(spark, folder):
    return (S.books(spark, folder), S.users(spark, folder), S.ratings(spark, folder),
            S.feed_lines(spark, folder))


def test_stopped_run_is_redone_and_files_load_once(spark, small_dir, scratch_dir):
    books, users, ratings, feed = _inputs(spark, small_dir)
    wh = os.path.join(scratch_dir, "wh")
    # a run that stopped after staging: its folders exist but it never committed
    feed.limit(10).write.parquet(os.path.join(wh, "staging", "users", "run=stopped"))
    report = rows_of_spark(refresh.run_nightly_refresh(spark, books, users, ratings, feed, wh))
    runs = refresh.committed_runs(spark, wh)
    assert runs and "stopped" not in runs
    loaded = spark.read.parquet(os.path.join(wh, "loaded_files"))
    assert loaded.count() == loaded.select("file_name").distinct().count()
    assert loaded.count() == feed.select("file_name").distinct().count()
    assert report


def test_late_file_in_a_later_run_loses_to_newer_export(spark, small_dir, scratch_dir):
    books, users, ratings, feed = _inputs(spark, small_dir)
    wh = os.path.join(scratch_dir, "wh")
    files = feed.groupBy("file_name").agg(F.min("landed_at").alias("t")).orderBy("t").collect()
    cut = files[len(files) // 2].t
    refresh.run_nightly_refresh(spark, books, users, ratings, feed.filter(F.col("landed_at") < cut), wh)
    refresh.run_nightly_refresh(spark, books, users, ratings, feed, wh)
    assert len(refresh.committed_runs(spark, wh)) == 2
    for table, expected in (("users", U.upsert_users(users, feed)), ("books", U.upsert_books(books, feed)),
                            ("ratings", U.upsert_ratings(ratings, feed))):
        assert_same_rows(rows_of_spark(refresh.read_merged(spark, wh, table)), rows_of_spark(expected))
