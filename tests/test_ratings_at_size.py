"""Work on ratings that must not grow faster than the table: repeated joins, and keys held by one task."""

from __future__ import annotations

import pytest

from shelfwise.operators import authors


@pytest.fixture
def stored(spark, scratch_dir):
    """Ratings in one file, one user giving half of them, with users and books."""
    rows = [(f"u{i if i % 2 else 0}", f"b{i}", i % 11) for i in range(4000)]
    spark.createDataFrame(rows, "user_id string, isbn string, book_rating int").coalesce(1).write.parquet(f"{scratch_dir}/ratings")
    users = spark.createDataFrame([("u0", "here", 30), ("u1", "there", 40)], "user_id string, location string, age int")
    books = spark.createDataFrame([(f"b{i}", "A. Writer") for i in range(10)], "isbn string, book_author string")
    return spark.read.parquet(f"{scratch_dir}/ratings"), users, books


def test_author_audience_joins_ratings_only_once(stored):
    rated, users, books = stored
    found = authors.author_audience(rated, books, users)
    assert not set(found.inputFiles()) & set(rated.inputFiles())
    assert [tuple(r) for r in found.collect()] == [("A. Writer", 2, 2, 35.0, "here", 1)]


def _spread_before_counting(df) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.index("Aggregate") < plan.index("RepartitionByExpression")
