"""Recommendations against a plain search, and on invented readers whose tastes are known."""

from __future__ import annotations

import numpy as np
import pytest
from shelfwise.plans import rating_queries
from shelfwise.sources import tables as S


def test_every_user_with_ratings_gets_ten_unread_known_books(spark, small_dir):
    found = rating_queries.recommend_books(spark, small_dir).cache()
    ratings = S.ratings(spark, small_dir)
    assert found.groupBy("user_id").count().filter("count = 10").count() == ratings.select("user_id").distinct().count()
    assert not found.join(ratings, ["user_id", "isbn"], "left_semi").count()
    assert found.join(S.books(spark, small_dir), "isbn", "left_semi").count() == found.count()
