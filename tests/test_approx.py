"""Approximate and sampling operators stay inside their stated error over
the whole ratings and reviews tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfwise.functions import text as X
from shelfwise.operators import approx as A
from shelfwise.plans import rating_queries, text_queries
from shelfwise.sources import tables as S


def test_distinct_raters_within_ten_percent(spark, small_dir):
    ratings = S.ratings(spark, small_dir)
    exact = ratings.groupBy("isbn").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d"))
    est = A.approx_distinct_raters_per_book(ratings)
    joined = est.join(exact, "isbn", "full_outer").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert r.n_ratings == r.n
        assert abs(r.est_raters - r.d) <= 0.1 * r.d


def test_distinct_terms_within_five_percent(spark, small_dir):
    est = {r.label: r for r in text_queries.approx_distinct_terms_per_class(spark, small_dir).collect()}
    exact = {r.label: r for r in text_queries.class_token_stats(spark, small_dir).collect()}
    for label, r in exact.items():
        assert abs(est[label].est_terms - r.n_terms_min3) <= 0.05 * r.n_terms_min3


def test_heavy_hitters(spark, tiny_dir):
    ratings = S.ratings(spark, tiny_dir)
    counts = {r.isbn: r.n for r in ratings.groupBy("isbn").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.isbn: r.est_count for r in rating_queries.approx_top_books(spark, tiny_dir).collect()}
    for isbn, n in counts.items():
        if n >= 0.01 * total:
            assert isbn in got
        if n < 0.005 * total:
            assert isbn not in got
    for isbn, est in got.items():
        assert abs(est - counts[isbn]) <= 0.001 * total


def test_stratified_sample_sizes_and_repeatability(spark, small_dir):
    ratings = S.ratings(spark, small_dir)
    sample = A.sample_ratings_by_rating(ratings, seed=7)
    strata = {r.book_rating: r.n for r in ratings.groupBy("book_rating").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.book_rating: r.n for r in sample.groupBy("book_rating").agg(F.count(F.lit(1)).alias("n")).collect()}
    for value, n in strata.items():
        p = 0.01 if value == 0 else 0.1
        assert abs(kept.get(value, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    again = A.sample_ratings_by_rating(ratings, seed=7)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    assert sample.exceptAll(ratings).count() == 0


def test_hash_bucket_is_md5_prefix(spark):
    import hashlib

    terms = ["film", "fun", "notch", "köln", "a\tb"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.term: r.b for r in df.select("term", X.term_bucket("term").alias("b")).collect()}
    for t in terms:
        assert got[t] == int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % (1 << 20)


def test_sample_does_not_depend_on_how_files_are_split(spark, small_dir):
    found = []
    for size in ("128m", "64k"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(tuple, A.sample_ratings_by_rating(S.ratings(spark, small_dir), seed=7).collect())))
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and found[0]


def test_heavy_hitters_of_many_books_and_of_none(spark):
    # made up: 200,000 books read once, and two read by far more readers
    ratings = spark.range(300_000).select(
        F.expr("CASE WHEN id < 200000 THEN 'b' || id WHEN id < 290000 THEN 'most' ELSE 'many' END").alias("isbn"))
    found = {r.isbn: r.est_count for r in A.heavy_hitter_books(ratings).collect()}
    assert set(found) == {"most", "many"}
    assert 90_000 <= found["most"] <= 90_300 and 10_000 <= found["many"] <= 10_300
    assert not A.heavy_hitter_books(ratings.limit(0)).collect()
