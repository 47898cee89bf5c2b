"""Approximate and sampling operators over ratings and reviews.

Each keeps memory bounded per group: DataSketches HLL sketches for distinct
counts, per-value histograms for quantiles of the (discrete) rating scale and
independent Bernoulli draws for sampling. None of them drops or caps rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ratings import rating_histogram_by_location

# log2 of the number of HLL registers. A sketch starts as an exact list of
# hashed coupons and only turns into registers as it grows, so small groups
# (most books have a handful of raters) are counted exactly, and at 2^12
# registers (about 2.5 KB per group at most) the relative standard error is
# 1.6%, putting the 10% allowed for raters per book above six standard
# errors. Vocabularies are few and large, so they get 2^14 registers (0.8%).
RATERS_LG_K = 12
TERMS_LG_K = 14

# Books that the sketch for the most frequent ones keeps count of.
TRACKED = 10_000


def approx_distinct(col: str, lg_k: int):
    """Estimated number of distinct values of ``col`` in a group (mergeable sketch)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_raters_per_book(ratings: DataFrame, lg_k: int = RATERS_LG_K) -> DataFrame:
    """Exact ratings and estimated distinct raters per isbn, in one pass."""
    return ratings.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        approx_distinct("user_id", lg_k).alias("est_raters"),
    )


def approx_distinct_terms(tokens_by_label: DataFrame, lg_k: int = TERMS_LG_K) -> DataFrame:
    """Estimated distinct terms per label from rows (label, term)."""
    return tokens_by_label.groupBy("label").agg(approx_distinct("term", lg_k).alias("est_terms"))


def rating_quantiles_by_location(ratings: DataFrame, users: DataFrame,
                                 quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of joined ratings per location.

    Ratings take few distinct values, so the per-location histogram of rating
    values is small; a running sum over it, ordered by value, locates the
    element at rank ceil(q * n) exactly. Work and state per location are
    bounded by the number of distinct rating values, not by its ratings.
    """
    hist = rating_histogram_by_location(ratings, users)
    w = Window.partitionBy("location").orderBy("book_rating")
    running = hist.select(
        "location", "book_rating", "n_ratings",
        F.sum("n_ratings").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("n_ratings").over(Window.partitionBy("location")).alias("total"),
    )
    picks = []
    for q in quantiles:
        target = F.greatest(F.ceil(F.col("total") * F.lit(q)), F.lit(1))
        picks.append(
            F.min(F.when(F.col("upto") >= target, F.col("book_rating"))).cast("double")
            .alias(f"p{int(round(q * 100))}")
        )
    return running.groupBy("location").agg(F.first("total").alias("n_ratings"), *picks)


def heavy_hitter_books(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Books holding at least ``min_share`` of all ratings, with approximate counts.

    One pass with a sketch of the most frequent items, which keeps ``TRACKED`` of
    them however many books there are. An estimate is never too low, and too high
    by at most 3.5 / TRACKED of all ratings.
    """
    most = math.ceil(2 / min_share)
    found = ratings.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(isbn, {most}, {TRACKED})").alias("top"))
    each = found.select("total", F.inline("top").alias("isbn", "est_count"))
    return each.filter(F.col("est_count") >= F.col("total") * F.lit(min_share)).select("isbn", "est_count")


def sample_ratings_by_rating(ratings: DataFrame, implicit_fraction: float = 0.01,
                             explicit_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Stratified Bernoulli sample: each row kept independently with its
    stratum's fraction (implicit ratings vs. each explicit value).

    ``ratings`` is read from files. A row's draw is a hash of the seed, its file
    and its place there, so a seed gives the same sample however the files are
    split among tasks.
    """
    fraction = F.when(F.col("book_rating") == 0, F.lit(implicit_fraction)).otherwise(F.lit(explicit_fraction))
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    draw = F.shiftrightunsigned(place, 11) * F.lit(2.0**-53)
    return ratings.filter(draw < fraction).select("user_id", "isbn", "book_rating")
