"""Tokenised views and word statistics of the labelled review corpus.

A review is one row (doc_id, split, label, text). Normalisation and
tokenisation are column expressions (shelfwise.functions.text); the counting
operators explode tokens and aggregate with Spark's partial (map-side) hash
aggregate, so a review's words are combined inside its own task before any
shuffle. Empty reviews are never lost: they count in priors and document
totals even though they produce no token rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import text as X

TRAIN = "train"
TEST = "test"


def with_split(reviews: DataFrame, split: str) -> DataFrame:
    return reviews.filter(F.col("split") == split)


def normalized(reviews: DataFrame) -> DataFrame:
    """doc_id and norm_text for every review."""
    return reviews.select("doc_id", X.normalize_text("text").alias("norm_text"))


def whitespace_tokens(reviews: DataFrame) -> DataFrame:
    """doc_id, split, label and the whitespace tokens of the normalised text."""
    return reviews.select(
        "doc_id", "split", "label", X.tokenize_whitespace(X.normalize_text("text")).alias("tokens")
    )


def space_tokens(reviews: DataFrame) -> DataFrame:
    """doc_id, split, label and the single-space tokens of the normalised text."""
    return reviews.select(
        "doc_id", "split", "label", X.tokenize_space(X.normalize_text("text")).alias("tokens")
    )


def tokens_len3(reviews: DataFrame) -> DataFrame:
    """Whitespace tokens of exactly three code points (order and repeats kept)."""
    return whitespace_tokens(reviews).select("doc_id", X.keep_length("tokens", 3, 3).alias("tokens"))


def tokens_min3(reviews: DataFrame) -> DataFrame:
    """Single-space tokens of at least three code points (order and repeats kept)."""
    return space_tokens(reviews).select("doc_id", X.keep_length("tokens", 3).alias("tokens"))


def token_occurrences(reviews: DataFrame) -> DataFrame:
    """One row per whitespace token occurrence with its 0-based position."""
    toks = whitespace_tokens(reviews)
    return toks.select("doc_id", F.posexplode("tokens").alias("pos", "token")).select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "token"
    )


def document_term_counts(reviews: DataFrame, min_len: int = 1, max_len: int | None = None) -> DataFrame:
    """Bag of words per review: (doc_id, term, tf)."""
    toks = reviews.select("doc_id", X.tokenize_whitespace(X.normalize_text("text")).alias("tokens"))
    tokens = F.col("tokens") if (min_len <= 1 and max_len is None) else X.keep_length("tokens", min_len, max_len)
    exploded = toks.select("doc_id", F.explode(tokens).alias("term"))
    return exploded.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def class_term_counts(train: DataFrame, min_len: int = 3, max_len: int | None = None) -> DataFrame:
    """Occurrences n of each kept word in each label's training reviews."""
    toks = whitespace_tokens(train)
    exploded = toks.select("label", F.explode(X.keep_length("tokens", min_len, max_len)).alias("term"))
    return exploded.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))


def class_priors(train: DataFrame) -> DataFrame:
    """Training reviews per label with prior, log prior and smoothed log prior.

    The grouped table has one row per label, so the totals over it are taken
    with an unpartitioned window over those few rows.
    """
    per_label = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    everything = Window.partitionBy()
    m = F.sum("n_docs").over(everything)
    c = F.count(F.lit(1)).over(everything)
    prior = F.col("n_docs") / m
    return per_label.select(
        "label", "n_docs",
        prior.alias("prior"),
        F.log(prior).alias("log_prior"),
        F.log((F.col("n_docs") + 1) / (m + c)).alias("smoothed_log_prior"),
    )


def class_token_stats(train: DataFrame) -> DataFrame:
    """Per label: kept tokens and distinct words under the exactly-3 and the
    at-least-3 rules, plus the shared at-least-3 vocabulary size."""
    counts = class_term_counts(train, 3)
    len3 = F.length("term") == 3
    stats = counts.groupBy("label").agg(
        F.sum(F.when(len3, F.col("n")).otherwise(0)).alias("n_tokens_len3"),
        F.count_if(len3).alias("n_terms_len3"),
        F.sum("n").alias("n_tokens_min3"),
        F.count(F.lit(1)).alias("n_terms_min3"),
    )
    vocab = counts.select(F.count_distinct("term")).scalar()
    labels = train.select("label").distinct()
    joined = labels.join(stats, "label", "left")
    return joined.select(
        "label",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_tokens_len3", "n_terms_len3", "n_tokens_min3", "n_terms_min3")],
        vocab.cast("bigint").alias("n_vocab_min3"),
    )


def class_top_terms(train: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words of each label (ties by term, code-point order).

    ``row_number() <= k`` over a window is planned with a per-partition group
    limit before the shuffle, so each label moves at most k rows per partition.
    """
    counts = class_term_counts(train, 3)
    w = Window.partitionBy("label").orderBy(F.desc("n"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("label", "rank", "term", "n")


def term_document_frequency(train: DataFrame) -> DataFrame:
    """For each training word (at least 3 code points): documents holding it and total occurrences."""
    bags = document_term_counts(train, 3)
    return bags.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum("tf").alias("cf"),
    )


def corpus_class_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per (split, label), empty ones counted apart, with the share of the split."""
    empty = F.size(X.tokenize_whitespace(F.translate(F.coalesce(F.col("text"), F.lit("")), ",.-", "   "))) == 0
    grouped = reviews.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(empty).alias("n_empty"),
    )
    in_split = F.sum("n_reviews").over(Window.partitionBy("split"))
    return grouped.select("split", "label", "n_reviews", "n_empty", (F.col("n_reviews") / in_split).alias("share"))
