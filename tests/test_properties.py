"""Laws the operators must satisfy, and text functions checked against
Python's own string methods on generated input."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import text as X
from shelfwise.functions.fields import split_fields
from shelfwise.operators import corpus as C
from shelfwise.operators import count_nb as NB
from shelfwise.plans import rating_queries, text_queries
from shelfwise.sources import tables as S
from tests import plain_parser as REF

# letters, accents, punctuation, markup and every whitespace kind the
# tokenizers must handle (dotted capital I is left out: engines lower-case it
# differently)
ALPHABET = list("abcXYZéÀöñ,.-!?<>/;'\"\\0123 ") + ["\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f",
                                                   "\x85", "\xa0", " ", " ", "　", "​"]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _python_norm(s: str) -> str:
    return s.replace(",", " ").replace(".", " ").replace("-", " ").lower()


@SETTINGS
@given(texts)
def test_tokenizers_agree_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id long, text string")
    rows = df.select("doc_id", X.normalize_text("text").alias("n"),
                     X.tokenize_whitespace(X.normalize_text("text")).alias("ws"),
                     X.tokenize_space(X.normalize_text("text")).alias("sp")).collect()
    for r in rows:
        norm = _python_norm(values[r.doc_id])
        assert r.n == norm
        assert r.ws == norm.split()
        assert r.sp == norm.split(" ")
        assert " ".join(r.sp) == r.n


@SETTINGS
@given(st.lists(st.text(alphabet=list('ab;"\\NUL \r'), max_size=30), min_size=1, max_size=25))
def test_split_fields_agrees_with_plain_parser(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i long, line string")
    for r in df.select("i", split_fields(F.col("line")).alias("f")).collect():
        assert r.f == REF.split_line(lines[r.i])


def test_rating_counts_sum_to_total(spark, small_dir):
    total = rating_queries.rating_count(spark, small_dir).first()[0]
    for q in (rating_queries.rating_histogram, rating_queries.ratings_per_user, rating_queries.ratings_per_book):
        assert q(spark, small_dir).agg(F.sum("n_ratings")).first()[0] == total
    ie = rating_queries.implicit_explicit_counts(spark, small_dir).first()
    assert ie.n_implicit + ie.n_explicit == total


def test_location_histogram_sums_to_location_counts(spark, small_dir):
    hist = rating_queries.rating_histogram_by_location(spark, small_dir).groupBy("location").agg(
        F.sum("n_ratings").alias("n"))
    loc = rating_queries.avg_rating_by_location(spark, small_dir)
    assert hist.join(loc, "location").filter(F.col("n") != F.col("n_ratings")).count() == 0
    assert hist.count() == loc.count()


def test_priors_and_likelihoods_sum_to_one(spark, small_dir):
    priors = text_queries.class_priors(spark, small_dir)
    assert priors.agg(F.sum("prior")).first()[0] == pytest.approx(1.0)
    for q in (text_queries.term_likelihoods_standard, text_queries.term_likelihoods_per_class):
        for r in q(spark, small_dir).groupBy("label").agg(F.sum("p").alias("s")).collect():
            assert r.s == pytest.approx(1.0)


def test_laws_of_corpus_tables(spark, small_dir):
    reviews = S.reviews(spark, small_dir)
    sizes = C.whitespace_tokens(reviews).select("doc_id", F.size("tokens").alias("n"))
    tf = C.document_term_counts(reviews).groupBy("doc_id").agg(F.sum("tf").alias("t"))
    assert sizes.filter("n > 0").join(tf, "doc_id").filter("n != t").count() == 0
    assert sizes.filter("n > 0").count() == tf.count()
    occ = C.token_occurrences(reviews).groupBy("doc_id").count()
    assert occ.join(sizes, "doc_id").filter("count != n").count() == 0
    train = C.with_split(reviews, "train")
    vocab = NB.vocabulary(C.class_term_counts(train, 3)).count()
    assert text_queries.term_document_frequency(spark, small_dir).count() == vocab
    stats = text_queries.class_token_stats(spark, small_dir).collect()
    assert {r.n_vocab_min3 for r in stats} == {vocab}
    counts = C.class_term_counts(train, 3).groupBy("label").agg(F.sum("n").alias("n"))
    by_label = {r.label: r.n for r in counts.collect()}
    assert all(by_label.get(r.label, 0) == r.n_tokens_min3 for r in stats)


def test_error_counts_agree_with_accuracy(spark, small_dir):
    acc = text_queries.count_nb_train_eval(spark, small_dir).first()
    errs = text_queries.class_error_counts(spark, small_dir).collect()
    assert sum(r.n_docs for r in errs) == acc.n_test
    assert 1 - sum(r.n_wrong for r in errs) / acc.n_test == pytest.approx(acc.accuracy)
    conf = text_queries.confusion_counts_standard(spark, small_dir).collect()
    std = text_queries.count_nb_standard_train_eval(spark, small_dir).first()
    assert sum(r.n for r in conf if r.label == r.prediction) / sum(r.n for r in conf) == pytest.approx(std.accuracy)
    pred = text_queries.tfidf_nb_predict(spark, small_dir)
    tf = text_queries.tfidf_nb_train_eval(spark, small_dir).first()
    assert pred.agg(F.avg(F.col("correct").cast("double"))).first()[0] == pytest.approx(tf.accuracy)


def test_normalisation_is_idempotent_and_case_blind(spark, small_dir):
    reviews = S.reviews(spark, small_dir)
    once = reviews.select("doc_id", X.normalize_text("text").alias("a"),
                          X.normalize_text(X.normalize_text("text")).alias("b"),
                          X.normalize_text(F.upper("text")).alias("c"))
    assert once.filter("a != b").count() == 0
    assert once.filter("a != c").count() == 0


def test_salted_join_keeps_bag_semantics(spark):
    from shelfwise.operators.skew import salted_join

    # invented rows: key "hot" holds most of the left side and is listed twice on the right
    left = spark.createDataFrame([("hot", i) for i in range(500)] + [("a", 1), ("a", 1), ("b", 2), ("c", 3)],
                                 "k string, v int")
    right = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("a", "z"), ("b", "w"), ("d", "q")],
                                  "k string, r string")
    got = sorted(map(tuple, salted_join(left, right, "k", ["v"])
                     .select("k", "v", "r").collect()))
    expected = sorted(map(tuple, left.join(right, "k").select("k", "v", "r").collect()))
    assert got == expected
    assert len(got) == 1000 + 2 + 1


def test_no_salted_group_far_exceeds_an_average_partition(spark):
    from shelfwise.operators.skew import hot_keys, shuffle_partitions, spread

    # made up: one key with a third of the rows, one with a sixth, the rest spread thin
    rows = spark.range(60_000).select(
        F.expr("CASE WHEN id % 3 = 0 THEN 'most' WHEN id % 6 = 1 THEN 'many' ELSE 'k' || id END").alias("k"),
        F.col("id").alias("v"))
    hot = hot_keys(rows, ["k"])
    assert {r.k: round(r.share, 3) for r in hot.collect()} == {"most": 0.333, "many": 0.167}
    groups = spread(rows, ["k"], ["v"], hot).groupBy("k", "_salt").count()
    average = 60_000 / shuffle_partitions(spark)
    assert groups.agg(F.max("count")).first()[0] < 1.1 * average
