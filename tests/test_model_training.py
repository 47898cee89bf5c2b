"""The trained models against plain arithmetic on small invented reviews and on
the small tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from shelfwise.operators import corpus as C
from shelfwise.operators import logistic, model_search
from shelfwise.operators import tfidf_nb as TF
from shelfwise.plans import text_queries
from shelfwise.sources import tables as S

REVIEW = "doc_id long, split string, label double, text string"


def plain_right(train: list, test: list, a: float) -> int:
    """Test reviews classified right by the textbook model with smoothing a."""
    counts, docs = {}, Counter(label for _, label, _ in train)
    for _, label, words in train:
        counts.setdefault(label, Counter()).update(words)
    vocabulary = set().union(*counts.values())
    right = 0
    for _, label, words in test:
        def score(c):
            size = counts[c].total() + a * len(vocabulary)
            known = (w for w in words if w in vocabulary)
            return math.log(docs[c] / len(train)) + sum(math.log((counts[c][w] + a) / size) for w in known)
        right += max(docs, key=lambda c: (round(score(c), 9), -c)) == label
    return right


def test_smoothing_search_matches_plain_cross_validation(spark, small_dir):
    tokens = {r.doc_id: [t for t in r.tokens if len(t) >= 3] for r in C.whitespace_tokens(S.reviews(spark, small_dir)).collect()}
    rows = [(r.doc_id, r.label, tokens[r.doc_id], r.split) for r in S.reviews(spark, small_dir).collect()]
    train = [r[:3] for r in rows if r[3] == "train"]
    test = [r[:3] for r in rows if r[3] == "test"]
    found = {r.smoothing: r for r in text_queries.count_nb_smoothing_search(spark, small_dir).collect()}
    assert sorted(found) == [0.1, 0.5, 1.0, 2.0, 5.0]
    for a, row in found.items():
        right = sum(plain_right([r for r in train if r[0] % 5 != k], [r for r in train if r[0] % 5 == k], a) for k in range(5))
        assert (row.n_reviews, row.n_correct, row.accuracy) == (len(train), right, right / len(train)), a
    best = min(found, key=lambda a: (-found[a].n_correct, a))
    assert [a for a, row in found.items() if row.chosen] == [best]
    assert {a for a, row in found.items() if row.test_accuracy is not None} == {best}
    assert math.isclose(found[best].test_accuracy, plain_right(train, test, best) / len(test))


def test_smoothing_search_without_reviews(spark):
    none = spark.createDataFrame([], REVIEW)
    rows = model_search.smoothing_search(none, none).collect()
    assert [(r.n_reviews, r.n_correct, r.accuracy, r.test_accuracy) for r in rows] == [(0, 0, None, None)] * 5


def test_logistic_regression_reaches_the_lowest_objective(spark, small_dir):
    reviews = S.reviews(spark, small_dir)
    train, test = C.with_split(reviews, C.TRAIN), C.with_split(reviews, C.TEST)
    weights = TF.tfidf_transform(TF.hashing_tf(reviews), TF.idf_fit(train)).toPandas()
    docs = reviews.select("doc_id", "split", "label").toPandas()
    columns = {b: k for k, b in enumerate(sorted(set(weights["bucket"])))}
    at = {d: k for k, d in enumerate(docs["doc_id"])}
    x = np.zeros((len(docs), len(columns)))
    x[weights["doc_id"].map(at), weights["bucket"].map(columns)] = weights["weight"]
    learns = (docs["split"] == "train").to_numpy()
    sign = np.where(docs["label"] == 1.0, 1.0, -1.0)

    model = logistic.fit(train)
    vocabulary, regression = model.stages[0].vocabulary, model.stages[-1]
    w = np.zeros(len(columns))
    w[[columns[int(b)] for b in vocabulary]] = regression.coefficients.toArray()
    margin = x @ w + regression.intercept
    loss = np.logaddexp(0, -(sign * margin)[learns]).mean() + 0.05 * (w @ w)
    slope = -(sign / (1 + np.exp(sign * margin)))[learns] / learns.sum()
    gradient = x[learns].T @ slope + 0.1 * w
    row = text_queries.logistic_train_eval(spark, small_dir).first()
    assert math.isclose(row.objective, loss, rel_tol=1e-6)
    # J is at least 0.1-strongly convex in w, so this bounds the distance to its lowest value.
    assert abs(slope.sum()) < 1e-4 and gradient @ gradient / 0.2 < 0.001 * loss
    right = ((margin > 0) == (docs["label"] == 1.0))[~learns].sum()
    assert (row.n_train, row.n_test) == (learns.sum(), (~learns).sum()) and abs(row.n_correct - right) <= 1
    assert row.accuracy == row.n_correct / row.n_test > 0.5


def test_logistic_regression_without_training_reviews(spark):
    none = spark.createDataFrame([], REVIEW)
    one = spark.createDataFrame([(1, "test", 1.0, "some words")], REVIEW)
    assert tuple(logistic.train_eval(none, one).first()) == (0, 1, None, None, None)


def test_vector_form_agrees_with_the_table_form(spark, small_dir):
    tables = text_queries.tfidf_nb_train_eval(spark, small_dir).first()
    vectors = text_queries.tfidf_nb_library_eval(spark, small_dir).first()
    assert vectors.n_test == tables.n_test
    assert abs(vectors.n_correct - tables.n_correct) <= max(3, 0.05 * tables.n_test)
    assert vectors.accuracy == vectors.n_correct / vectors.n_test
