"""Spellings of authors and explained classifications, worked out by hand on
invented rows, and laws on the small tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfwise.operators import authors, count_nb
from shelfwise.plans import text_queries


def test_spellings_of_an_author_come_together(spark):
    names = ["Jane Smith", "jane  smith ", "Jane Smith", "J. Smith", "Ann Lee", "Amy Lee", "A. Lee", "a.  lee", "", " ", "X. Only", "Plato"]
    books = spark.createDataFrame([(str(i), name) for i, name in enumerate(names)] + [("3", "J. Smith")], "isbn string, book_author string")
    ratings = spark.createDataFrame([("u", "0"), ("u", "3"), ("v", "3"), ("u", "11"), ("u", "unknown")], "user_id string, isbn string")
    found = authors.author_reconciliation(ratings, books)
    assert found.columns == ["author", "spellings", "n_books", "n_ratings"]
    assert {tuple(r.spellings): (r.author, r.n_books, r.n_ratings) for r in found.collect()} == {
        ("Jane Smith", "J. Smith", "jane  smith "): ("Jane Smith", 4, 5),  # book 3 is listed twice
        ("Ann Lee",): ("Ann Lee", 1, 0), ("Amy Lee",): ("Amy Lee", 1, 0), ("A. Lee", "a.  lee"): ("A. Lee", 2, 0),
        ("", " "): ("", 2, 0), ("X. Only",): ("X. Only", 1, 0), ("Plato",): ("Plato", 1, 1),
    }


def test_words_that_explain_a_prediction(spark):
    schema = "doc_id long, split string, label double, text string"
    train = spark.createDataFrame([(1, "train", 1.0, "good good book"), (2, "train", 0.0, "bad book")], schema)
    test = spark.createDataFrame([(3, "test", 0.0, "good book good unknown"), (4, "test", 0.0, ""), (5, "test", 1.0, "bad good bad bad")], schema)
    found = {(r.doc_id, r.rank): tuple(r)[2:] for r in count_nb.explanations(train, test).collect()}
    # three words known; three tokens in class 1 and two in class 0
    good, book, bad = math.log(3 / 6) - math.log(1 / 5), math.log(2 / 6) - math.log(2 / 5), math.log(2 / 5) - math.log(1 / 6)
    assert book < 0 and found == {(3, 1): (1.0, "good", 2, round(2 * good, 9)), (5, 1): (0.0, "bad", 3, round(3 * bad, 9))}


def test_explanations_name_the_prediction(spark, small_dir):
    found = text_queries.review_explanations(spark, small_dir)
    predicted = text_queries.count_nb_predict_standard(spark, small_dir).select("doc_id", F.col("prediction").alias("expected"))
    joined = found.join(predicted, "doc_id").cache()
    assert joined.count() > 100 and not joined.filter("prediction <> expected OR contribution <= 0 OR rank > 5").count()


def test_classifiers_are_compared_on_the_same_reviews(spark, small_dir):
    row = text_queries.classifier_comparison(spark, small_dir).first()
    a, b = row.n_only_count_right, row.n_only_tfidf_right
    assert row.n_both_right + a == text_queries.count_nb_standard_train_eval(spark, small_dir).first().n_correct
    assert row.n_both_right + b == text_queries.tfidf_nb_train_eval(spark, small_dir).first().n_correct
    assert row.n_test == row.n_both_right + a + b + row.n_both_wrong
    assert row.chi_square == ((a - b) ** 2 / (a + b) if a + b else None)
