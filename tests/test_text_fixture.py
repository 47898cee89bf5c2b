"""The classifiers on a ten-review corpus checked by hand: every score,
prediction and accuracy of the three models, plus the edge cases of empty
reviews, ties and tab characters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import corpus as C
from shelfwise.operators import count_nb as NB
from shelfwise.operators import evaluation as E
from shelfwise.operators import tfidf_nb as TF

CORPUS = [
    (1, "train", 1.0, "Fun, fun film."),
    (2, "train", 1.0, "A top-notch fun gem"),
    (3, "train", 1.0, "top gem"),
    (4, "train", 0.0, "Bad film, bad end."),
    (5, "train", 0.0, "so-so dud film"),
    (6, "test", 1.0, "fun gem"),
    (7, "test", 1.0, "The film was top"),
    (8, "test", 0.0, "bad bad dud"),
    (9, "test", 0.0, "zzz"),
    (10, "test", 0.0, ""),
]
SCHEMA = "doc_id long, split string, label double, text string"

# (class 1 score, class 0 score) per test review
PER_CLASS = {6: (-1.710884, -3.758883), 7: (-7.892969, -7.917766), 8: (-6.593686, -2.947953),
             9: (-1.797895, -1.679442), 10: (0.600000, 0.400000)}
STANDARD = {6: (-3.692346, -6.194405), 7: (-4.385493, -5.095793), 8: (-9.010466, -5.943091),
            9: (-0.510826, -0.916291), 10: (-0.510826, -0.916291)}
TFIDF = {6: (-18.395268, -20.065419), 7: (-15.048755, -15.836517), 8: (-0.559616, -0.847298),
         9: (-0.559616, -0.847298), 10: (-0.559616, -0.847298)}


@pytest.fixture(scope="module")
def corpus(spark):
    reviews = spark.createDataFrame(CORPUS, SCHEMA)
    return C.with_split(reviews, "train"), C.with_split(reviews, "test")


def _scores(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.doc_id, {})[r.label_class] = r.score
    return {d: (s[1.0], s[0.0]) for d, s in out.items()}


def _check(actual, expected):
    assert set(actual) == set(expected)
    for doc, (a1, a0) in expected.items():
        assert actual[doc][0] == pytest.approx(a1, abs=1e-6), doc
        assert actual[doc][1] == pytest.approx(a0, abs=1e-6), doc


@pytest.mark.parametrize("profile, expected, accuracy", [
    (NB.PER_CLASS, PER_CLASS, 0.8), (NB.STANDARD, STANDARD, 0.6)])
def test_count_model_scores(corpus, profile, expected, accuracy):
    train, test = corpus
    _check(_scores(NB.scores(train, test, profile)), expected)
    assert E.accuracy(NB.predictions(train, test, profile)).first().accuracy == pytest.approx(accuracy)


def test_per_class_likelihoods_match_hand_counts(corpus):
    train, _ = corpus
    rows = {(r.label, r.term): (r.n, r.p) for r in NB.term_likelihoods_per_class(train).collect()}
    assert rows[(1.0, "fun")] == (3, pytest.approx(4 / 11))
    assert rows[(0.0, "bad")] == (2, pytest.approx(3 / 8))
    assert rows[(1.0, None)] == (0, pytest.approx(1 / 11))
    assert rows[(0.0, None)] == (0, pytest.approx(1 / 8))
    for label in (0.0, 1.0):
        assert sum(p for (lab, _), (_, p) in rows.items() if lab == label) == pytest.approx(1.0)


def test_tfidf_model(corpus):
    train, test = corpus
    model = TF.TfidfModel(train)
    _check(_scores(model.scores(test)), TFIDF)
    assert E.accuracy(model.predictions(test)).first().accuracy == pytest.approx(0.4)
    idf = {r.bucket: r.idf for r in model.idf.collect()}
    assert sorted(round(v, 6) for v in idf.values() if v > 0) == [0.405465, 0.693147, 0.693147, 0.693147]
    priors = {r.label: r.log_prior for r in model.class_stats.collect()}
    assert priors[1.0] == pytest.approx(-0.559616, abs=1e-6)
    assert priors[0.0] == pytest.approx(-0.847298, abs=1e-6)


def test_empty_review_against_one_review_per_class_predicts_lowest_label(spark):
    reviews = spark.createDataFrame(
        [(1, "train", 1.0, "good fun"), (2, "train", 0.0, "poor dud"), (3, "test", 1.0, "")], SCHEMA)
    train, test = C.with_split(reviews, "train"), C.with_split(reviews, "test")
    for profile in (NB.PER_CLASS, NB.STANDARD):
        assert NB.predictions(train, test, profile).first().prediction == 0.0
    assert TF.TfidfModel(train).predictions(test).first().prediction == 0.0


def test_tab_separates_words_only_for_the_whitespace_tokenizer(spark):
    reviews = spark.createDataFrame([(1, "test", 1.0, "fun\tgem")], SCHEMA)
    ws = C.whitespace_tokens(reviews).first().tokens
    sp = C.space_tokens(reviews).first().tokens
    assert ws == ["fun", "gem"]
    assert sp == ["fun\tgem"]


def test_scoring_a_set_under_both_labels_gives_half(corpus, spark):
    train, test = corpus
    docs = test.filter(F.col("text") != "")
    both = docs.withColumn("label", F.lit(1.0)).unionByName(
        docs.withColumn("label", F.lit(0.0)).withColumn("doc_id", F.col("doc_id") + 1000))
    acc = E.accuracy(NB.predictions(train, both, NB.PER_CLASS)).first().accuracy
    assert acc == pytest.approx(0.5)


def test_table_form_matches_library_on_same_buckets(spark, corpus):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF
    from pyspark.ml.linalg import SparseVector, VectorUDT

    train, test = corpus
    width = 1 << 20

    @F.udf(VectorUDT())
    def to_vector(pairs):
        items = sorted((p["bucket"], float(p["tf"])) for p in pairs or [])
        return SparseVector(width, [i for i, _ in items], [v for _, v in items])

    def vectors(docs):
        tf = TF.hashing_tf(docs).groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "tf")).alias("pairs"))
        return docs.select("doc_id", "label").join(tf, "doc_id", "left").select(
            "doc_id", "label", to_vector("pairs").alias("tf"))

    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2).fit(vectors(train))
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(idf.transform(vectors(train)))
    lib = nb.transform(idf.transform(vectors(test))).select("doc_id", "rawPrediction").collect()
    ours = _scores(TF.TfidfModel(train).scores(test))
    for r in lib:
        raw = r.rawPrediction.toArray()
        assert ours[r.doc_id][0] == pytest.approx(raw[1], abs=1e-6)
        assert ours[r.doc_id][1] == pytest.approx(raw[0], abs=1e-6)
