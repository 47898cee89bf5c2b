"""Choosing the word-count model's smoothing by cross-validation.

The training reviews are tokenised and counted once, per fold. The model of a
fold is trained on all others, and its counts are the totals without the fold's
own; so five folds and any number of smoothing values cost one pass over the
texts and one join of the bags of words with the counts.

The model is the textbook one of ``count_nb`` with p(w, c) = (n(w, c) + a) /
(N_c + a V) for a smoothing value a.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import corpus as C
from shelfwise.operators import scoring
from shelfwise.operators.count_nb import STANDARD
from shelfwise.operators.skew import hot_keys, salted_join
from shelfwise.session import materialize

SMOOTHING = (0.1, 0.5, 1.0, 2.0, 5.0)
FOLDS = 5


def _without_fold(counted: DataFrame, keys: list[str], amounts: list[str], folds: int) -> DataFrame:
    """Per key and fold, the amounts of all other folds (keys with none left stay, with 0)."""
    totals = counted.groupBy(*keys).agg(*[F.sum(a).alias(f"all_{a}") for a in amounts])
    every = totals.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    own = counted.select(*keys, "fold", *amounts)
    rest = [(F.col(f"all_{a}") - F.coalesce(F.col(a), F.lit(0))).alias(a) for a in amounts]
    return every.join(own, [*keys, "fold"], "left").select(*keys, "fold", *rest)


def predictions(docs: DataFrame, bags: DataFrame, classes: DataFrame, counts: DataFrame,
                smoothing: tuple[float, ...]) -> DataFrame:
    """(doc_id, label, smoothing, prediction) for every review and smoothing value.

    Everything carries the ``fold`` whose model is meant: docs (doc_id, label),
    bags (doc_id, term, tf), classes (label, n_docs) and counts (label, term, n)
    of the reviews that the fold's model is trained on. A review without known
    words gets the class with the highest prior.
    """
    counts = counts.filter("n > 0")
    sizes = counts.groupBy("fold", "label").agg(F.sum("n").alias("n_tokens"))
    vocabulary = counts.groupBy("fold").agg(F.count_distinct("term").alias("n_terms"))
    docs_of_fold = classes.groupBy("fold").agg(F.sum("n_docs").alias("all_docs"))
    models = materialize(
        classes.filter("n_docs > 0").join(sizes, ["fold", "label"], "left").join(docs_of_fold, "fold")
        .join(vocabulary, "fold", "left").select(
            "fold", F.col("label").alias("label_class"), F.log(F.col("n_docs") / F.col("all_docs")).alias("log_prior"),
            F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), F.coalesce("n_terms", F.lit(0)).alias("n_terms")),
        "fold_models")

    # A known word counts in every class, with n = 0 where it does not occur.
    known = counts.groupBy("fold", "term").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("by_class"))
    hot = materialize(hot_keys(bags, ["fold", "term"]), "hot_terms")
    met = salted_join(bags, known, ["fold", "term"], ["doc_id"], hot)
    in_class = met.join(F.broadcast(models.select("fold", "label_class")), "fold")
    n = F.coalesce(F.col("by_class")[F.col("label_class")], F.lit(0))
    sums = in_class.groupBy("doc_id", "fold", "label_class").agg(
        F.sum("tf").alias("mass"),
        F.array(*[F.sum(F.col("tf") * F.log(n + a)) for a in smoothing]).alias("logs"))

    scored = docs.join(F.broadcast(models), "fold").join(sums, ["doc_id", "fold", "label_class"], "left")
    each = F.posexplode(F.array(*[F.lit(a) for a in smoothing])).alias("at", "smoothing")
    size = F.log(F.greatest(F.col("n_tokens") + F.col("smoothing") * F.col("n_terms"), F.lit(1e-300)))
    words = F.coalesce(F.get("logs", F.col("at")) - F.col("mass") * size, F.lit(0.0))
    scores = scored.select("*", each).select("doc_id", "label", "smoothing", "label_class", (F.col("log_prior") + words).alias("score"))
    best = F.max_by("label_class", F.struct("score", -F.col("label_class")))
    return scores.groupBy("doc_id", "label", "smoothing").agg(best.alias("prediction"))


def _bags(reviews: DataFrame) -> DataFrame:
    return C.document_term_counts(reviews, STANDARD.min_len, STANDARD.max_len)


def smoothing_search(train: DataFrame, test: DataFrame, smoothing: tuple[float, ...] = SMOOTHING,
                     folds: int = FOLDS) -> DataFrame:
    """Per smoothing value, how many training reviews it classifies right while they are
    held out. The best value, the smallest of equals, is ``chosen``, and its row has the
    share of test reviews that a model of all training reviews classifies right.

    A training review's fold is its doc_id modulo ``folds``.
    """
    in_fold = F.pmod("doc_id", F.lit(folds)).cast("int").alias("fold")
    docs = train.select("doc_id", "label", in_fold)
    bags = materialize(_bags(train).select("doc_id", "term", "tf", in_fold), "fold_bags")
    counts = materialize(bags.join(docs.drop("fold"), "doc_id").groupBy("fold", "label", "term").agg(F.sum("tf").alias("n")), "fold_counts")
    classes = docs.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n_docs"))

    held_out = predictions(docs, bags, _without_fold(classes, ["label"], ["n_docs"], folds),
                           _without_fold(counts, ["label", "term"], ["n"], folds), smoothing)
    right = F.col("prediction") == F.col("label")
    found = held_out.groupBy("smoothing").agg(F.count_if(right).alias("n_correct"))
    values = train.sparkSession.createDataFrame([(a,) for a in smoothing], "smoothing double")
    n_reviews = train.select(F.count(F.lit(1))).scalar()
    found = materialize(values.join(found, "smoothing", "left").select(
        "smoothing", n_reviews.alias("n_reviews"), F.coalesce("n_correct", F.lit(0)).alias("n_correct")), "smoothing_search")
    chosen = found.orderBy(F.desc("n_correct"), "smoothing").first()["smoothing"]

    everything = F.lit(0).alias("fold")
    tested = predictions(
        test.select("doc_id", "label", everything), _bags(test).select("doc_id", "term", "tf", everything),
        classes.groupBy("label").agg(F.sum("n_docs").alias("n_docs")).select("*", everything),
        counts.groupBy("label", "term").agg(F.sum("n").alias("n")).select("*", everything), (chosen,))
    share = F.try_divide(F.count_if(right), test.select(F.count(F.lit(1))).scalar())
    accuracy = materialize(tested.agg(share.alias("accuracy")), "test_accuracy")
    is_chosen = F.col("smoothing") == chosen
    return found.select(
        "smoothing", "n_reviews", "n_correct", F.try_divide("n_correct", "n_reviews").alias("accuracy"),
        is_chosen.alias("chosen"), F.when(is_chosen, accuracy.select("accuracy").scalar()).alias("test_accuracy"))
