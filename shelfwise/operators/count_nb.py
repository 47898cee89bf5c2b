"""Multinomial Naive Bayes on word counts, in two profiles.

``per_class`` keeps the legacy word-count arithmetic: training keeps tokens
of exactly three code points, each class smooths with its own vocabulary
(p = (n + 1) / (N_c + V_c + 1)), every token of a test review is scored (an
unseen one with n = 0), and the raw prior P_c, not its log, is added.

``standard`` is the textbook model (Manning, Raghavan and Schuetze, ch. 13):
tokens of at least three code points, one vocabulary V shared by all classes
(p = (n + 1) / (N_c + V)), only vocabulary tokens are scored and the prior
enters as ln P_c.

The model is held as tables (one row per class and term, one per class),
never as driver-side dictionaries, and scoring is a join (see scoring.py).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import corpus as C
from shelfwise.operators import scoring
from shelfwise.operators.skew import salted_join
from shelfwise.session import list_names, materialize, write_marker


@dataclass(frozen=True)
class Profile:
    name: str
    min_len: int
    max_len: int | None


PER_CLASS = Profile("per_class", 3, 3)
STANDARD = Profile("standard", 3, None)
PROFILES = {p.name: p for p in (PER_CLASS, STANDARD)}


def class_totals(train: DataFrame, counts: DataFrame) -> DataFrame:
    """Per training label: documents, kept tokens N_c and distinct words V_c.

    Labels whose reviews keep no token get N_c = V_c = 0.
    """
    docs = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    totals = counts.groupBy("label").agg(F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms"))
    return docs.join(totals, "label", "left").select(
        "label", "n_docs",
        F.coalesce(F.col("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.coalesce(F.col("n_terms"), F.lit(0)).alias("n_terms"),
    )


def _per_class_likelihoods(train: DataFrame, counts: DataFrame) -> DataFrame:
    totals = class_totals(train, counts)
    denom = F.col("n_tokens") + F.col("n_terms") + 1
    seen = counts.join(F.broadcast(totals), "label").select(
        "label", "term", "n", ((F.col("n") + 1) / denom).alias("p")
    )
    unseen = totals.select(
        "label", F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("n"),
        (F.lit(1.0) / denom).alias("p"),
    )
    return seen.unionByName(unseen).withColumn("log_p", F.log("p"))


def term_likelihoods_per_class(train: DataFrame) -> DataFrame:
    """(label, term, n, p, log_p) for every counted 3-character word of each
    label, plus one row per label with term null holding the unseen-word
    probability 1 / (N_c + V_c + 1)."""
    return _per_class_likelihoods(train, C.class_term_counts(train, PER_CLASS.min_len, PER_CLASS.max_len))


def vocabulary(counts: DataFrame) -> DataFrame:
    """Distinct training terms."""
    return counts.select("term").distinct()


def _standard_likelihoods(train: DataFrame, counts: DataFrame) -> DataFrame:
    totals = class_totals(train, counts)
    vocab_size = vocabulary(counts).select(F.count(F.lit(1))).scalar()
    labels = totals.select(F.col("label").alias("label_class"), "n_tokens")
    grid = vocabulary(counts).select(
        "term", F.explode(scoring.class_array(labels)).alias("c")
    ).select(F.col("c.label_class").alias("label"), "term", F.col("c.n_tokens").alias("n_tokens"))
    dense = grid.join(counts, ["label", "term"], "left").select(
        "label", "term",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        ((F.coalesce(F.col("n"), F.lit(0)) + 1) / (F.col("n_tokens") + vocab_size)).alias("p"),
    )
    return dense.withColumn("log_p", F.log("p"))


def term_likelihoods_standard(train: DataFrame) -> DataFrame:
    """(label, term, n, p, log_p) for every training label and every term of
    the shared vocabulary, terms absent from a label included with n = 0."""
    return _standard_likelihoods(train, C.class_term_counts(train, STANDARD.min_len, STANDARD.max_len))


def _likelihoods(train: DataFrame, counts: DataFrame, profile: Profile) -> DataFrame:
    if profile is PER_CLASS:
        return _per_class_likelihoods(train, counts)
    return _standard_likelihoods(train, counts)


def term_likelihoods(train: DataFrame, profile: Profile) -> DataFrame:
    return _likelihoods(train, C.class_term_counts(train, profile.min_len, profile.max_len), profile)


def _tables(likelihoods: DataFrame, priors: DataFrame, profile: Profile) -> tuple[DataFrame, DataFrame]:
    weights = likelihoods.filter(F.col("term").isNotNull()).select(
        F.col("label").alias("label_class"), "term", F.col("log_p").alias("w")
    )
    if profile is PER_CLASS:
        unseen = likelihoods.filter(F.col("term").isNull()).select("label", F.col("log_p").alias("default_w"))
        classes = priors.join(unseen, "label").select(
            F.col("label").alias("label_class"), F.col("prior").alias("bias"), "default_w"
        )
    else:
        classes = priors.select(
            F.col("label").alias("label_class"), F.col("log_prior").alias("bias"),
            F.lit(0.0).alias("default_w"),
        )
    return weights, classes


def model_tables(train: DataFrame, profile: Profile) -> tuple[DataFrame, DataFrame]:
    """The scorer's (weights, classes) tables for a profile.

    per_class: w = log_p, default_w = log of the unseen probability, bias = P_c.
    standard: w = log_p over the vocabulary, default_w = 0, bias = ln P_c.
    """
    return _tables(term_likelihoods(train, profile), C.class_priors(train), profile)


def scoring_inputs(docs: DataFrame, profile: Profile) -> tuple[DataFrame, DataFrame]:
    """(docs, doc_terms) for the reviews to score.

    per_class scores every whitespace token (unlisted ones at the unseen
    probability); standard only scores tokens of at least three code points,
    since shorter ones cannot be in its vocabulary.
    """
    min_len = 1 if profile is PER_CLASS else STANDARD.min_len
    bags = C.document_term_counts(docs, min_len).select("doc_id", "term", "tf")
    return docs.select("doc_id", "label"), bags


def score_with_tables(docs: DataFrame, weights: DataFrame, classes: DataFrame,
                      profile: Profile, hot_terms: DataFrame | None = None) -> DataFrame:
    """Scores (doc_id, label, label_class, score) from model tables."""
    ids, bags = scoring_inputs(docs, profile)
    return scoring.score_documents(ids, bags, weights, classes, hot_terms, use_default=profile is PER_CLASS)


def hot_terms(counts: DataFrame) -> DataFrame:
    """The model's most frequent training terms, stored (fewer than shuffle partitions)."""
    return materialize(scoring.frequent_terms(counts.select("term", F.col("n").alias("mass"))), "hot_terms")


def fit(train: DataFrame, profile: Profile) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train the model (an action, like ``Estimator.fit``).

    The training corpus is tokenised once, into the (label, term, n) counts,
    which are stored in the shared folder. The weights and the class table
    derive from those counts and from label counts (which read no text), so
    scoring never tokenises the training corpus again. Returns the weights,
    the class table and the model's most frequent terms (used to salt the
    scoring join).
    """
    counts = materialize(C.class_term_counts(train, profile.min_len, profile.max_len), "class_term_counts")
    weights, classes = _tables(_likelihoods(train, counts, profile), C.class_priors(train), profile)
    return weights, classes, hot_terms(counts)


def scores(train: DataFrame, test: DataFrame, profile: Profile) -> DataFrame:
    """Train on ``train`` and score every review of ``test`` under every class."""
    weights, classes, frequent = fit(train, profile)
    return score_with_tables(test, weights, classes, profile, frequent)


def predictions(train: DataFrame, test: DataFrame, profile: Profile) -> DataFrame:
    """(doc_id, label, prediction, correct) for every review of ``test``."""
    return scoring.predict(scores(train, test, profile))


def explanations(train: DataFrame, test: DataFrame, k: int = 5) -> DataFrame:
    """The k words that push each review most towards its predicted class.

    The rival is the best class apart from the prediction. A word pushes by its
    count times the difference of its log probabilities in the two classes, rounded
    to 9 decimals; ties go to the smaller term. Uses the ``standard`` profile.
    """
    weights, classes, frequent = fit(train, STANDARD)
    scored = score_with_tables(test, weights, classes, STANDARD, frequent)
    order = F.struct((-F.col("score")).alias("order"), "label_class")
    best = scored.groupBy("doc_id").agg(F.slice(F.array_sort(F.collect_list(order)), 1, 2).alias("best")).filter("size(best) = 2")
    chosen = best.select("doc_id", F.expr("best[0].label_class").alias("prediction"), F.expr("best[1].label_class").alias("rival"))
    by_class = weights.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("label_class", "w"))).alias("by_class"))
    _, bags = scoring_inputs(test, STANDARD)
    known = salted_join(bags, by_class, "term", ["doc_id"], frequent).join(chosen, "doc_id")
    push = F.col("tf") * (F.col("by_class")[F.col("prediction")] - F.col("by_class")[F.col("rival")])
    pushing = known.withColumn("contribution", F.round(push, 9)).filter("contribution > 0")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("contribution"), "term"))
    return pushing.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "doc_id", "rank", "prediction", "term", "tf", "contribution")


# ---------------------------------------------------------------- stored model

MODEL_TERMS = "terms"
MODEL_CLASSES = "classes"
MODEL_HOT_TERMS = "hot_terms"
MODEL_PRIORS = "class_priors"


def save_model(train: DataFrame, path: str, profile: Profile = STANDARD) -> None:
    """Train once and store the model as Parquet tables under ``path``
    (a new folder): ``terms`` (label, term, n, p, log_p), ``classes``
    (label_class, bias, default_w, profile), ``class_priors`` (reviews and
    priors per label) and ``hot_terms`` (the most frequent training terms,
    which scoring salts)."""
    counts = materialize(C.class_term_counts(train, profile.min_len, profile.max_len), "class_term_counts")
    weights_source = _likelihoods(train, counts, profile)
    C.class_priors(train).write.parquet(f"{path}/{MODEL_PRIORS}")
    priors = train.sparkSession.read.parquet(f"{path}/{MODEL_PRIORS}")
    _, classes = _tables(weights_source, priors, profile)
    weights_source.write.parquet(f"{path}/{MODEL_TERMS}")
    classes.withColumn("profile", F.lit(profile.name)).write.parquet(f"{path}/{MODEL_CLASSES}")
    scoring.frequent_terms(counts.select("term", F.col("n").alias("mass"))).write.parquet(
        f"{path}/{MODEL_HOT_TERMS}")


def stored_model(train: DataFrame, folder: str, profile: Profile = STANDARD) -> str:
    """The path of the model published under ``folder``; trains one on ``train``
    only where none is there yet."""
    spark = train.sparkSession
    published = list_names(spark, f"{folder}/_commits")
    if published:
        return f"{folder}/{published[0]}"
    name = uuid.uuid4().hex[:12]
    save_model(train, f"{folder}/{name}", profile)
    write_marker(spark, f"{folder}/_commits/{name}")
    return f"{folder}/{name}"


def load_model(spark, path: str) -> tuple[DataFrame, DataFrame, Profile]:
    """(weights, classes, profile) read back from a stored model."""
    classes = spark.read.parquet(f"{path}/{MODEL_CLASSES}")
    name = classes.select("profile").first()[0]
    terms = spark.read.parquet(f"{path}/{MODEL_TERMS}")
    weights = terms.filter(F.col("term").isNotNull()).select(
        F.col("label").alias("label_class"), "term", F.col("log_p").alias("w")
    )
    return weights, classes.drop("profile"), PROFILES[name]


def load_hot_terms(spark, path: str) -> DataFrame:
    """The stored model's most frequent terms."""
    return spark.read.parquet(f"{path}/{MODEL_HOT_TERMS}")


def score_stored(spark, path: str, docs: DataFrame) -> DataFrame:
    """Scores of ``docs`` from a stored model alone, with the prediction
    repeated on every class row of a review."""
    weights, classes, profile = load_model(spark, path)
    scored = score_with_tables(docs, weights, classes, profile, load_hot_terms(spark, path))
    best = scoring.predict(scored).select("doc_id", "prediction")
    return scored.join(best, "doc_id").select("doc_id", "label_class", "score", "prediction")
