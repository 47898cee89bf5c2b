"""Hashed TF-IDF features and multinomial Naive Bayes.

Table form: every step is a long table keyed by (doc_id, bucket) or
(label, bucket), so weights can be inspected and joined:

    idf(j)     = ln((m + 1) / (df(j) + 1)) if df(j) >= 2, else 0
    x(d, j)    = tf(d, j) * idf(j)
    S(c, j)    = sum of x(d, j) over training reviews of class c
    theta(c,j) = ln((S(c, j) + 1) / (sum_j S(c, j) + B))
    pi(c)      = ln((m_c + 1) / (m + C))
    score(d,c) = pi(c) + sum_j x(d, j) * theta(c, j)

with m training reviews, m_c of class c, C classes and B = 2^20 buckets.
Smoothing runs over all B buckets, used or not.

Vector form: the same pipeline with pyspark.ml's HashingTF, IDF and
NaiveBayes, whose hash is the library's own (MurmurHash3), so buckets and
collisions differ from the table form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import text as X
from shelfwise.operators import corpus as C
from shelfwise.operators import scoring
from shelfwise.session import materialize

MIN_DOC_FREQ = 2


def hashed_tokens(reviews: DataFrame) -> DataFrame:
    """doc_id, split, label and the tokens_min3 array of each review."""
    return C.space_tokens(reviews).select(
        "doc_id", "split", "label", X.keep_length("tokens", 3).alias("tokens")
    )


def term_buckets(reviews: DataFrame) -> DataFrame:
    """Each distinct token with its bucket and how many distinct tokens share it."""
    toks = hashed_tokens(reviews).select(F.explode("tokens").alias("term")).distinct()
    with_bucket = toks.select("term", X.term_bucket("term").alias("bucket"))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("bucket"))
    return with_bucket.select("term", "bucket", sharing.alias("n_terms_in_bucket"))


def hashing_tf(reviews: DataFrame) -> DataFrame:
    """(doc_id, split, label, bucket, tf): tokens of a review per bucket."""
    toks = hashed_tokens(reviews)
    exploded = toks.select("doc_id", "split", "label", F.explode("tokens").alias("term"))
    bucketed = exploded.select("doc_id", "split", "label", X.term_bucket("term").alias("bucket"))
    return bucketed.groupBy("doc_id", "split", "label", "bucket").agg(F.count(F.lit(1)).alias("tf"))


def idf_fit(train: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """(bucket, df, idf) over the training reviews; idf is 0 below min_doc_freq."""
    m = train.select(F.count(F.lit(1))).scalar()
    df = hashing_tf(train).groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = F.when(F.col("df") >= min_doc_freq, F.log((m + 1) / (F.col("df") + 1))).otherwise(F.lit(0.0))
    return df.select("bucket", "df", idf.alias("idf"))


def tfidf_transform(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """(doc_id, split, label, bucket, weight) with weight = tf * idf (0 without idf).

    The idf table has at most one row per bucket (2^20), a fixed bound, so it
    is broadcast to the term-frequency side instead of shuffling it.
    """
    joined = tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "left")
    return joined.select(
        "doc_id", "split", "label", "bucket",
        (F.col("tf") * F.coalesce(F.col("idf"), F.lit(0.0))).alias("weight"),
    )


class TfidfModel:
    """The table-form model fitted on training reviews.

    Fitting is an action, as with ``Estimator.fit``: the training corpus is
    tokenised once into per-(class, bucket) term-frequency sums and document
    counts, stored in the shared folder. The idf table, the weight sums and
    the class statistics all derive from that table (and from label counts,
    which read no text), so scoring never re-tokenises the training corpus.
    """

    def __init__(self, train: DataFrame, num_buckets: int = X.NUM_BUCKETS,
                 min_doc_freq: int = MIN_DOC_FREQ):
        self.num_buckets = num_buckets
        # one pass over the training corpus: per (label, bucket) the summed
        # term frequency and the number of reviews holding the bucket
        per_class = materialize(hashing_tf(train).groupBy("label", "bucket").agg(
            F.sum("tf").alias("tf_sum"), F.count(F.lit(1)).alias("n_docs_with")), "tfidf_class_buckets")
        m = train.select(F.count(F.lit(1))).scalar()
        df = per_class.groupBy("bucket").agg(F.sum("n_docs_with").alias("df"))
        idf = F.when(F.col("df") >= min_doc_freq, F.log((m + 1) / (F.col("df") + 1))).otherwise(F.lit(0.0))
        self.idf = df.select("bucket", "df", idf.alias("idf"))
        # S(c, j) = sum over c's reviews of tf * idf(j) = idf(j) * summed tf
        self.sparse_weights = per_class.join(F.broadcast(self.idf.select("bucket", "idf")), "bucket").select(
            "label", "bucket", (F.col("tf_sum") * F.col("idf")).alias("s"))
        self.hot_buckets = materialize(scoring.frequent_terms(
            per_class.select(F.col("bucket").alias("term"), F.col("tf_sum").alias("mass"))), "hot_buckets")
        docs = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
        totals = self.sparse_weights.groupBy("label").agg(F.sum("s").alias("total_weight"))
        everything = Window.partitionBy()
        m_all = F.sum("n_docs").over(everything)
        c = F.count(F.lit(1)).over(everything)
        total = F.coalesce(F.col("total_weight"), F.lit(0.0))
        self.class_stats = docs.join(totals, "label", "left").select(
            "label", "n_docs",
            F.log((F.col("n_docs") + 1) / (m_all + c)).alias("log_prior"),
            total.alias("total_weight"),
            (-F.log(total + F.lit(float(num_buckets)))).alias("log_theta_empty"),
        )

    def feature_weights(self) -> DataFrame:
        """(label, bucket, s, theta) for every label and every training bucket."""
        labels = self.class_stats.select(F.col("label").alias("label_class"), "total_weight")
        grid = self.idf.select("bucket", F.explode(scoring.class_array(labels)).alias("c")).select(
            F.col("c.label_class").alias("label"), "bucket", F.col("c.total_weight").alias("total_weight")
        )
        dense = grid.join(self.sparse_weights, ["label", "bucket"], "left")
        s = F.coalesce(F.col("s"), F.lit(0.0))
        theta = F.log((s + 1) / (F.col("total_weight") + F.lit(float(self.num_buckets))))
        return dense.select("label", "bucket", s.alias("s"), theta.alias("theta"))

    def tables(self) -> tuple[DataFrame, DataFrame]:
        """(weights, classes) for the shared scorer: listed buckets carry theta,
        every other bucket the class's empty-bucket log weight."""
        stats = self.class_stats.select(
            F.col("label").alias("label_class"), "total_weight", "log_theta_empty", "log_prior"
        )
        weights = self.sparse_weights.join(
            F.broadcast(stats.select(F.col("label_class").alias("label"), "total_weight")), "label"
        ).select(
            F.col("label").alias("label_class"), F.col("bucket").alias("term"),
            F.log((F.col("s") + 1) / (F.col("total_weight") + F.lit(float(self.num_buckets)))).alias("w"),
        )
        classes = stats.select("label_class", F.col("log_prior").alias("bias"),
                               F.col("log_theta_empty").alias("default_w"))
        return weights, classes

    def scores(self, docs: DataFrame) -> DataFrame:
        """(doc_id, label, label_class, score) for every review in ``docs``."""
        weights = tfidf_transform(hashing_tf(docs), self.idf)
        terms = weights.select("doc_id", F.col("bucket").alias("term"), F.col("weight").alias("tf"))
        w, classes = self.tables()
        return scoring.score_documents(docs.select("doc_id", "label"), terms, w, classes, self.hot_buckets)

    def predictions(self, docs: DataFrame) -> DataFrame:
        return scoring.predict(self.scores(docs))


def library_pipeline_eval(train: DataFrame, test: DataFrame,
                          num_features: int = X.NUM_BUCKETS) -> DataFrame:
    """Vector form with pyspark.ml: HashingTF, IDF(minDocFreq=2) and
    NaiveBayes(smoothing=1), fitted on ``train``, evaluated on ``test``.

    Labels are mapped to class indices 0..C-1 in ascending order and mapped
    back, since the library predicts indices. Returns (n_test, n_correct, accuracy).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, HashingTF

    labels = train.select("label").distinct()
    index = labels.select("label", (F.dense_rank().over(Window.orderBy("label")) - 1).cast("double").alias("class_index"))
    train_x = hashed_tokens(train).join(F.broadcast(index), "label")
    test_x = hashed_tokens(test)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=MIN_DOC_FREQ),
        NaiveBayes(featuresCol="features", labelCol="class_index", smoothing=1.0, modelType="multinomial"),
    ])
    model = pipeline.fit(train_x)
    predicted = model.transform(test_x).select("doc_id", "label", "prediction")
    back = index.select(F.col("class_index").alias("prediction"), F.col("label").alias("predicted_label"))
    mapped = predicted.join(F.broadcast(back), "prediction", "left")
    return mapped.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("predicted_label") == F.col("label")).alias("n_correct"),
    ).select("n_test", "n_correct", (F.col("n_correct") / F.col("n_test")).alias("accuracy"))
