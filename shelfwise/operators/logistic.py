"""Logistic regression on the TF-IDF features of ``tfidf_nb``.

With features x, labels s of 1 and -1, weights w and an intercept b, it minimises

    J = mean of ln(1 + exp(-s (w.x + b))) + PENALTY * |w|^2

over the training reviews. J is convex, so its lowest value is unique. The library's
L-BFGS finds it; each step is one pass over the training reviews and moves one
gradient, whose length is bounded by the number of feature buckets.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text as X
from shelfwise.operators import tfidf_nb as TF

PENALTY = 0.05


def bucket_names(reviews: DataFrame) -> DataFrame:
    """doc_id, label, is_positive and the feature bucket of each token, as text."""
    names = F.transform("tokens", lambda token: X.term_bucket(token).cast("string"))
    return TF.hashed_tokens(reviews).select(
        "doc_id", "label", (F.col("label") == 1.0).cast("double").alias("is_positive"), names.alias("buckets"))


def fit(train: DataFrame, penalty: float = PENALTY):
    """The fitted pipeline: bucket counts, their TF-IDF weights, and the regression.

    Only buckets whose weight can differ from 0 become features. Their list is at
    most as long as there are buckets (2^20), so the driver may hold it.
    """
    idf = TF.idf_fit(train).filter("idf > 0").select(F.col("bucket").cast("string")).toPandas()
    counts = CountVectorizerModel.from_vocabulary(sorted(idf["bucket"]) or ["none"], inputCol="buckets", outputCol="tf")
    weights = IDF(inputCol="tf", outputCol="features", minDocFreq=TF.MIN_DOC_FREQ)
    regression = LogisticRegression(labelCol="is_positive", regParam=2 * penalty, standardization=False,
                                    family="binomial", tol=1e-10, maxIter=1000)
    return Pipeline(stages=[counts, weights, regression]).fit(bucket_names(train))


def train_eval(train: DataFrame, test: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row: n_train, n_test, the objective reached, and the test reviews predicted right.

    Without training reviews nothing is predicted, and the last three are null.
    """
    n_train = train.select(F.count(F.lit(1))).scalar()
    if train.isEmpty():
        unknown = [F.lit(None).cast(kind).alias(name) for name, kind in
                   (("objective", "double"), ("n_correct", "bigint"), ("accuracy", "double"))]
        return test.agg(F.lit(0).cast("bigint").alias("n_train"), F.count(F.lit(1)).alias("n_test"), *unknown)
    model = fit(train, penalty)
    objective = float(model.stages[-1].summary.objectiveHistory[-1])
    right = F.col("prediction") == F.col("label")
    return model.transform(bucket_names(test)).agg(
        n_train.alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.lit(objective).alias("objective"), F.count_if(right).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide("n_correct", "n_test"))
