"""Accuracy and error tables over (doc_id, label, prediction, correct) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correct_predictions(predictions: DataFrame) -> DataFrame:
    """The rows whose prediction equals the label."""
    return predictions.filter(F.col("prediction") == F.col("label"))


def accuracy(predictions: DataFrame, count_name: str = "n_test") -> DataFrame:
    """One row: documents, correct predictions and their share."""
    return predictions.agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(F.col("correct")).alias("n_correct"),
    ).select(count_name, "n_correct", (F.col("n_correct") / F.col(count_name)).alias("accuracy"))


def class_error_counts(predictions: DataFrame) -> DataFrame:
    """Per true label: documents and wrong predictions."""
    return predictions.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(~F.col("correct")).alias("n_wrong"),
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Documents per (label, prediction) pair that occurs."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def paired_comparison(first: DataFrame, second: DataFrame, first_name: str, second_name: str) -> DataFrame:
    """How two classifiers fare on the same documents (one row).

    ``chi_square`` is McNemar's statistic over the documents that only one of them
    gets right, null if there are none; above 3.84 a difference by chance is less
    likely than 5%.
    """
    both = first.select("doc_id", F.col("correct").alias("a")).join(second.select("doc_id", F.col("correct").alias("b")), "doc_id")
    counts = both.agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.expr("a AND b")).alias("n_both_right"),
        F.count_if(F.expr("a AND NOT b")).alias(f"n_only_{first_name}_right"),
        F.count_if(F.expr("b AND NOT a")).alias(f"n_only_{second_name}_right"),
        F.count_if(F.expr("NOT a AND NOT b")).alias("n_both_wrong"))
    a, b = F.col(f"n_only_{first_name}_right"), F.col(f"n_only_{second_name}_right")
    return counts.withColumn("chi_square", F.try_divide((a - b) * (a - b), a + b))
