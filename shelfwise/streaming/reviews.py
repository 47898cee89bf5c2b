"""Word-count model statistics and review scoring over streamed reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import text as X
from shelfwise.operators import corpus as C
from shelfwise.operators import count_nb as NB
from shelfwise.operators import scoring
from shelfwise.session import job_dir
from shelfwise.sources import tables as S
from shelfwise.streaming.sinks import SinkTable, read_stream, run_until_drained

TERM_STATS_SCHEMA = T.StructType([
    T.StructField("label", T.DoubleType()),
    T.StructField("term", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_docs", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("correct", T.BooleanType()),
])


def term_stats_table(out_dir: str) -> SinkTable:
    return SinkTable(f"{out_dir}/class_term_stats", TERM_STATS_SCHEMA, ("label", "term"))


def predictions_table(out_dir: str) -> SinkTable:
    return SinkTable(f"{out_dir}/predictions", PREDICTIONS_SCHEMA, ("doc_id",))


def run_class_term_counts(spark: SparkSession, reviews_path: str, out_dir: str,
                          min_len: int = 3, max_len: int | None = None,
                          max_files_per_trigger: int | None = None) -> None:
    """Keep n per (label, term) and, on the (label, null) row, documents and
    kept tokens per label, in one stateful aggregation over training reviews."""
    stream = read_stream(spark, reviews_path, S.REVIEWS_SCHEMA, max_files_per_trigger)
    train = stream.filter(F.col("split") == C.TRAIN)
    kept = train.select("label", X.keep_length(X.tokenize_whitespace(X.normalize_text("text")),
                                               min_len, max_len).alias("tokens"))
    term_rows = kept.select("label", F.explode("tokens").alias("term"),
                            F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("n_docs"),
                            F.lit(0).cast("long").alias("n_tokens"))
    class_rows = kept.select("label", F.lit(None).cast("string").alias("term"),
                             F.lit(0).cast("long").alias("n"), F.lit(1).cast("long").alias("n_docs"),
                             F.size("tokens").cast("long").alias("n_tokens"))
    stats = term_rows.unionByName(class_rows).groupBy("label", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    run_until_drained(stats, term_stats_table(out_dir).append, f"{out_dir}/_checkpoint", "update")


def current_class_term_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(label, term, n) as of the last batch."""
    latest = term_stats_table(out_dir).current(spark)
    return latest.filter(F.col("term").isNotNull()).select("label", "term", "n")


def current_class_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """(label, n_docs, n_tokens) as of the last batch."""
    latest = term_stats_table(out_dir).current(spark)
    return latest.filter(F.col("term").isNull()).select("label", "n_docs", "n_tokens")


def run_review_scoring(spark: SparkSession, train: DataFrame, reviews_path: str, out_dir: str,
                       profile: NB.Profile = NB.STANDARD,
                       max_files_per_trigger: int | None = None) -> None:
    """Train and store the model, then score streamed test reviews from the
    stored tables; each micro-batch appends its predictions. On a restart the
    stored model is reused, so the model never changes during the stream."""
    model_dir = NB.stored_model(train, f"{out_dir}/model", profile)
    table = predictions_table(out_dir)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        weights, classes, prof = NB.load_model(batch.sparkSession, model_dir)
        hot = NB.load_hot_terms(batch.sparkSession, model_dir)
        test = batch.filter(F.col("split") == C.TEST)
        predicted = scoring.predict(NB.score_with_tables(test, weights, classes, prof, hot))
        table.append(predicted, batch_id)

    stream = read_stream(spark, reviews_path, S.REVIEWS_SCHEMA, max_files_per_trigger)
    run_until_drained(stream, score_batch, f"{out_dir}/_checkpoint")


def current_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return predictions_table(out_dir).current(spark).select("doc_id", "label", "prediction", "correct")


def stream_class_term_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the reviews table through the class term counter; the final counts."""
    out_dir = job_dir(spark, "stream_class_term_counts", state_dir)
    run_class_term_counts(spark, S.table_path(data_dir, "reviews"), out_dir)
    return current_class_term_counts(spark, out_dir)


def stream_review_scoring(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Score streamed test reviews with a textbook model trained beforehand."""
    out_dir = job_dir(spark, "stream_review_scoring", state_dir)
    train = C.with_split(S.reviews(spark, data_dir), C.TRAIN)
    run_review_scoring(spark, train, S.table_path(data_dir, "reviews"), out_dir)
    return current_predictions(spark, out_dir)
