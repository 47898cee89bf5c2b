"""Continuous ingestion of export files and the streaming users upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import upserts as U
from shelfwise.session import job_dir
from shelfwise.sources import feeds as FD
from shelfwise.sources import tables as S
from shelfwise.streaming.sinks import BATCH, SinkTable, read_stream, run_until_drained

FILE_PART_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("first_landed_at", T.TimestampType()),
    T.StructField("n_data_lines", T.LongType()),
    T.StructField("n_loaded", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])


def _staging_schema(spec: FD.FeedSpec) -> T.StructType:
    typed = {"age": T.IntegerType(), "book_rating": T.DoubleType()}
    fields = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    fields += [T.StructField(f, typed.get(f, T.StringType())) for f in spec.fields]
    fields += [T.StructField("exported_at", T.TimestampType())]
    return T.StructType(fields)


class IngestTables:
    """The tables the ingestion stream writes under one folder."""

    def __init__(self, out_dir: str):
        self.files = SinkTable(f"{out_dir}/files", FILE_PART_SCHEMA, ("file_name", BATCH))
        self.deliveries = SinkTable(f"{out_dir}/deliveries", DELIVERY_SCHEMA, ("file_name", "landed_at"))
        self.quarantine = SinkTable(f"{out_dir}/quarantine", QUARANTINE_SCHEMA, ("line_id",))
        self.staging = {name: SinkTable(f"{out_dir}/staging/{name}", _staging_schema(spec), ("file_name", "line_no"))
                        for name, spec in FD.FEEDS.items()}


def ingest_batch(tables: IngestTables, batch: DataFrame, batch_id: int) -> None:
    """Load one micro-batch of feed lines.

    A file is loaded from its first copy: the copy recorded by an earlier
    batch if there is one (its remaining lines may arrive later), otherwise
    the earliest-landed copy in this batch. Later copies only add a delivery.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    seen = tables.files.current(spark, before=batch_id).groupBy("file_name").agg(
        F.min("first_landed_at").alias("seen_landed_at")
    )
    earliest = batch.groupBy("file_name").agg(F.min("landed_at").alias("batch_landed_at"))
    chosen = (
        batch.join(earliest, "file_name").join(seen, "file_name", "left")
        .filter(F.col("landed_at") == F.coalesce(F.col("seen_landed_at"), F.col("batch_landed_at")))
        .select(*FD.LINE_COLUMNS)
    ).persist()

    for name, spec in FD.FEEDS.items():
        rows = FD.classify(chosen, spec).filter(F.col("reason").isNull()).select(
            "file_name", "line_no", *spec.fields, "exported_at"
        )
        tables.staging[name].append(rows, batch_id)
    tables.quarantine.append(FD.rejected_lines(chosen, dedupe=False), batch_id)

    outcomes = FD.line_outcomes(chosen, dedupe=False)
    parts = outcomes.groupBy("file_name").agg(
        F.first("feed").alias("feed"),
        F.min("exported_at").alias("exported_at"),
        F.min("landed_at").alias("first_landed_at"),
        F.count_if(F.col("is_data")).alias("n_data_lines"),
        F.count_if(F.col("is_data") & F.col("reason").isNull()).alias("n_loaded"),
        F.count_if(F.col("is_data") & F.col("reason").isNotNull()).alias("n_rejected"),
    )
    tables.files.append(parts, batch_id)
    tables.deliveries.append(batch.select("file_name", "landed_at").distinct(), batch_id)
    chosen.unpersist()
    batch.unpersist()


def run_feed_ingest(spark: SparkSession, feed_path: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Ingest feed lines continuously into staging, quarantine and file tables."""
    tables = IngestTables(out_dir)
    stream = read_stream(spark, feed_path, S.FEED_LINES_SCHEMA, max_files_per_trigger)
    run_until_drained(stream, lambda df, bid: ingest_batch(tables, df, bid), f"{out_dir}/_checkpoint")


def ingest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per file: feed, export time, first landing, deliveries and line outcomes."""
    tables = IngestTables(out_dir)
    parts = tables.files.current(spark).groupBy("file_name").agg(
        F.first("feed").alias("feed"),
        F.min("exported_at").alias("exported_at"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.sum("n_data_lines").alias("n_data_lines"),
        F.sum("n_loaded").alias("n_loaded"),
        F.sum("n_rejected").alias("n_rejected"),
    )
    deliveries = tables.deliveries.current(spark).groupBy("file_name").agg(
        F.count_distinct("landed_at").alias("n_deliveries")
    )
    return parts.join(deliveries, "file_name").select(
        "file_name", "feed", "exported_at", "first_landed_at", "n_deliveries",
        "n_data_lines", "n_loaded", "n_rejected",
    )


WINNER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])


def winners_table(out_dir: str) -> SinkTable:
    return SinkTable(f"{out_dir}/users_current", WINNER_SCHEMA, ("user_id",))


def run_users_upsert(spark: SparkSession, feed_path: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Keep, per user_id, the users line of the newest export in the stream's
    state (exported_at, then file_name, then line_no; the earliest-landed
    copy on a tie), so a late file never overwrites a newer export."""
    stream = read_stream(spark, feed_path, S.FEED_LINES_SCHEMA, max_files_per_trigger)
    valid = FD.classify(stream, FD.USERS).filter(F.col("reason").isNull())
    order = F.struct("exported_at", "file_name", "line_no", (-F.unix_micros("landed_at")).alias("copy"))
    row = F.struct("location", "age", "exported_at", "file_name", "line_no")
    winners = valid.groupBy("user_id").agg(F.max_by(row, order).alias("_w")).select(
        "user_id", *[F.col(f"_w.{c}").alias(c) for c in ("location", "age", "exported_at", "file_name", "line_no")]
    )
    run_until_drained(winners, winners_table(out_dir).append, f"{out_dir}/_checkpoint", "update")


def current_users(spark: SparkSession, users: DataFrame, out_dir: str) -> DataFrame:
    """The users table merged with the newest streamed line per user."""
    winners = winners_table(out_dir).current(spark)
    return U.merge_latest(users, winners, ("user_id",), ("location", "age"))


def stream_feed_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed through the ingestion job; the per-file load report."""
    out_dir = job_dir(spark, "stream_feed_ingest", state_dir)
    run_feed_ingest(spark, S.table_path(data_dir, "feed_lines"), out_dir)
    return ingest_report(spark, out_dir)


def stream_users_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream users feed lines into the current users table."""
    out_dir = job_dir(spark, "stream_users_upsert", state_dir)
    run_users_upsert(spark, S.table_path(data_dir, "feed_lines"), out_dir)
    return current_users(spark, S.users(spark, data_dir), out_dir)
