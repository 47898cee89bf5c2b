"""Bookkeeping over the delivered export files: redeliveries, late files,
daily arrival counts and the raw line views the load jobs start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.fields import split_fields
from shelfwise.session import materialize
from shelfwise.sources import feeds as FD


def delimited_scan(feed_lines: DataFrame) -> DataFrame:
    """Every raw line (headers and redelivered copies included) split into fields."""
    return feed_lines.select("line_id", split_fields(F.col("line")).alias("fields"))


def marker_for_feed(feed: Column) -> Column:
    """The header word each feed's header line holds."""
    out = F.lit(None).cast("string")
    for spec in FD.FEEDS.values():
        out = F.when(feed == spec.name, F.lit(spec.marker)).otherwise(out)
    return out


def drop_marker_lines(feed_lines: DataFrame) -> DataFrame:
    """Drop every line containing its feed's header word (case-sensitive).

    This is the legacy substring rule for header removal: it removes headers
    and also data lines that mention the word, such as a title with 'ISBN'.
    """
    marker = marker_for_feed(F.col("feed"))
    keep = marker.isNull() | ~F.col("line").contains(marker)
    return feed_lines.filter(keep).select("line_id", "feed", "line")


def files(feed_lines: DataFrame) -> DataFrame:
    """One row per file_name: feed, exported_at and its earliest landed_at.

    The feed is part of the grouping key (a file belongs to one feed), which
    keeps the aggregate a hash aggregate over fixed-width timestamps.
    """
    return feed_lines.groupBy("file_name", "feed").agg(
        F.min("exported_at").alias("exported_at"),
        F.min("landed_at").alias("landed_at"),
    )


def late_files(feed_lines: DataFrame) -> DataFrame:
    """Files that landed after a newer export of the same feed had landed.

    File f is overtaken by g (same feed) when g was exported later and landed
    earlier. Since a file lands after it is exported, such a g was exported
    inside f's window (exported_f, landed_f); f is expanded into the hours of
    that window and g is matched on its export hour, so only files exported
    while f was in flight are compared, never all pairs of a feed. Files that
    landed before their own export time are matched without that bound.
    """
    fl = materialize(files(feed_lines), "export_files")
    hour = F.date_trunc("hour", F.col("exported_at"))
    in_flight = fl.filter(F.col("landed_at") > F.col("exported_at")).select(
        "file_name", "feed", "exported_at", "landed_at",
        F.explode(F.sequence(F.date_trunc("hour", "exported_at"), F.date_trunc("hour", "landed_at"),
                             F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    g_cols = [F.col("feed"), F.col("file_name").alias("g_file"),
              F.col("exported_at").alias("g_exported"), F.col("landed_at").alias("g_landed")]
    ordinary = fl.filter(F.col("landed_at") >= F.col("exported_at")).select(*g_cols, hour.alias("hour"))
    odd = fl.filter(F.col("landed_at") < F.col("exported_at")).select(*g_cols)
    overtakes = (F.col("g_exported") > F.col("exported_at")) & (F.col("g_landed") < F.col("landed_at"))
    by_hour = in_flight.join(ordinary, ["feed", "hour"]).filter(overtakes).select("file_name", "g_file")
    by_odd = fl.join(odd, "feed").filter(overtakes).select("file_name", "g_file")
    pairs = by_hour.unionByName(by_odd)
    counts = pairs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_overtaken"))
    return fl.join(counts, "file_name").select("file_name", "feed", "exported_at", "landed_at", "n_overtaken")


def redelivered_files(feed_lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether all copies hold the same lines.

    Copies are identical when every (line_no, line) pair found in any copy is
    found in all of them; that is checked per pair with one aggregation, so
    no copy is compared line by line against another.
    """
    deliveries = feed_lines.groupBy("file_name", "feed").agg(
        F.count_distinct("landed_at").alias("n_deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).filter(F.col("n_deliveries") >= 2)
    lines = feed_lines.join(deliveries.select("file_name", "first_landed_at", "n_deliveries"), "file_name")
    per_pair = lines.groupBy("file_name", "line_no", "line").agg(
        F.count_distinct("landed_at").alias("k"),
        F.first("n_deliveries").alias("n_deliveries"),
    )
    per_file = per_pair.groupBy("file_name").agg(
        F.min(F.col("k") == F.col("n_deliveries")).alias("identical"),
    )
    first_lines = lines.filter(F.col("landed_at") == F.col("first_landed_at")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return deliveries.join(per_file, "file_name").join(first_lines, "file_name").select(
        "file_name", "feed", "n_deliveries", "first_landed_at", "last_landed_at", "n_lines", "identical"
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")))


def export_daily_counts(feed_lines: DataFrame) -> DataFrame:
    """Per feed and export day: files, data lines, loaded and rejected lines."""
    outcomes = FD.line_outcomes(feed_lines)
    per_file = outcomes.groupBy("feed", utc_date(F.col("exported_at")).alias("export_day"), "file_name").agg(
        F.count_if(F.col("is_data")).alias("n_data_lines"),
        F.count_if(F.col("is_data") & F.col("reason").isNull()).alias("n_loaded"),
        F.count_if(F.col("is_data") & F.col("reason").isNotNull()).alias("n_rejected"),
    )
    return per_file.groupBy("feed", "export_day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_data_lines").alias("n_data_lines"),
        F.sum("n_loaded").alias("n_loaded"),
        F.sum("n_rejected").alias("n_rejected"),
    )


def file_load_report(feed_lines: DataFrame) -> DataFrame:
    """Per file_name: feed, exported_at, first landing, deliveries and line outcomes."""
    deliveries = feed_lines.groupBy("file_name", "feed").agg(
        F.min("exported_at").alias("exported_at"),
        F.min("landed_at").alias("first_landed_at"),
        F.count_distinct("landed_at").alias("n_deliveries"),
    )
    outcomes = FD.line_outcomes(feed_lines).groupBy("file_name").agg(
        F.count_if(F.col("is_data")).alias("n_data_lines"),
        F.count_if(F.col("is_data") & F.col("reason").isNull()).alias("n_loaded"),
        F.count_if(F.col("is_data") & F.col("reason").isNotNull()).alias("n_rejected"),
    )
    return deliveries.join(outcomes, "file_name").select(
        "file_name", "feed", "exported_at", "first_landed_at", "n_deliveries",
        "n_data_lines", "n_loaded", "n_rejected",
    )
