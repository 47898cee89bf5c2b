"""The nightly refresh job: ingest newly landed export files, merge them into
the three dumps and rebuild the rating report on the merged tables.

Layout under the warehouse folder::

    _commits/<seq>-<id>             one marker per finished run, in run order
    loaded_files/run=<id>           (file_name, landed_at) loaded by a run
    staging/<feed>/run=<id>         typed rows of the files a run loaded
    quarantine/run=<id>             rejected lines with their reason
    merged/<table>/run=<id>         merged users, books and ratings
    report/<section>/run=<id>       one table per report section

A run writes only into its own ``run=<id>`` folders and becomes visible when
its marker is added under ``_commits``; nothing is ever overwritten. A run that stops half way is never
committed; the next run starts again from the last committed state, so no
file is loaded twice and none is lost. A run that finds no new files
commits nothing and returns the last report, leaving the merged tables as
they were.

Merged tables keep the version (exported_at, file_name, line_no) of the
feed line that set each row, so a late file landing in a later run still
loses to a newer export merged earlier.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import report as RP
from shelfwise.operators import upserts as U
from shelfwise.session import list_names, path_exists, write_marker
from shelfwise.sources import feeds as FD

COMMITS = "_commits"
VERSION = list(U.VERSION_COLUMNS)


def committed_runs(spark: SparkSession, warehouse: str) -> list[str]:
    """Run ids of finished runs, oldest first."""
    names = list_names(spark, f"{warehouse}/{COMMITS}")
    return [name.partition("-")[2] for name in names if "-" in name]


def _read_runs(spark: SparkSession, path: str, runs: list[str]) -> DataFrame | None:
    existing = [f"{path}/run={r}" for r in runs if path_exists(spark, f"{path}/run={r}")]
    if not existing:
        return None
    return spark.read.option("basePath", path).parquet(*existing)


def _with_null_version(df: DataFrame) -> DataFrame:
    return df.select(*df.columns, F.lit(None).cast("timestamp").alias("exported_at"),
                     F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"))


def merge_keyed(base: DataFrame, new_rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key: the row with the highest version, base rows without a
    version losing to any feed row. Both inputs carry the version columns."""
    version = F.struct(F.col("exported_at").isNotNull().alias("fed"), *[F.col(c) for c in VERSION])
    both = base.select(*key, *values, *VERSION).unionByName(new_rows.select(*key, *values, *VERSION))
    merged = both.groupBy(*key).agg(F.max_by(F.struct(*values, *VERSION), version).alias("_r"))
    return merged.select(*key, *[F.col(f"_r.{c}").alias(c) for c in values + VERSION])


def merge_ratings_keyed(base: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Ratings rows of keys absent from the new rows stay as they are (repeats
    kept); each key present gets one row, the highest version among the new
    rows and the key's earlier feed row."""
    key = ["user_id", "isbn"]
    cols = key + ["book_rating"] + VERSION
    new_keys = new_rows.select(*key).distinct()
    untouched = base.select(*cols).join(new_keys, key, "left_anti")
    earlier = base.filter(F.col("exported_at").isNotNull()).select(*cols).join(new_keys, key, "left_semi")
    version = F.struct(*[F.col(c) for c in VERSION])
    contenders = earlier.unionByName(new_rows.select(*cols))
    winners = contenders.groupBy(*key).agg(F.max_by(F.struct(*cols), version).alias("_r")).select("_r.*")
    return untouched.unionByName(winners)


def run_nightly_refresh(spark: SparkSession, books: DataFrame, users: DataFrame, ratings: DataFrame,
                        feed_lines: DataFrame, warehouse: str) -> DataFrame:
    """Run the refresh once and return the committed rating report."""
    warehouse = warehouse.rstrip("/")
    runs = committed_runs(spark, warehouse)
    run_id = uuid.uuid4().hex[:12]

    first = FD.first_copies(feed_lines)
    files_now = first.select("file_name", "landed_at").distinct()
    loaded = _read_runs(spark, f"{warehouse}/loaded_files", runs)
    new_files = files_now if loaded is None else files_now.join(loaded.select("file_name"), "file_name", "left_anti")
    new_files = new_files.persist()
    if runs and new_files.limit(1).count() == 0:
        new_files.unpersist()
        return read_report(spark, warehouse)
    new_lines = first.join(new_files, ["file_name", "landed_at"], "left_semi")

    # stage the new files and set their rejected lines aside
    for name, spec in FD.FEEDS.items():
        FD.load(new_lines, spec, dedupe=False).write.parquet(
            f"{warehouse}/staging/{name}/run={run_id}")
    FD.rejected_lines(new_lines, dedupe=False).write.parquet(
        f"{warehouse}/quarantine/run={run_id}")
    staged = {name: spark.read.parquet(f"{warehouse}/staging/{name}/run={run_id}") for name in FD.FEEDS}

    # previous merged state, or the dumps on the first run
    if runs:
        last = runs[-1]
        prev = {t: spark.read.parquet(f"{warehouse}/merged/{t}/run={last}") for t in ("users", "books", "ratings")}
    else:
        prev = {
            "users": _with_null_version(users.select("user_id", "location", "age")),
            "books": _with_null_version(books.select(*FD.BOOKS.fields)),
            "ratings": _with_null_version(ratings.select("user_id", "isbn",
                                                          F.col("book_rating").cast("double").alias("book_rating"))),
        }
    merged = {
        "users": merge_keyed(prev["users"], staged["users"], ["user_id"], ["location", "age"]),
        "books": merge_keyed(prev["books"], staged["books"], ["isbn"], list(FD.BOOKS.fields[1:])),
        "ratings": merge_ratings_keyed(prev["ratings"], staged["ratings"]),
    }
    for table, df in merged.items():
        df.write.parquet(f"{warehouse}/merged/{table}/run={run_id}")
    current = {t: spark.read.parquet(f"{warehouse}/merged/{t}/run={run_id}") for t in merged}

    sections = RP.report_sections(current["ratings"], current["users"], current["books"])
    for name, df in sections.items():
        df.write.parquet(f"{warehouse}/report/{name}/run={run_id}")
    new_files.write.parquet(f"{warehouse}/loaded_files/run={run_id}")
    new_files.unpersist()

    write_marker(spark, f"{warehouse}/{COMMITS}/{time.time_ns():020d}-{run_id}")
    return read_report(spark, warehouse)


def read_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """The report of the last committed run, all sections in one table."""
    runs = committed_runs(spark, warehouse)
    if not runs:
        raise RuntimeError(f"no committed refresh under {warehouse}")
    last = runs[-1]
    out = None
    for name in RP.SECTIONS:
        df = spark.read.parquet(f"{warehouse}/report/{name}/run={last}")
        out = df if out is None else out.unionByName(df)
    return out


def read_merged(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A merged table of the last committed run, without its version columns."""
    last = committed_runs(spark, warehouse)[-1]
    df = spark.read.parquet(f"{warehouse}/merged/{table}/run={last}")
    return df.drop(*VERSION)
