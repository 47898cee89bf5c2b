"""Streams fed in several micro-batches, stopped and restarted part way,
end with exactly the batch results."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from shelfwise.operators import corpus as C
from shelfwise.operators import count_nb as NB
from shelfwise.operators import feeds as FO
from shelfwise.operators import upserts as U
from shelfwise.sources import tables as S
from shelfwise.streaming import feeds as SF
from shelfwise.streaming import reviews as SV
from tests.conftest import assert_same_rows, rows_of_spark


def _chunks(folder: str, name: str, n: int, sort_by: str | None = None) -> list[pa.Table]:
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _land(chunks: list[pa.Table], landing: str, start: int, stop: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(landing, f"part-{i:04d}.parquet"))


def test_class_term_counts_survive_restart(spark, small_dir, scratch_dir):
    chunks = _chunks(small_dir, "reviews", 4)
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _land(chunks, landing, 0, 2)
    SV.run_class_term_counts(spark, landing, out, max_files_per_trigger=1)
    _land(chunks, landing, 2, 4)
    SV.run_class_term_counts(spark, landing, out, max_files_per_trigger=1)
    train = C.with_split(S.reviews(spark, small_dir), "train")
    assert_same_rows(rows_of_spark(SV.current_class_term_counts(spark, out)),
                     rows_of_spark(C.class_term_counts(train, 3)))
    totals = {r.label: (r.n_docs, r.n_tokens) for r in SV.current_class_totals(spark, out).collect()}
    docs = {r.label: r.n_docs for r in C.class_priors(train).collect()}
    assert {k: v[0] for k, v in totals.items()} == docs


def test_review_scoring_scores_each_review_once(spark, small_dir, scratch_dir):
    chunks = _chunks(small_dir, "reviews", 3)
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    reviews = S.reviews(spark, small_dir)
    train, test = C.with_split(reviews, "train"), C.with_split(reviews, "test")
    _land(chunks, landing, 0, 1)
    SV.run_review_scoring(spark, train, landing, out, max_files_per_trigger=1)
    _land(chunks, landing, 1, 3)
    SV.run_review_scoring(spark, train, landing, out, max_files_per_trigger=1)
    got = SV.predictions_table(out).current(spark)
    assert got.count() == test.count()
    assert_same_rows(rows_of_spark(SV.current_predictions(spark, out)),
                     rows_of_spark(NB.predictions(train, test, NB.STANDARD)))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feed_ingest_loads_each_file_once(spark, request, folder, scratch_dir):
    d = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(d, "feed_lines.parquet")).sort_by([("landed_at", "ascending"),
                                                                         ("line_id", "ascending")])
    # land each delivered copy as its own file, in landing order
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    keys = sorted({(r["landed_at"], r["file_name"]) for r in table.select(["landed_at", "file_name"]).to_pylist()})
    chunks = []
    for landed, name in keys:
        mask = pa.compute.and_(pa.compute.equal(table["landed_at"], pa.scalar(landed, table.schema.field("landed_at").type)),
                               pa.compute.equal(table["file_name"], name))
        chunks.append(table.filter(mask))
    half = len(chunks) // 2
    _land(chunks, landing, 0, half)
    SF.run_feed_ingest(spark, landing, out, max_files_per_trigger=2)
    _land(chunks, landing, half, len(chunks))
    SF.run_feed_ingest(spark, landing, out, max_files_per_trigger=3)
    expected = rows_of_spark(FO.file_load_report(S.feed_lines(spark, d)))
    assert_same_rows(rows_of_spark(SF.ingest_report(spark, out)), expected)
    tables = SF.IngestTables(out)
    from shelfwise.sources import feeds as FD
    for name, spec in FD.FEEDS.items():
        assert tables.staging[name].current(spark).count() == FD.load(S.feed_lines(spark, d), spec).count()


def test_users_upsert_stream_matches_batch(spark, small_dir, scratch_dir):
    table = pq.read_table(os.path.join(small_dir, "feed_lines.parquet")).sort_by("landed_at")
    size = -(-table.num_rows // 5)
    chunks = [table.slice(i * size, size) for i in range(5)]
    landing, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _land(chunks, landing, 0, 2)
    SF.run_users_upsert(spark, landing, out, max_files_per_trigger=1)
    _land(chunks, landing, 2, 5)
    SF.run_users_upsert(spark, landing, out, max_files_per_trigger=1)
    users = S.users(spark, small_dir)
    expected = rows_of_spark(U.upsert_users(users, S.feed_lines(spark, small_dir)))
    assert_same_rows(rows_of_spark(SF.current_users(spark, users, out)), expected)
