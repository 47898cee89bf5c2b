"""Feed splitting, loading, quarantine and upserts against a plain Python
parser over the whole feed_lines table (sf0.01 and the odd copy)."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.fields import split_fields
from shelfwise.operators import feeds as FO
from shelfwise.operators import upserts as U
from shelfwise.sources import feeds as FD
from shelfwise.sources import tables as S
from tests import plain_parser as REF
from tests.conftest import assert_same_rows, rows_of_spark

FOLDERS = ["small_dir", "odd_dir"]


def _pandas(spark, folder, name):
    return S.read_table(spark, folder, name).toPandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_delimited_scan_matches_plain_parser(spark, request, folder):
    d = request.getfixturevalue(folder)
    lines = _pandas(spark, d, "feed_lines")
    expected = [(r.line_id, tuple(REF.split_line(r.line))) for r in lines.itertuples()]
    assert_same_rows(rows_of_spark(FO.delimited_scan(S.feed_lines(spark, d))), expected)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("spec", list(FD.FEEDS.values()), ids=list(FD.FEEDS))
def test_loaders_and_quarantine_match_plain_parser(spark, request, folder, spec):
    d = request.getfixturevalue(folder)
    lines = REF.first_copies(_pandas(spark, d, "feed_lines"))
    valid, rejected = [], []
    for r in lines[lines.feed == spec.name].itertuples():
        if not REF.is_data(r):
            continue
        reason, values = REF.classify(spec.name, r.line)
        if reason is None:
            valid.append((r.file_name, r.line_no, *values, r.exported_at.to_pydatetime().replace(tzinfo=None)))
        else:
            rejected.append((r.line_id, r.feed, r.file_name, r.line_no, reason, r.line))
    feed = S.feed_lines(spark, d)
    assert_same_rows(rows_of_spark(FD.load(feed, spec)), valid)
    quarantined = FD.rejected_lines(feed).filter(f"feed = '{spec.name}'")
    assert_same_rows(rows_of_spark(quarantined), rejected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_data_line_is_loaded_or_quarantined_once(spark, request, folder):
    d = request.getfixturevalue(folder)
    feed = S.feed_lines(spark, d)
    counts = FO.export_daily_counts(feed).toPandas()
    assert (counts.n_loaded + counts.n_rejected == counts.n_data_lines).all()
    loaded = sum(FD.load(feed, spec).count() for spec in FD.FEEDS.values())
    assert loaded == counts.n_loaded.sum()
    assert FD.rejected_lines(feed).count() == counts.n_rejected.sum()


def test_file_load_report_matches_plain_parser(spark, small_dir):
    lines = _pandas(spark, small_dir, "feed_lines")
    first = REF.first_copies(lines)
    expected = []
    for name, group in lines.groupby("file_name"):
        copy = first[first.file_name == name]
        data = [r for r in copy.itertuples() if REF.is_data(r)]
        loaded = sum(REF.classify(r.feed, r.line)[0] is None for r in data)
        expected.append((name, group.feed.iloc[0], group.exported_at.min().to_pydatetime(),
                         group.landed_at.min().to_pydatetime(), group.landed_at.nunique(),
                         len(data), loaded, len(data) - loaded))
    got = rows_of_spark(FO.file_load_report(S.feed_lines(spark, small_dir)))
    assert_same_rows(got, expected)


def _current(lines: pd.DataFrame, feed: str, key: list[str], names: list[str]) -> dict:
    best = {}
    first = REF.first_copies(lines)
    for r in first[first.feed == feed].itertuples():
        if not REF.is_data(r):
            continue
        reason, values = REF.classify(feed, r.line)
        if reason is not None:
            continue
        rec = dict(zip(names, values))
        k = tuple(rec[c] for c in key)
        version = (r.exported_at, r.file_name, r.line_no)
        if k not in best or version > best[k][0]:
            best[k] = (version, rec)
    return {k: rec for k, (_, rec) in best.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_users_matches_plain_parser(spark, request, folder):
    d = request.getfixturevalue(folder)
    users = _pandas(spark, d, "users")
    current = _current(_pandas(spark, d, "feed_lines"), "users", ["user_id"], ["user_id", "location", "age"])
    expected = {}
    for r in users.itertuples():
        expected[(r.user_id,)] = (r.user_id, r.location, None if pd.isna(r.age) else int(r.age))
    for k, rec in current.items():
        expected[k] = (rec["user_id"], rec["location"], rec["age"])
    got = rows_of_spark(U.upsert_users(S.users(spark, d), S.feed_lines(spark, d)))
    assert_same_rows(got, list(expected.values()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_books_matches_plain_parser(spark, request, folder):
    d = request.getfixturevalue(folder)
    books = _pandas(spark, d, "books")
    names = list(FD.BOOKS.fields)
    current = _current(_pandas(spark, d, "feed_lines"), "books", ["isbn"], names)
    expected = {(r.isbn,): tuple(getattr(r, c) for c in names) for r in books.itertuples()}
    for k, rec in current.items():
        expected[k] = tuple(rec[c] for c in names)
    got = rows_of_spark(U.upsert_books(S.books(spark, d), S.feed_lines(spark, d)))
    assert_same_rows(got, list(expected.values()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_ratings_matches_plain_parser(spark, request, folder):
    d = request.getfixturevalue(folder)
    ratings = _pandas(spark, d, "ratings")
    current = _current(_pandas(spark, d, "feed_lines"), "ratings", ["user_id", "isbn"],
                       ["user_id", "isbn", "book_rating"])
    expected = [(r.user_id, r.isbn, float(r.book_rating)) for r in ratings.itertuples()
                if (r.user_id, r.isbn) not in current]
    expected += [(k[0], k[1], rec["book_rating"]) for k, rec in current.items()]
    got = rows_of_spark(U.upsert_ratings(S.ratings(spark, d), S.feed_lines(spark, d)))
    assert_same_rows(got, expected)


def test_users_as_of_ignores_files_landed_later(spark, small_dir):
    from datetime import datetime, timezone

    as_of = datetime(2026, 2, 15, tzinfo=timezone.utc)
    lines = _pandas(spark, small_dir, "feed_lines")
    first = lines.groupby("file_name")["landed_at"].transform("min")
    counted = lines[first <= pd.Timestamp(as_of.replace(tzinfo=None))]
    current = _current(counted, "users", ["user_id"], ["user_id", "location", "age"])
    users = _pandas(spark, small_dir, "users")
    expected = {(r.user_id,): (r.user_id, r.location, None if pd.isna(r.age) else int(r.age))
                for r in users.itertuples()}
    for k, rec in current.items():
        expected[k] = (rec["user_id"], rec["location"], rec["age"])
    got = rows_of_spark(U.users_as_of(S.users(spark, small_dir), S.feed_lines(spark, small_dir), as_of))
    assert_same_rows(got, list(expected.values()))


def test_split_fields_edge_cases(spark):
    # invented lines covering the quoting rules
    cases = ['"a";"b;c";NULL', ";a", "a;", ";;", "", '"x\\"y";"2"', '"a;b"x;c', '"1";"NULL";3\r',
             '"unterminated;x', "NULL", '""', '"";NULL;""']
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "line_id long, line string")
    got = {r.line_id: r.fields for r in FO.delimited_scan(df).collect()}
    for i, c in enumerate(cases):
        assert got[i] == REF.split_line(c), c


def test_very_long_quoted_fields_are_split_whole(spark):
    """Invented lines with fields far longer than any real title."""
    title, escaped = "t" * 1_000_000, '\\"' * 100_000
    lines = spark.createDataFrame([(f'"1";"{title}";"{escaped}";x',)], "line string")
    fields = lines.select(split_fields(F.col("line")).alias("f")).first().f
    assert fields == ["1", title, '"' * 100_000, "x"]
