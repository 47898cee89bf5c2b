"""Past locations, rating versions and dump-file lines against results worked
out by hand; all lines are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from shelfwise.operators import history
from shelfwise.plans import feed_queries
from shelfwise.sources import feeds
from shelfwise.sources import tables as S
from tests.conftest import rows_of_spark

RATING_ROW = "file_name string, line_no int, user_id string, isbn string, book_rating double, exported_at timestamp"
USER_ROW = "file_name string, line_no int, user_id string, location string, age int, exported_at timestamp"


def day(n: int) -> datetime:
    return datetime(2026, 1, n)


def test_location_as_of_the_export(spark):
    ratings = spark.createDataFrame([
        ("r1", 2, "a", "i", 1.0, day(1)), ("r2", 2, "a", "i", 2.0, day(3)), ("r2", 3, "a", "j", 2.0, day(3)),
        ("r3", 2, "a", "i", 3.0, day(9)), ("r3", 3, "b", "i", 3.0, day(9)), ("r3", 4, "c", "i", 3.0, day(9)),
        ("r3", 5, "d", "i", 3.0, day(9)), ("r3", 5, "d", "i", 3.0, day(9)),
    ], RATING_ROW)
    lines = spark.createDataFrame([
        ("u2", 2, "a", "old line", 1, day(3)), ("u2", 9, "a", "new line", 1, day(3)), ("u1", 99, "a", "other file", 1, day(3)),
        ("u5", 2, "a", "later", 1, day(5)), ("u9", 2, "a", "too late", 1, day(10)), ("u9", 2, "b", "too late", 1, day(10)),
        ("u4", 2, "d", None, 1, day(4)),
    ], USER_ROW)
    users = spark.createDataFrame([("a", "dump", 1), ("b", "dump", 1), ("b", "dump", 1), ("d", "dump", 1)],
                                  "user_id string, location string, age int")
    found = history.ratings_with_location_as_of(ratings, lines, users)
    assert sorted(tuple(r) for r in found.select("file_name", "line_no", "location", "location_since").collect()) == [
        ("r1", 2, "dump", None), ("r2", 2, "new line", day(3)), ("r2", 3, "new line", day(3)),
        ("r3", 2, "later", day(5)), ("r3", 3, "dump", None), ("r3", 4, None, None),
        ("r3", 5, None, day(4)), ("r3", 5, None, day(4)),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_location_as_of_matches_a_plain_search(spark, request, folder):
    folder = request.getfixturevalue(folder)
    lines = S.feed_lines(spark, folder)
    by_user, dumped = {}, {r.user_id: r.location for r in S.users(spark, folder).collect()}
    for r in feeds.load_users(lines).collect():
        by_user.setdefault(r.user_id, []).append((r.exported_at, r.file_name, r.line_no, r.location))
    expected = []
    for r in feeds.load_ratings(lines).collect():
        known = max((v for v in by_user.get(r.user_id, []) if v[0] <= r.exported_at), default=None, key=lambda v: v[:3])
        place = (known[3], known[0]) if known else (dumped.get(r.user_id), None)
        expected.append((r.file_name, r.line_no, r.user_id, r.isbn, r.book_rating, r.exported_at, *place))
    found = [tuple(r) for r in feed_queries.ratings_with_location_as_of(spark, folder).collect()]
    assert len(expected) > 50 and sorted(found, key=repr) == sorted(expected, key=repr)


def test_rating_versions(spark):
    rows = [
        ("f1", 2, "a", "i", 5.0, day(1)), ("f1", 7, "a", "i", 3.0, day(1)),  # the last line of a file counts
        ("f2", 2, "a", "i", 3.0, day(2)),  # the same again is no version
        ("f4", 2, "a", "i", 8.0, day(3)), ("f3", 2, "a", "i", 3.0, day(3)),  # f3 comes before f4
        ("f5", 2, "a", "i", 3.0, day(4)),  # back to an older rating
        ("f1", 3, "a", "j", 0.0, day(1)), ("f1", 4, "b", "i", 1.0, day(1)),
    ]
    found = history.rating_versions(spark.createDataFrame(rows[::-1], RATING_ROW))
    assert found.columns == ["user_id", "isbn", "version", "book_rating", "file_name", "exported_at", "replaced_at"]
    assert sorted(map(tuple, found.collect())) == [
        ("a", "i", 1, 3.0, "f1", day(1), day(3)), ("a", "i", 2, 8.0, "f4", day(3), day(4)),
        ("a", "i", 3, 3.0, "f5", day(4), None), ("a", "j", 1, 0.0, "f1", day(1), None), ("b", "i", 1, 1.0, "f1", day(1), None),
    ]


def test_the_last_version_is_the_current_rating(spark, small_dir):
    from shelfwise.operators import upserts
    versions = feed_queries.upsert_ratings_history(spark, small_dir)
    last = versions.filter("replaced_at IS NULL").select("user_id", "isbn", "book_rating")
    none = S.ratings(spark, small_dir).limit(0)
    current = upserts.upsert_ratings(none, S.rating_exports(spark, small_dir))
    found = sorted(rows_of_spark(last))
    assert found and found == sorted(rows_of_spark(current))


def dump_lines(spark, dumps_as_lines: dict[str, list[bytes]]):
    rows = [(dump, f"{dump}.csv", n, line) for dump, lines in dumps_as_lines.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], S.DUMP_FILES_SCHEMA)


RATING_LINES = [
    b'"User-ID";"ISBN";"Book-Rating"', b'"7";"04";"5"\r', b'"7";"04X\\";"5"', b"", b"\r", b'7;"04";8.5', b'"8";"04";"0"',
    b'"8";"04"x;"0"', b'"9";"User-ID";"0"', b'"9";"04"', b'"9";"04";"eleven"', b'"9";"0;4";"3"', b'"9";"04";"3', b'"9";"a\\"b";"3"',
]
