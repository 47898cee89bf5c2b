"""Loading the raw export feed into typed rows.

``feed_lines`` holds one row per physical line of every delivered export
file. A file may be delivered more than once under the same name; each file
is read once, from its earliest-landed copy. Line 1 of a file is its header
and lines that are empty once one trailing carriage return is removed carry
no data. Every other line is split quote-aware (shelfwise.functions.fields)
and validated for its feed; valid lines become typed rows and the others are
set aside with a reason, so every data line ends up in exactly one of the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.fields import split_fields, strip_carriage_return

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class FeedSpec:
    """Layout of one feed: its field names in order and its header marker."""

    name: str
    fields: tuple[str, ...]
    key: tuple[str, ...]
    marker: str


# Field order of each export file, and the header word that marks its header
# line ('User-ID' in the users and ratings headers, 'ISBN' in the books one).
USERS = FeedSpec("users", ("user_id", "location", "age"), ("user_id",), "User-ID")
BOOKS = FeedSpec(
    "books",
    ("isbn", "book_title", "book_author", "year_publication", "publisher", "image_s", "image_m", "image_l"),
    ("isbn",),
    "ISBN",
)
RATINGS = FeedSpec("ratings", ("user_id", "isbn", "book_rating"), ("user_id", "isbn"), "User-ID")
FEEDS = {spec.name: spec for spec in (USERS, BOOKS, RATINGS)}

LINE_COLUMNS = ["line_id", "feed", "file_name", "line_no", "exported_at", "landed_at", "line"]


def first_copies(feed_lines: DataFrame) -> DataFrame:
    """Lines of the earliest-landed copy of every file_name.

    The per-file minimum is a small aggregate (one row per file); the
    semi-join against it is planned by AQE, which broadcasts that side once
    it has measured it and otherwise shuffles both sides.
    """
    earliest = feed_lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return feed_lines.join(earliest, ["file_name", "landed_at"], "left_semi")


def is_data_line(line_no: Column | None = None, line: Column | None = None) -> Column:
    """Not the header (line 1) and not empty after removing one trailing CR."""
    line_no = F.col("line_no") if line_no is None else line_no
    line = F.col("line") if line is None else line
    return (line_no != 1) & (strip_carriage_return(line) != "")


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _typed(spec: FeedSpec, fields: Column, null_texts: tuple[str, ...] = ()) -> tuple[list[Column], Column]:
    """Typed value columns and the value-level validity test of a feed.

    ``null_texts`` lists field texts that also mean a missing age (the dumps
    write a quoted "NULL"; the feed only an unquoted one).
    """
    raw = {name: F.get(fields, i) for i, name in enumerate(spec.fields)}
    if spec is USERS and null_texts:
        raw["age"] = F.when(raw["age"].isin(*null_texts), F.lit(None).cast("string")).otherwise(raw["age"])
    if spec is USERS:
        age = raw["age"]
        age_ok = age.isNull() | (age.rlike(INTEGER_TEXT) & age.try_cast("int").isNotNull())
        cols = [raw["user_id"].alias("user_id"), raw["location"].alias("location"),
                F.when(age_ok, age.try_cast("int")).alias("age")]
        return cols, _present(raw["user_id"]) & age_ok
    if spec is BOOKS:
        cols = [raw[name].alias(name) for name in spec.fields]
        return cols, _present(raw["isbn"])
    rating = raw["book_rating"]
    rating_ok = rating.isNotNull() & rating.rlike(DECIMAL_TEXT)
    cols = [raw["user_id"].alias("user_id"), raw["isbn"].alias("isbn"),
            F.when(rating_ok, rating.try_cast("double")).alias("book_rating")]
    return cols, _present(raw["user_id"]) & _present(raw["isbn"]) & rating_ok


def parse_lines(lines: DataFrame, spec: FeedSpec, keep: list[str],
                null_texts: tuple[str, ...] = ()) -> DataFrame:
    """Split the ``line`` column of every row and type it for ``spec``.

    Returns the ``keep`` columns, the typed fields and ``reason``: null for a
    valid line, 'field_count' for a wrong number of fields, otherwise
    'bad_value' (empty key, bad age or bad rating).
    """
    with_fields = lines.select(*keep, split_fields(F.col("line")).alias("fields"))
    typed, valid = _typed(spec, F.col("fields"), null_texts)
    count_ok = F.size("fields") == len(spec.fields)
    reason = F.when(~count_ok, F.lit(REASON_FIELD_COUNT)).when(~valid, F.lit(REASON_BAD_VALUE))
    return with_fields.select(*keep, *typed, reason.alias("reason"))


def classify(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Data lines of one feed with typed columns and a reject reason (null if valid)."""
    data = lines.filter((F.col("feed") == spec.name) & is_data_line())
    return parse_lines(data, spec, LINE_COLUMNS)


def load(feed_lines: DataFrame, spec: FeedSpec, dedupe: bool = True) -> DataFrame:
    """Valid typed rows of one feed: file_name, line_no, the fields, exported_at."""
    lines = first_copies(feed_lines) if dedupe else feed_lines
    classified = classify(lines, spec)
    return classified.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", *spec.fields, "exported_at"
    )


def load_users(feed_lines: DataFrame) -> DataFrame:
    return load(feed_lines, USERS)


def load_books(feed_lines: DataFrame) -> DataFrame:
    return load(feed_lines, BOOKS)


def load_ratings(feed_lines: DataFrame) -> DataFrame:
    return load(feed_lines, RATINGS)


def rejected_lines(feed_lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every data line its feed's loader rejects, with the reason, all feeds."""
    lines = first_copies(feed_lines) if dedupe else feed_lines
    out = None
    for spec in FEEDS.values():
        bad = classify(lines, spec).filter(F.col("reason").isNotNull()).select(
            "line_id", "feed", "file_name", "line_no", "reason", "line"
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def line_outcomes(feed_lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every line of every (first-copy) file with is_data and reason columns."""
    lines = first_copies(feed_lines) if dedupe else feed_lines
    fields = split_fields(F.col("line"))
    with_fields = lines.select(*LINE_COLUMNS, fields.alias("fields"))
    reason = F.lit(None).cast("string")
    for spec in FEEDS.values():
        _, valid = _typed(spec, F.col("fields"))
        count_ok = F.size("fields") == len(spec.fields)
        r = F.when(~count_ok, F.lit(REASON_FIELD_COUNT)).when(~valid, F.lit(REASON_BAD_VALUE))
        reason = F.when(F.col("feed") == spec.name, r).otherwise(reason)
    data = is_data_line()
    return with_fields.select(*LINE_COLUMNS, data.alias("is_data"),
                              F.when(data, reason).alias("reason"))
