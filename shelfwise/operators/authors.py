"""Authors under all their spellings, and who reads them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import ratings as R
from shelfwise.operators.skew import salted_join
from shelfwise.session import materialize


def author_form(author: Column) -> Column:
    """An author string in lower case, with single spaces between its parts only."""
    return F.trim(F.regexp_replace(F.lower(author), " +", " "))


def author_reconciliation(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """(author, spellings, n_books, n_ratings): one row per author.

    Strings of equal form are one author. A form like 'j. smith' belongs to the one
    spelled-out author with that initial and the same rest, and stays alone if there
    are several or none. The spelling with the most books comes first, and names the
    author.
    """
    strings = books.groupBy("book_author").agg(F.count_distinct("isbn").alias("n_books"))
    strings = strings.join(R.ratings_per_author(ratings, books), "book_author", "left").withColumn("form", author_form(F.col("book_author")))
    is_short = F.col("form").rlike(r"(?s)^.\. .")
    # What follows the first space, and null where there is none.
    rest = F.when(F.col("form").contains(" "), F.expr("substring(form, locate(' ', form) + 1)"))
    strings = strings.withColumns({"is_short": is_short, "initial": F.substring("form", 1, 1), "rest": rest})
    whole = strings.filter("NOT is_short AND rest IS NOT NULL").groupBy("initial", "rest").agg(
        F.min("form").alias("whole"), F.max("form").alias("other")).filter("whole = other").select("initial", "rest", "whole")
    joined = strings.join(whole.withColumn("is_short", F.lit(True)), ["initial", "rest", "is_short"], "left")
    spelling = F.struct((-F.col("n_books")).alias("order"), "book_author")
    by_author = joined.groupBy(F.coalesce("whole", "form").alias("form")).agg(
        F.array_sort(F.collect_list(spelling)).alias("found"), F.sum("n_books").alias("n_books"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"))
    return by_author.select(F.col("found")[0]["book_author"].alias("author"), F.col("found.book_author").alias("spellings"),
                            "n_books", "n_ratings")


def author_audience(ratings: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """Per author with registered readers: their number, median age and most frequent location.

    A reader counts once per author, whatever the number of ratings. Readers are
    stored where several steps go on from them, so that no join runs twice.
    """
    written = books.select("isbn", "book_author").distinct()
    readers = salted_join(ratings.select("user_id", "isbn"), written, "isbn", ["user_id"])
    readers = materialize(readers.select("book_author", "user_id").distinct(), "author_readers")
    known = salted_join(readers, R.distinct_users(users.select("user_id", "location", "age")), "user_id", ["book_author"])
    known = materialize(known.select("book_author", "location", "age"), "known_readers")
    by_location = known.groupBy("book_author", "location").agg(F.count(F.lit(1)).alias("n"))
    top = by_location.groupBy("book_author").agg(F.min(F.struct((-F.col("n")).alias("order"), "location")).alias("top"))
    ages = known.groupBy("book_author").agg(
        F.count(F.lit(1)).alias("n_readers"), F.count("age").alias("n_with_age"), F.median("age").alias("median_age"))
    return ages.join(top, "book_author").select(
        "book_author", "n_readers", "n_with_age", "median_age", F.col("top.location").alias("top_location"),
        (-F.col("top.order")).alias("n_top_location"))
