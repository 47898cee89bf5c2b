"""Matching damaged isbns to known books.

Exports carry isbns with blanks, quotes or backslashes, a lower-case x, a 978
prefix, or a missing or wrong check digit. What all these spellings share is the
core: the nine digits before the check digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def isbn_core(isbn: Column) -> Column:
    """The nine digits that identify a book, or null if the text holds no isbn."""
    kept = F.regexp_replace(isbn, "[^0-9Xx]", "")
    short = F.when((F.length(kept) > 10) & kept.startswith("978"), F.substring(kept, 4, 1 << 30)).otherwise(kept)
    return F.when(short.rlike(r"^[0-9]{9}[0-9Xx]?\z"), F.substring(short, 1, 9))


def isbn_reconciliation(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Per isbn in ratings: its number of ratings, and the book it means.

    ``match`` is 'exact' for an isbn that books holds as it is, 'repaired' for one
    that shares its core with a book (the smallest isbn of several), else 'none'.
    Ratings are counted per isbn before any join, so hot isbns cost one row.
    """
    rated = ratings.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings"))
    known = books.select("isbn").distinct()
    by_core = known.groupBy(isbn_core(F.col("isbn")).alias("core")).agg(F.min("isbn").alias("repaired"))
    # An isbn without core is no core either, so it stands in for one and spreads such rows.
    core = F.coalesce(isbn_core(F.col("isbn")), F.col("isbn"))
    matched = rated.join(known.select("isbn", F.col("isbn").alias("exact")), "isbn", "left").withColumn(
        "core", core).join(by_core, "core", "left")
    match = F.when(F.col("exact").isNotNull(), "exact").when(F.col("repaired").isNotNull(), "repaired").otherwise("none")
    return matched.select("isbn", "n_ratings", match.alias("match"), F.coalesce("exact", "repaired").alias("book_isbn"))
