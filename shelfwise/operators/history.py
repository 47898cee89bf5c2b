"""What the exports say about the past: the location a user had when a rating
was exported, and the versions a rating went through.

Both take the typed rows of the load jobs. Only export times count; when a file
landed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.skew import salted_join


def locations_as_of(moments: DataFrame, user_rows: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, exported_at, location, location_since) for distinct moments of users.

    The latest users line exported by then gives the location; of lines exported
    together, the one with the greatest file_name, then the highest line_no. A
    user without such a line has the location of the users dump, if any, and no
    location_since.

    Lines and moments of a user are put in one order, and each moment takes the
    last line before it. A user has at most one line and one moment per export
    time there, however many ratings it has.
    """
    lines = user_rows.groupBy("user_id", "exported_at").agg(
        F.max_by(F.struct("location", F.col("exported_at").alias("since")), F.struct("file_name", "line_no")).alias("line"))
    asked = moments.select("user_id", "exported_at", F.lit(None).cast(lines.schema["line"].dataType).alias("line"))
    both = lines.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    so_far = Window.partitionBy("user_id").orderBy("exported_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("line", F.last("line", ignorenulls=True).over(so_far)).filter("asked")
    dumped = users.groupBy("user_id").agg(F.min("location").alias("dumped"))
    location = F.when(F.col("line").isNull(), F.col("dumped")).otherwise(F.col("line.location"))
    return found.join(dumped, "user_id", "left").select(
        "user_id", "exported_at", location.alias("location"), F.col("line.since").alias("location_since"))


def ratings_with_location_as_of(rating_rows: DataFrame, user_rows: DataFrame, users: DataFrame) -> DataFrame:
    """Each exported rating with its user's location at its export time.

    The location is worked out once per user and export time and then joined to
    the ratings, with hot users' exports salted.
    """
    moments = rating_rows.select("user_id", "exported_at").distinct()
    located = locations_as_of(moments, user_rows, users)
    joined = salted_join(rating_rows, located, ["user_id", "exported_at"], ["file_name", "line_no"])
    return joined.select("file_name", "line_no", "user_id", "isbn", "book_rating", "exported_at",
                         "location", "location_since")


def rating_versions(rating_rows: DataFrame) -> DataFrame:
    """Every version of each (user_id, isbn) rating with the export that began it.

    A file says one rating per pair, that of its last line. Files follow each
    other by exported_at, then file_name, and one that repeats the rating before
    it begins no version. ``replaced_at`` is when the next version began.
    """
    pair = ["user_id", "isbn"]
    per_file = rating_rows.groupBy(*pair, "exported_at", "file_name").agg(
        F.max_by("book_rating", "line_no").alias("book_rating"))
    order = Window.partitionBy(*pair).orderBy("exported_at", "file_name")
    before = F.lag("book_rating").over(order)
    changes = per_file.withColumn("before", before).filter("before IS NULL OR before <> book_rating")
    return changes.select(
        *pair, F.row_number().over(order).alias("version"), "book_rating", "file_name", "exported_at",
        F.lead("exported_at").over(order).alias("replaced_at"))
