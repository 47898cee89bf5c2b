"""Declared schemas of the tables and a Parquet reader for them.

The dumps keep every key as a string, as exported, so leading zeros, a
trailing ``x`` and surrounding blanks survive and compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOKS_SCHEMA = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("book_title", T.StringType()),
    T.StructField("book_author", T.StringType()),
    T.StructField("year_publication", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("image_s", T.StringType()),
    T.StructField("image_m", T.StringType()),
    T.StructField("image_l", T.StringType()),
])

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("book_rating", T.IntegerType()),
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

DUMP_FILES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dump", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.BinaryType()),
])

SCHEMAS = {
    "books": BOOKS_SCHEMA,
    "users": USERS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "rating_exports": FEED_LINES_SCHEMA,
    "dump_files": DUMP_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Passing the schema skips footer-based inference and fixes column types;
    Catalyst still prunes columns and pushes filters into the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "books")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def rating_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_exports")


def dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_files")
