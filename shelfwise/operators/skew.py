"""Joins that stay balanced when a few keys hold a large share of the rows.

A key can hold a third of a fact table (one user rates a tenth of all books
here). A plain shuffle join sends all of that key's rows to one task. The
salted join below finds the hot keys first, those with more rows than an
average shuffle partition, from a partially aggregated count of the key
columns. Each is spread over as many salts as average partitions it would
fill, and the matching rows of the other side, few per key, are copied once
per salt. Cold keys join as usual (salt 0), so this is one shuffle join on
(key, salt).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import materialize


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def dealt(ratings: DataFrame) -> DataFrame:
    """The ratings spread evenly over the shuffle partitions.

    A file of ratings has many rows per MB. A task that counts keys straight from
    it must hold all keys of its part of the file, and these parts grow with the
    table. After this, a task holds at most the keys of one shuffle partition.
    """
    return ratings.repartition(shuffle_partitions(ratings.sparkSession), "user_id", "isbn")


def hot_keys(df: DataFrame, keys: list[str], mass: str | None = None) -> DataFrame:
    """The keys that hold more than an average shuffle partition, with their ``share``.

    A key's share is that of its rows, or of the column ``mass`` summed over
    them. There are fewer such keys than shuffle partitions, so the result may
    be broadcast.
    """
    amount = F.sum(mass) if mass else F.count(F.lit(1))
    total = df.select(amount).scalar()
    counts = df.groupBy(*keys).agg(amount.alias("amount"))
    share = F.col("amount") / total
    return counts.select(*keys, share.alias("share")).filter(
        F.col("share") > 1 / shuffle_partitions(df.sparkSession))


def _with_salts(df: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """The rows with ``_salts``, the number of salts of their key."""
    salts = F.ceil(F.col("share") * shuffle_partitions(df.sparkSession)).cast("int")
    few = F.broadcast(hot.select(*keys, salts.alias("_salts")))
    return df.join(few, keys, "left").withColumn("_salts", F.coalesce("_salts", F.lit(1)))


def spread(df: DataFrame, keys: list[str], salt_columns: list[str], hot: DataFrame) -> DataFrame:
    """The rows with a ``_salt`` from a hash of ``salt_columns``: 0 for cold keys,
    and as many values as average partitions for a hot one. The hash is
    deterministic, so a recomputed task assigns the same salts."""
    salt = F.pmod(F.xxhash64(*salt_columns), F.col("_salts")).cast("int")
    return _with_salts(df, keys, hot).withColumn("_salt", salt).drop("_salts")


def salted_join(big: DataFrame, small: DataFrame, keys: str | list[str], salt_columns: list[str],
                hot: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Equi-join (inner or left) of ``big`` and ``small`` on ``keys`` with hot keys salted.

    A hot key's rows in ``big`` are spread over its salts; its rows in
    ``small`` are repeated for every salt. Bag semantics are kept: each pair
    of matching rows appears exactly once. The hot keys are found once and
    stored (a few rows), so both sides read the same list; a caller that
    already knows them (a fitted model knows its frequent terms) passes
    ``hot``, a result of ``hot_keys``, instead.
    """
    keys = [keys] if isinstance(keys, str) else keys
    if hot is None:
        hot = materialize(hot_keys(big, keys), "hot_keys")
    salted_small = _with_salts(small, keys, hot).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return spread(big, keys, salt_columns, hot).join(salted_small, [*keys, "_salt"], how).drop("_salt")
