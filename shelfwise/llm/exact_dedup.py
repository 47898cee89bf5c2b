"""Exact deduplication of texts that stays balanced when one text is very common.

Copies are combined in three steps: within each input task, within salted
digest groups, and then across the salts of a digest. Every step groups by the
full text beside its digest, so a digest shared by two texts never merges them.
A text that makes up a third of the corpus reaches the last step as one row
per salt.

Null texts count as empty texts. Rows that repeat both id and text are the
same document and share its decision. A null id never wins over another id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

SALTS = 16


def sha256_digest(text: Column) -> Column:
    """The SHA-256 of a text's UTF-8 bytes, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def _salted(docs: DataFrame, digest: Callable[[Column], Column], salts: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", text.alias("text"), digest(text).alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    )


def text_groups(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256_digest, salts: int = SALTS
) -> DataFrame:
    """One row per distinct text: digest, text, keep_id (the largest id), group_size."""
    winners = (
        _salted(docs, digest, salts)
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    )
    return winners.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size")
    )


def duplicate_report(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256_digest, salts: int = SALTS
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest.

    ``docs`` needs the columns doc_id and text; others are ignored. The
    document with the largest id of each text stays. Only the narrow table of
    repeated digests is joined back to the documents; digests that stand for
    several texts are looked up by text instead.
    """
    groups = materialize(
        text_groups(docs, digest, salts).select("digest", "keep_id", "group_size"), "text-groups"
    )
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    rows = docs.select("doc_id", digest(F.coalesce("text", F.lit(""))).alias("digest"))
    repeated = groups.where("group_size > 1")
    if not shared.isEmpty():
        texts = _salted(docs, digest, salts).join(shared, "digest", "left_semi")
        by_text = text_groups(texts, digest, salts)
        clashing = texts.join(by_text, ["digest", "text"]).select("doc_id", "digest", "keep_id", "group_size")
        rows = rows.join(shared, "digest", "left_anti")
        repeated = repeated.join(shared, "digest", "left_anti")
    else:
        clashing = None
    found = rows.join(repeated, "digest", "left").select(
        "doc_id",
        "digest",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
    )
    if clashing is not None:
        found = found.unionByName(clashing)
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The documents that stay, one per distinct text, with all their columns.

    The whole row of the document with the largest id travels through the same
    three steps, so no join is needed.
    """
    text = F.coalesce("text", F.lit(""))
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), F.col("doc_id").alias("id"))
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    rest = F.struct(others.alias("columns"), F.col("text").isNull().alias("is_null"))
    rows = docs.select(
        text.alias("text"),
        sha256_digest(text).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
        order.alias("order"),
        rest.alias("rest"),
    )
    best = [F.max_by("rest", "order").alias("rest"), F.max("order").alias("order")]
    winners = rows.groupBy("digest", "salt", "text").agg(*best).groupBy("digest", "text").agg(*best)
    return winners.select(
        *[
            F.when(~F.col("rest.is_null"), F.col("text")).alias(c) if c == "text" else F.col("rest.columns").getField(c).alias(c)
            for c in docs.columns
        ]
    )
