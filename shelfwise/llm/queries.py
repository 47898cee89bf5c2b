"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one lazy DataFrame over
the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    byte_bpe,
    exact_dedup,
    fill_in_middle,
    hard_negatives,
    near_dedup,
    packing,
    secrets,
    sharding,
    streaming_bpe,
    token_counts,
    top_products,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the copy of its text that stays and how many copies there are."""
    report = exact_dedup.duplicate_report(_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each kind it holds and where they are."""
    found = secrets.secret_spans(_table(spark, data_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*secrets.STRONG))

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.STRONG],
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the smallest document id of its class of near-duplicates."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the tokenised documents with its place in a training sequence."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; shards are balanced by bytes."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest products of every fiftieth vector with all other vectors."""
    vectors = top_products.scaled_vectors(_table(spark, data_dir, "embeddings"))
    return top_products.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer_file("word_bpe_49k.json"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model fitted on four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = toxicity.fit_labelled(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_texts(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def hard_negatives_of_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, with a seventh of the labels wrong."""
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.labelled_vectors(_table(spark, data_dir, "embeddings"), wrong)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def streamed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's streamed token ids and of the text they decode to."""
    path = _tokenizer_file("byte_bpe_50k.json")
    decoded = streaming_bpe.decode_ids(streaming_bpe.encode_texts(_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of the example and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
