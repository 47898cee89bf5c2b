"""Turning a folder's documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
stored and read again as the next stage's documents. All stages but the last
keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import exact_dedup, near_dedup, packing, secrets, toxicity
from shelfwise.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a model fitted on the folder's labels does not find toxic."""
    model = toxicity.fit_labelled(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = "toxicity" + "_" * max(map(len, docs.columns))  # longer than any name of the documents
    return toxicity.score_texts(docs, model, docs.columns, score).where(f"{score} < 0.5").drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near copies of others that stay."""
    return near_dedup.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts masked."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.token_pieces(docs, ranks))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's documents after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
