"""Reading a labelled review corpus kept as text files, one review per line.

Each file holds the reviews of one split and one class (for example a
positive training file and a negative test file). Every line, blank ones
included, is a review; the file decides its split and label. Files are
concatenated with duplicates kept, and every review gets a doc_id built from
its file and its position in the scan, stored once so that later branches
of a job see the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import materialize


def labelled_lines(spark: SparkSession, path: str, split: str, label: float) -> DataFrame:
    """The lines of the text files under ``path`` as reviews of one split and label."""
    lines = spark.read.text(path)
    return lines.select(
        F.lit(split).alias("split"), F.lit(float(label)).alias("label"),
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("source"),
    )


def union_corpora(parts: list[DataFrame]) -> DataFrame:
    """Concatenate labelled parts, keeping duplicate reviews."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_labelled_corpus(spark: SparkSession, files: dict[tuple[str, float], str]) -> DataFrame:
    """(doc_id, split, label, text) for the files given as {(split, label): path}.

    Line order inside a file is kept by the scan, so
    ``monotonically_increasing_id`` gives distinct ids; the corpus is stored
    right after they are assigned, since recomputing the scan could number
    lines differently.
    """
    parts = [labelled_lines(spark, path, split, label) for (split, label), path in sorted(files.items())]
    numbered = union_corpora(parts).withColumn("doc_id", F.monotonically_increasing_id())
    return materialize(numbered.select("doc_id", "split", "label", "text"), "labelled_corpus")
