"""Handing texts to Python in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Characters of text worked on at once; one longer text makes a batch of its own.
BATCH_CHARS = 2_000_000


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the record batches with their texts; the text is the last column."""
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        sizes = np.cumsum(np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]))
        start = 0
        while start < len(column):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + BATCH_CHARS, "right")))
            yield batch.slice(start, stop - start), column.slice(start, stop - start).to_pylist()
            start = stop


def map_texts(
    docs: DataFrame, keys: list[str], work: Callable[[list[str]], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """The key columns beside the columns that ``work`` makes of each batch of texts.

    Null texts arrive as empty ones. ``schema`` describes the made columns.
    """
    named = [docs[key].alias(f"key{i}") for i, key in enumerate(keys)]
    rows = docs.select(*named, F.coalesce(docs["text"], F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            made = work(texts)
            columns = [batch.column(i) for i in range(len(keys))] + list(made.values())
            yield pa.RecordBatch.from_arrays(columns, [*keys, *made])

    fields = [StructField(key, docs.schema[key].dataType) for key in keys]
    return rows.mapInArrow(run, StructType([*fields, *StructType.fromDDL(schema)]))


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column from its concatenated values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))
