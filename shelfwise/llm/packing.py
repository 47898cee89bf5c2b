"""Packing tokenised documents into training sequences of a fixed length.

Pieces are placed by the sum-of-squares rule: with N(g) open sequences that
have g tokens left, a piece goes where the sum of all N(g) squared becomes
smallest. The rule keeps many different gaps open, so later pieces find one
that they fill exactly. A new sequence is begun only when no open one has room,
and longer pieces go first.

The pieces are dealt by a hash into groups of about ``GROUP`` pieces, each
packed by one task. The number of groups follows the number of pieces; each
group leaves only a few sequences unfilled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import text_batches
from shelfwise.session import materialize

CAPACITY = 2048
GROUP = 40_000
END_OF_TEXT = 0
NONE_OPEN = np.iinfo(np.int64).max

#: How the rank files' vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The documents as pieces of at most ``capacity`` tokens.

    Columns: doc_id, piece (from 0), start (tokens of the document before it),
    length, and ids (little-endian unsigned 32-bit integers). Each document
    ends with ``END_OF_TEXT``, so an empty or null text is that token alone.
    Of a longer document all pieces but the first are full.
    """
    ranks = read_ranks(ranks_path)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch, texts in text_batches(batches):
            row, piece, start, length, ids = [], [], [], [], []
            for at, text in enumerate(texts):
                tokens = np.append(encoding.encode_to_numpy(text, disallowed_special=()), END_OF_TEXT).astype("<u4")
                cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(at), piece.append(k), start.append(a), length.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def sum_of_squares(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    counts = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for at, size in enumerate(lengths.tolist()):
        # Moving a sequence from gap g to g - size changes the sum by 2 (N(g - size) - N(g)) + 2,
        # or by one less where that fills it.
        change = 2 * (counts[: capacity + 1 - size] - counts[size:]) + 2
        change[0] -= 1
        change[counts[size:] == 0] = NONE_OPEN
        chosen = int(np.argmin(change))
        if change[chosen] == NONE_OPEN:
            gap, own, made = capacity, made, made + 1
        else:
            gap = chosen + size
            own = waiting[gap].pop()
            counts[gap] -= 1
        sequence[at], offset[at] = own, capacity - gap
        if gap > size:
            waiting[gap - size].append(own)
            counts[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """The pieces with sequence_id and offset, the place in their sequence.

    ``pieces`` needs a column length between 1 and ``capacity``; all its
    columns are kept. Sequence numbers are distinct but not consecutive, and
    offsets have no gaps.
    """
    pieces = materialize(pieces.withColumn("_piece_id", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(pieces.count() / group))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "_piece_id"], ascending=[False, True])
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), capacity)
        return pd.DataFrame(
            {"_piece_id": rows["_piece_id"], "sequence_id": sequence * groups + key[0], "offset": offset}
        )

    placed = (
        pieces.select("_piece_id", "length", F.pmod(F.xxhash64("_piece_id"), F.lit(groups)).alias("_group"))
        .groupBy("_group")
        .applyInPandas(place, "_piece_id long, sequence_id long, offset long")
    )
    return pieces.join(placed, "_piece_id").drop("_piece_id")
