"""Byte-level BPE encoding and decoding.

Each pre-token is merged with a queue of ranks. A bucket per merge rank holds
the positions where that merge is possible, and a bitmap in two levels marks
the buckets in use, so the lowest rank is found with two find-first-set steps
whatever the length of the pre-token. Positions form a
linked list. An entry whose pair has changed since is stale and skipped. A
pre-token of n bytes therefore takes about n steps, where searching all pairs
for each merge takes n squared.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfwise.llm.batches import map_texts
from shelfwise.llm.packing import SPLIT, read_ranks

_EXACT = regex.compile(SPLIT)
#: The same for texts in which all numerals are decimal digits and white space is no control separator.
_QUICK = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Encoded pre-tokens remembered by a task, and the longest one worth it.
_KEPT, _KEPT_CHARS = 600_000, 32


def _unusual() -> re.Pattern[str]:
    """Matches the characters that the quick pattern may sort differently."""
    odd = [chr(i) for i in range(0x10000) if unicodedata.category(chr(i)) in ("No", "Nl") or 0x1C <= i <= 0x1F]
    return re.compile("[" + "".join(map(re.escape, odd)) + "\U00010000-\U0010ffff]")


def split_text(text: str, unusual: re.Pattern[str]) -> list[str]:
    """The pre-tokens of a text, none of which merges across its ends."""
    return (_EXACT if unusual.search(text) else _QUICK).findall(text)


def merge(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token.

    ``buckets`` holds the positions per rank. Bit r % 256 of ``marks[r // 256]``
    is set while bucket r is in use, and bit w of ``words`` while ``marks[w]`` has
    any bit set.
    """
    if token in ranks:
        return [ranks[token]]
    size, rank_of = len(token), ranks.get
    after, before = list(range(1, size + 2)), list(range(-1, size))
    pair = [rank_of(token[i : i + 2], -1) for i in range(size - 1)]
    pair.append(-1)
    buckets: dict[int, list[int]] = {}
    marks, words = [0] * (len(ranks) // 256 + 1), 0
    for at, rank in enumerate(pair):
        if rank in buckets:
            buckets[rank].append(at)
        elif rank >= 0:
            buckets[rank] = [at]
            marks[rank >> 8] |= 1 << (rank & 255)
            words |= 1 << (rank >> 8)
    while words:
        word = (words & -words).bit_length() - 1
        mark = marks[word]
        rank = word << 8 | (mark & -mark).bit_length() - 1
        bucket = buckets[rank]
        if len(bucket) > 1:
            at = heappop(bucket)
        else:
            at = bucket[0]
            del buckets[rank]
            marks[word] = mark = mark & (mark - 1)
            if not mark:
                words &= words - 1
        if pair[at] != rank:
            continue
        gone = after[at]
        end = after[at] = after[gone]
        pair[gone] = pair[at] = -1
        left = before[at]
        changed = (at,) if left < 0 else (left, at)
        if end < size:
            before[end] = at
        else:
            changed = changed[:-1]
        for at in changed:
            pair[at] = rank = rank_of(token[at : after[after[at]]], -1)
            if rank in buckets:
                heappush(buckets[rank], at)
            elif rank >= 0:
                buckets[rank] = [at]
                marks[rank >> 8] |= 1 << (rank & 255)
                words |= 1 << (rank >> 8)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[token[at : after[at]]])
        at = after[at]
    return ids


class ByteBpe(dict):
    """Encodes texts; as a dict it holds the packed ids of frequent pre-tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.unusual = _unusual()

    def __missing__(self, part: str) -> bytes:
        ids = merge(part.encode(), self.ranks)
        ids = pack(f"<{len(ids)}I", *ids)
        if len(part) <= _KEPT_CHARS and len(self) < _KEPT:  # frequent ones come early
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join([self[part] for part in split_text(text, self.unusual)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


#: The coder of this Python process, by path; later tasks go on with its memory of pre-tokens.
_coders: dict[str, ByteBpe] = {}


def _coder(path: str, ranks: dict[bytes, int]) -> ByteBpe:
    if path not in _coders:
        _coders[path] = ByteBpe(ranks)
    return _coders[path]


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row per document: doc_id and ids, packed as 32-bit integers.

    Null texts count as empty ones, which have no ids.
    """
    ranks = read_ranks(ranks_path)

    def work(texts: list[str]) -> dict[str, pa.Array]:
        return {"ids": pa.array(map(_coder(ranks_path, ranks).encode, texts), pa.binary())}

    return map_texts(docs, ["doc_id"], work, "ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode_texts`` with the column bytes, the decoded text in UTF-8."""
    ranks = read_ranks(ranks_path)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_path, ranks)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [coder.decode(ids.as_buffer()) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "bytes"])

    return encoded.mapInArrow(run, f"{kinds}, bytes binary")
