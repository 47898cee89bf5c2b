"""Encoding and decoding texts with merges, piece by piece in constant memory.

A merge at the end of a string can change tokens before it, but only so far
back: the merge list bounds the distance, its sufficient lookahead. The encoder
therefore merges a window of the text, hands out the tokens that end at least
that far before the window's end, which nothing to come can change, and goes on
behind them. Tokens after a token's end do not depend on what lies before it.
So a run of letters of any length takes time in proportion to its length, and
memory for one window.

The decoder turns tokens into bytes and keeps the first bytes of an unfinished
character until the rest arrives. What is no UTF-8 becomes U+FFFD.

Files are those of the tokenizers library with byte-level BPE. The text of an
added token, such as a special one, is that token. Null texts count as empty.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.llm.batches import map_texts
from shelfwise.llm.packing import SPLIT
from shelfwise.llm.token_counts import byte_letters

#: Characters of a text taken at once.
PIECE = 1 << 16
#: Encoded pre-tokens remembered by a task, and the longest one worth it.
_KEPT, _KEPT_CHARS = 500_000, 32
#: How a pre-token goes on that has reached the end of a piece.
_RUNS = [regex.compile(rf"{kind}*") for kind in (r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]")]
_SPACES = _RUNS[2]
_split = regex.compile(SPLIT).findall


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of a string its tokens may still change.

    Suppose two strings begin alike, and their tokens agree up to some place. A
    merge (u, v) there, which only one string has, moves that place back by the
    length of u. The next merge to do so comes later in the list, and its right
    part begins with u. The longest such chain is the bound. Each merge must make a
    new token out of bytes and earlier tokens.
    """
    left: dict[bytes, bytes] = {}
    reach: dict[bytes, int] = {}
    for u, v in merges:
        if u + v in left or not all(len(part) == 1 or part in left for part in (u, v)):
            raise ValueError(f"the merge of {u!r} and {v!r} does not make a new token of earlier ones")
        before, part = reach.get(v, 0), v
        while part in left:
            part = left[part]
            before = max(before, reach.get(part, 0))
        reach[u] = max(reach.get(u, 0), len(u) + before)
        left[u + v] = u
    return max(reach.values(), default=0)


class Vocabulary(dict):
    """The merges of a tokenizer file; as a dict it holds the ids of frequent pre-tokens."""

    def __init__(self, file: str) -> None:
        super().__init__()
        content = json.loads(file)
        letters, ids = byte_letters(), content["model"]["vocab"]
        byte_of = {letter: b for b, letter in enumerate(letters)}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]

        def as_bytes(token: str) -> bytes:
            return bytes(map(byte_of.__getitem__, token))

        self.single = [ids[letter] for letter in letters]
        self.merged = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.lookahead = sufficient_lookahead([(as_bytes(a), as_bytes(b)) for a, b in pairs])
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.tokens = {i: as_bytes(token) for token, i in ids.items() if token not in self.added}
        self.tokens |= {i: token.encode() for token, i in self.added.items()}
        #: Bytes merged at once; the first tokens of a window always fit before its lookahead.
        self.window = 4 * max(self.lookahead, *map(len, self.tokens.values()))
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_text = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def __missing__(self, part: str) -> list[int]:
        ids = Run(self).feed(part.encode(), True)
        if len(part) <= _KEPT_CHARS and len(self) < _KEPT:  # frequent ones come early
            self[part] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """The ids of a byte string, merged by rank and then from the left."""
        ids = [self.single[b] for b in data]
        find, size = self.merged.get, len(ids)
        queue = [(*found, at) for at in range(size - 1) if (found := find((ids[at], ids[at + 1])))]
        heapify(queue)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while queue:
            _, made, at = heappop(queue)
            gone = after[at]
            if ids[at] < 0 or gone == size or find((ids[at], ids[gone]), (0, -1))[1] != made:
                continue  # one of the two has been merged since
            ids[at], ids[gone] = made, -1
            end = after[at] = after[gone]
            if end < size:
                before[end] = at
                if found := find((made, ids[end])):
                    heappush(queue, (*found, at))
            if (start := before[at]) >= 0 and (found := find((ids[start], made))):
                heappush(queue, (*found, start))
        return [i for i in ids if i >= 0]


class Run:
    """The encoder of one pre-token, whose bytes may arrive in several pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.rest = vocabulary, b""

    def feed(self, data: bytes, last: bool) -> list[int]:
        """The ids that are certain by now; all that are left if this piece is the last."""
        known, data = self.vocabulary, self.rest + data
        ids, at = [], 0
        while len(data) - at > known.window:
            end = at
            for i in known.merge(data[at : at + known.window]):
                end += len(known.tokens[i])
                if end > at + known.window - known.lookahead:
                    end -= len(known.tokens[i])
                    break
                ids.append(i)
            at = end
        self.rest = b"" if last else data[at:]
        return ids + known.merge(data[at:]) if last else ids


class Encoder:
    """The encoder of one text, which may arrive in several pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        #: What may be the beginning of an added token, and what may go on as a pre-token.
        self.held = self.rest = ""
        #: The pre-token that is open if it is a long one, and what it goes on with.
        self.run: tuple[Run, regex.Pattern[str]] | None = None

    def feed(self, piece: str, last: bool = False) -> list[int]:
        """The ids that are certain by now; all that are left if this piece is the last."""
        added, ids = self.vocabulary.added, []
        *before, rest = self.vocabulary.added_text.split(self.held + piece)
        for text, token in zip(before[::2], before[1::2]):
            ids += self._plain(text, True)
            ids.append(added[token])
        most = 0 if last else min(len(rest), max(map(len, added), default=1) - 1)
        begun = (k for k in range(most, 0, -1) if any(token.startswith(rest[-k:]) for token in added))
        cut = len(rest) - next(begun, 0)
        self.held = rest[cut:]
        return ids + self._plain(rest[:cut], last)

    def _plain(self, text: str, last: bool) -> list[int]:
        """The certain ids of text without added tokens. ``last`` if one follows, or the end."""
        text, self.rest, ids = self.rest + text, "", []
        if self.run:
            run, more = self.run
            end = more.match(text).end()
            is_open = end == len(text) and not last
            if more is _SPACES and (is_open or end < len(text)):
                end -= 1  # the last space before a word belongs to the word
            ids = run.feed(text[:end].encode(), not is_open)
            text = text[end:]
            if is_open:
                self.rest = text
                return ids
            self.run = None
        parts, uncertain = _split(text), []
        # A pre-token is certain once more than two characters follow it.
        while not last and parts and sum(map(len, uncertain)) <= 2:
            uncertain.append(parts.pop())
        ids += chain.from_iterable(map(self.vocabulary.__getitem__, parts))
        self.rest = "".join(reversed(uncertain))
        if len(uncertain) == 1 and len(self.rest) > max(3, PIECE // 2):
            more = next(kind for kind in _RUNS if kind.fullmatch(self.rest[-1]))
            self.run = Run(self.vocabulary), more
            end = len(self.rest) - (more is _SPACES)
            ids += self.run[0].feed(self.rest[:end].encode(), False)
            self.rest = self.rest[end:]
        return ids


#: The vocabulary of this Python process, by path; later tasks go on with its memory of pre-tokens.
_vocabularies: dict[str, Vocabulary] = {}


def _vocabulary(path: str, file: str) -> Vocabulary:
    if path not in _vocabularies:
        _vocabularies[path] = Vocabulary(file)
    return _vocabularies[path]


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """One row per document: doc_id and ids, packed as little-endian unsigned 32-bit integers."""
    with open(path, encoding="utf-8") as lines:
        file = lines.read()

    def encode(text: str) -> bytes:
        encoder = Encoder(_vocabulary(path, file))
        pieces = [encoder.feed(text[at : at + PIECE], at + PIECE >= len(text)) for at in range(0, len(text), PIECE)]
        return b"".join(np.array(ids, "<u4").tobytes() for ids in pieces)

    return map_texts(docs, ["doc_id"], lambda texts: {"ids": pa.array(map(encode, texts), pa.binary())}, "ids binary")


def decode_pieces(pieces: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of a row of ids that arrives in pieces."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in pieces:
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids.tolist())))
    yield decoder.decode(b"", True)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """The rows of ``encode_texts`` with the column text, which the ids stand for."""
    with open(path, encoding="utf-8") as lines:
        file = lines.read()

    def decode(ids: pa.BinaryScalar, tokens: dict[int, bytes]) -> str:
        ids = np.frombuffer(ids.as_buffer(), "<u4")
        return "".join(decode_pieces((ids[at : at + PIECE] for at in range(0, len(ids), PIECE)), tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(path, file).tokens
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = pa.array([decode(ids, tokens) for ids in part["ids"]], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, StructType([*encoded.select("doc_id", "ids").schema, StructField("text", StringType())])
    )
