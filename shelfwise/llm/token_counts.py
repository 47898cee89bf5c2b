"""Counting the word pieces of texts without building them.

A word is cut greedily into the longest pieces of a vocabulary. An automaton
does this in one pass over the word: a trie of the vocabulary in which every
node also knows where to go on when no longer piece fits (its failure link) and
how many pieces are complete by then. The count of a word is the sum of the
counts met on the way, and no character is read twice.
"""

from __future__ import annotations

import json
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.batches import map_texts

#: Ends every word; vocabularies of word pieces write it as below.
END, END_MARK = "\0", "</w>"
UNKNOWN = 1

WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
_KEPT, _KEPT_CHARS = 400_000, 32


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def read_pieces(path: str) -> list[str]:
    """The vocabulary of a tokenizer file with word ends, each end as ``END``."""
    with open(path, encoding="utf-8") as file:
        return [piece.replace(END_MARK, END) for piece in json.load(file)["model"]["vocab"]]


class PieceCounter(dict):
    """Counts the pieces of words; as a dict it holds the counts of frequent words."""

    def __init__(self, pieces: list[str]) -> None:
        super().__init__()
        self.letters = dict(enumerate(byte_letters()))
        self.step: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for letter in piece:
                follower = self.step[node].get(letter)
                if follower is None:
                    follower = self.step[node][letter] = len(self.step)
                    self.step.append({})
                    whole.append(False)
                node = follower
            whole[node] = node > 0
        # Where to go on after a mismatch, and the pieces completed by it. -1: the text can't be cut here.
        self.fail, self.popped = [-1] * len(self.step), [0] * len(self.step)
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for letter, follower in self.step[node].items():
                waiting.append(follower)
                if whole[follower]:
                    self.fail[follower], self.popped[follower] = 0, 1
                    continue
                at, popped = self.fail[node], self.popped[node]
                while at >= 0 and letter not in self.step[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[follower], self.popped[follower] = self.step[at][letter], popped

    def __missing__(self, word: str) -> int:
        found = self.count(word.encode().decode("latin-1").translate(self.letters))
        if len(word) <= _KEPT_CHARS:
            if len(self) >= _KEPT:
                self.clear()
            self[word] = found
        return found

    def count(self, word: str) -> int:
        """Pieces of one word in the vocabulary's letters; a word that can't be cut is one unknown piece."""
        node = total = 0
        for letter in word + END:
            while letter not in self.step[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return UNKNOWN
            node = self.step[node][letter]
        while node:
            total += self.popped[node]
            node = self.fail[node]
            if node < 0:
                return UNKNOWN
        return total


#: The counter of this Python process, by path.
_counters: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per document: doc_id, n_words, n_tokens.

    Texts are lower-cased and split into words, single digits and runs of other
    signs; white space is dropped. Null and empty texts have none.
    """
    pieces = read_pieces(vocabulary_path)

    def work(texts: list[str]) -> dict[str, pa.Array]:
        if vocabulary_path not in _counters:
            _counters[vocabulary_path] = PieceCounter(pieces)
        counter = _counters[vocabulary_path]
        words = [WORD.findall(text.lower()) for text in texts]
        counts = [sum([counter[word] for word in each]) for each in words]
        return {"n_words": pa.array([len(w) for w in words], pa.int64()), "n_tokens": pa.array(counts, pa.int64())}

    return map_texts(docs, ["doc_id"], work, "n_words long, n_tokens long")
