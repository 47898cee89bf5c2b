"""Scoring texts for toxicity with a small recurrent network.

A text is read in overlapping windows of words. Each word enters as three
numbers: how strongly the word itself points to toxic texts, and the highest
and the mean such figure of its character sequences, which also cover words
never seen. A bidirectional gated recurrent network reads the window, attention
pools its states, and the highest window decides on the text.

The network and its figures are fitted in numpy on a bounded sample of labelled
texts. Scoring covers every window of every text. Null texts count as empty;
a text without words scores like a window of padding.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import map_texts

#: Most labelled documents that the model is fitted on.
TRAINING_DOCUMENTS = 4000
WINDOW, STRIDE = 16, 8
HIDDEN = 8
GRAMS = (4, 5)
TABLE_BITS = 20
FOLDS = 5
STEPS, BATCH, RATE = 300, 256, 0.02
CHUNK = 4096

WORD = re.compile(r"\w+")
_WORDS_KEPT = 400_000


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def word_parts(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of the words, and of their character sequences with the word of each."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    shift = np.uint64(64 - TABLE_BITS)
    whole = np.add.reduceat(_scrambled(codes + (place.astype(np.uint64) << np.uint64(32))), starts) if words else codes
    rows, owners = [], []
    for size in GRAMS:
        first = np.flatnonzero(place + size <= np.repeat(sizes, sizes))
        mixed = np.full(len(first), size, np.uint64)
        for k in range(size):
            mixed = _scrambled(mixed * np.uint64(31) + codes[first + k])
        rows.append((mixed * np.uint64(0x9E3779B97F4A7C15)) >> shift)
        owners.append(np.repeat(np.arange(len(words)), sizes)[first])
    order = np.argsort(np.concatenate(owners), kind="stable")
    whole = (_scrambled(whole) * np.uint64(0x9E3779B97F4A7C15)) >> shift
    return whole.astype(np.int64), np.concatenate(rows).astype(np.int64)[order], np.concatenate(owners)[order]


@dataclass
class Evidence:
    """How strongly words and character sequences point to toxic texts, by table row."""

    words: np.ndarray
    grams: np.ndarray

    def of(self, words: list[str]) -> np.ndarray:
        """Three inputs per word."""
        whole, rows, owner = word_parts(words)
        counts = np.bincount(owner, minlength=len(words))
        highest, mean = np.zeros(len(words), np.float32), np.zeros(len(words), np.float32)
        if len(rows):
            some = counts > 0
            starts = (np.cumsum(counts) - counts)[some]
            highest[some] = np.maximum.reduceat(self.grams[rows], starts)
            mean[some] = np.add.reduceat(self.grams[rows], starts) / counts[some]
        return np.stack([self.words[whole], highest, mean], axis=1) if words else np.zeros((0, 3), np.float32)


def _evidence(parts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> Evidence:
    """Deviation of each row's toxic texts from what chance would give, in standard deviations."""
    rate, tables = toxic.mean(), []
    for kind in (0, 1):
        seen, bad = np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)
        for rows, label in zip(parts, toxic):
            seen[rows[kind]] += 1
            if label:
                bad[rows[kind]] += 1
        score = (bad - rate * seen) / np.sqrt(rate * (1 - rate) * seen + 1)
        tables.append((np.clip(score, -3, 9) / 3).astype(np.float32))
    return Evidence(*tables)


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts of so many words in a row: the word places of every window
    (-1 beyond the text), and the text of each window."""
    made = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(counts)), made)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made)
    inside = turn[:, None] * STRIDE + np.arange(WINDOW)
    places = np.where(inside < counts[text][:, None], inside + (np.cumsum(counts) - counts)[text][:, None], -1)
    return places.astype(np.int32), text


def only_used(table: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the table that the places name, and the places among those."""
    used, local = np.unique(places, return_inverse=True)
    return table[used[used >= 0]], local.reshape(places.shape) - (used[0] < 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Bidirectional gated recurrent network with attention pooling."""

    def __init__(self, inputs: int = 3, hidden: int = HIDDEN, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        scaled = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {"attend": scaled(2 * hidden), "out": scaled(2 * hidden), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {
                f"{way}_in": scaled(inputs, 3 * hidden),
                f"{way}_own": scaled(hidden, 3 * hidden),
                f"{way}_bias": np.zeros(3 * hidden, np.float32),
            }

    def _read(self, way: str, steps: list[np.ndarray], keep: list | None) -> list[np.ndarray]:
        """The states after each step. The gates are: update, reset, candidate."""
        h, own = self.hidden, self.weights[f"{way}_own"]
        state, states = np.zeros((len(steps[0]), h), np.float32), []
        for given in steps:
            gates = _sigmoid(given[:, : 2 * h] + state @ own[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h :] + (reset * state) @ own[:, 2 * h :])
            if keep is not None:
                keep.append((state, update, reset, new))
            state = state + update * (new - state)
            states.append(state)
        return states

    def given(self, table: np.ndarray) -> dict[str, np.ndarray]:
        """What each word adds to the gates of both directions; the last row is padding."""
        w, padding = self.weights, np.zeros((1, table.shape[1]), np.float32)
        return {way: np.concatenate([table, padding]) @ w[f"{way}_in"] + w[f"{way}_bias"] for way in "fb"}

    def logits(self, words: dict[str, np.ndarray], places: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit per window, whose words are rows of what ``given`` made; -1 is padding."""
        w, states = self.weights, []
        for way in "fb":
            given = words[way]
            order = places.T if way == "f" else places.T[::-1]
            kept: list | None = None if keep is None else []
            found = self._read(way, [given[at] for at in order], kept)
            states.append(found if way == "f" else found[::-1])
            if keep is not None:
                keep[way] = kept
        both = np.stack([np.concatenate(pair, axis=1) for pair in zip(*states)], axis=1)
        focus = both @ w["attend"]
        focus = np.where((places >= 0) | (places[:, :1] < 0), focus, -np.inf)
        share = np.exp(focus - focus.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        pooled = (share[:, :, None] * both).sum(axis=1)
        if keep is not None:
            keep |= {"both": both, "share": share, "pooled": pooled}
        return pooled @ w["out"] + w["bias"]

    def gradients(self, table: np.ndarray, places: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss for each weight."""
        w, h, keep = self.weights, self.hidden, {}
        wrong = (_sigmoid(self.logits(self.given(table), places, keep)) - labels) / len(labels)
        both, share = keep["both"], keep["share"]
        found = {"out": keep["pooled"].T @ wrong, "bias": wrong.sum(keepdims=True)}
        pooled = wrong[:, None] * w["out"]
        towards = (both * pooled[:, None, :]).sum(axis=2)
        focus = share * (towards - (share * towards).sum(axis=1, keepdims=True))
        found["attend"] = np.einsum("nt,nth->h", focus, both)
        each = share[:, :, None] * pooled[:, None, :] + focus[:, :, None] * w["attend"]
        table = np.concatenate([table, np.zeros((1, table.shape[1]), np.float32)])
        for way, side in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            own = w[f"{way}_own"]
            order = range(places.shape[1]) if way == "f" else range(places.shape[1])[::-1]
            into, onto, bias = np.zeros_like(w[f"{way}_in"]), np.zeros_like(own), np.zeros(3 * h, np.float32)
            carried = np.zeros((len(places), h), np.float32)
            for at, (state, update, reset, new) in reversed(list(zip(order, keep[way]))):
                carried = carried + each[:, at, side]
                candidate = carried * update * (1 - new**2)
                back = candidate @ own[:, 2 * h :].T
                gates = np.concatenate(
                    [carried * (new - state) * update * (1 - update), back * state * reset * (1 - reset)], axis=1
                )
                onto[:, : 2 * h] += state.T @ gates
                onto[:, 2 * h :] += (reset * state).T @ candidate
                given = np.concatenate([gates, candidate], axis=1)
                into += table[places[:, at]].T @ given
                bias += given.sum(axis=0)
                carried = carried * (1 - update) + back * reset + gates @ own[:, : 2 * h].T
            found |= {f"{way}_in": into, f"{way}_own": onto, f"{way}_bias": bias}
        return found


@dataclass
class ToxicityModel:
    evidence: Evidence
    network: Network
    #: Slope and offset that turn a text's highest logit into its calibrated one.
    scale: tuple[float, float] = (1.0, 0.0)

    def highest_logits(self, table: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The highest window logit of each text; ``rows`` gives the table row of every word."""
        places, text = windows_of(counts)
        places = np.append(rows, -1)[places]
        parts = []
        for at in range(0, len(places), CHUNK):
            some, local = only_used(table, places[at : at + CHUNK])
            parts.append(self.network.logits(self.network.given(some), local))
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        return np.maximum.reduceat(np.concatenate(parts), starts) if len(text) else np.zeros(0)


class Scorer(dict):
    """Scores texts; as a dict it holds the table rows of the words seen lately."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model, self.fresh = model, []
        self.table = np.zeros((0, 3), np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.fresh.append(word)
        return row

    def scores(self, texts: list[str]) -> np.ndarray:
        if len(self) > _WORDS_KEPT:
            self.clear()
            self.table = self.table[:0]
        words = [WORD.findall(text.lower()) for text in texts]
        counts = np.array([len(w) for w in words], np.int64)
        rows = np.fromiter((self[w] for each in words for w in each), np.int64, int(counts.sum()))
        self.table = np.concatenate([self.table, self.model.evidence.of(self.fresh)])
        self.fresh = []
        slope, offset = self.model.scale
        return _sigmoid(self.model.highest_logits(self.table, rows, counts).astype(np.float64) * slope + offset)


def _descend(weights: dict[str, np.ndarray], gradients, steps: int, rate: float) -> None:
    """Adam: update the weights in place with the gradients of each step."""
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        for k, g in gradients(step).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            change = (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
            weights[k] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)


def fit(texts: list[str], toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a model on labelled texts.

    The inputs of a training text come from evidence gathered on the other
    folds, as its own label would show in its rare words. A toxic text's window
    with the strongest input is an example of toxic text; of a clean text the
    strongest window and a random one are examples.
    """
    draw = np.random.default_rng(seed)
    toxic = np.asarray(toxic, bool)
    if not 0 < toxic.sum() < len(toxic):
        constant = Network(seed=seed)
        blank = np.zeros(1 << TABLE_BITS, np.float32)
        return ToxicityModel(Evidence(blank, blank), constant, (0.0, 20.0 if len(toxic) and toxic.all() else -20.0))
    # Each text is kept as its distinct words and their order, which takes far less memory than its words.
    distinct, sequences, parts = [], [], []
    for text in texts:
        own: dict[str, int] = {}
        order = [own.setdefault(intern(word), len(own)) for word in WORD.findall(text.lower())]
        distinct.append(list(own))
        sequences.append(np.array(order, np.int32))
        whole, grams, _ = word_parts(distinct[-1]) if own else (np.zeros(0, np.int64),) * 3
        parts.append((np.unique(whole).astype(np.int32), np.unique(grams).astype(np.int32)))
    fold = draw.permutation(len(texts)) % FOLDS
    table, counts = [np.zeros((0, 3), np.float32)], np.array([len(s) for s in sequences])
    made = 0
    for k in range(FOLDS):
        others = np.flatnonzero(fold != k)
        evidence = _evidence([parts[i] for i in others], toxic[others])
        for i in np.flatnonzero(fold == k):
            table.append(evidence.of(distinct[i]))
            sequences[i] = sequences[i] + np.int32(made)
            made += len(distinct[i])
    inputs, flat = np.concatenate(table), np.concatenate(sequences)
    places, text = windows_of(counts)
    places = np.append(flat, -1)[places]
    strength = np.append(inputs.max(axis=1), -9)[places].max(axis=1) + draw.random(len(places)) * 1e-3
    order = np.lexsort((strength, text))
    strongest = order[np.flatnonzero(np.diff(text[order], append=-1))]
    others = np.flatnonzero(~toxic[text])
    others = others[draw.permutation(len(others))[: len(texts)]]
    chosen = np.concatenate([strongest, others])
    labels = toxic[text[chosen]].astype(np.float32)
    network = Network(seed=seed)

    def gradients(step: int) -> dict[str, np.ndarray]:
        some = draw.integers(0, len(chosen), BATCH)
        return network.gradients(*only_used(inputs, places[chosen[some]]), labels[some])

    _descend(network.weights, gradients, STEPS, RATE)
    model = ToxicityModel(_evidence(parts, toxic), network)
    highest = model.highest_logits(inputs, flat, counts)
    line = {"slope": np.ones(1), "offset": np.zeros(1)}

    def calibration(step: int) -> dict[str, np.ndarray]:
        wrong = _sigmoid(line["slope"] * highest + line["offset"]) - toxic
        return {"slope": np.array([(wrong * highest).mean()]), "offset": np.array([wrong.mean()])}

    _descend(line, calibration, STEPS, RATE)
    model.scale = float(line["slope"][0]), float(line["offset"][0])
    return model


def fit_labelled(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on at most ``most`` labelled documents, drawn by a hash of their ids.

    ``labels`` has the columns doc_id and toxic (0 or 1). Rows with nulls are left out.
    """
    drawn = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(most)
    )
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        model = fit([text for _, _, text in found], np.array([toxic > 0 for _, toxic, _ in found], bool))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    # One task holds the bounded sample, so the driver only receives the fitted model.
    fitted = rows.select("doc_id", "toxic", "text").repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(fitted[0]["model"]) if fitted else fit([], np.zeros(0, bool))


def score_texts(docs: DataFrame, model: ToxicityModel, keys: list[str], name: str = "score") -> DataFrame:
    """The key columns of every document with its score between 0 and 1."""
    made: list[Scorer] = []

    def work(texts: list[str]) -> dict[str, pa.Array]:
        if not made:
            made.append(Scorer(model))
        return {name: pa.array(made[0].scores(texts), pa.float64())}

    return map_texts(docs, keys, work, f"`{name}` double")
