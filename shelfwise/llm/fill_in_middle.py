"""Turning texts into fill-in-the-middle examples.

A text is cut at two random places between its units, which are words of the
letters a to z and single other characters. A model then learns to write the
middle from what surrounds it. The parts stand either in the order prefix,
suffix, middle (``psm``) or suffix, prefix, middle (``spm``), each behind its
mark. Some texts stay as they are (``plain``), and so do empty ones and those
that hold a mark themselves.

The places are found in an indexable skip list of the units. Its lowest lane has
every unit, each higher one about a sixteenth of the lane below. A link knows how
many units and how many code points it passes. The search for a rank goes along
each lane as far as the units allow and adds up the code points, so a place in a
text of any length takes a few steps per lane.

All choices follow from a hash of the seed and the document's id, so a repeated
task makes them again. Null texts count as empty, a null id as an empty one, and
rows that share an id are cut by the same numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.batches import text_batches

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
#: Per cent of texts that stay plain, and of the others that get the order ``spm``.
PLAIN, SUFFIX_FIRST = 10, 20
#: One in so many nodes of a lane also stands in the lane above.
SPARSER = 16


class UnitList:
    """An indexable skip list of a text's units."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        lower = points | 32
        letter = (lower >= ord("a")) & (lower <= ord("z"))
        starts = np.flatnonzero(~(letter & np.concatenate([[False], letter[:-1]])))
        self.size = len(starts)
        #: Per lane, the nodes' links: units passed, code points passed, and the same node one lane below.
        self.lanes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        places = np.append(starts, len(points))
        ranks, below = np.arange(self.size), np.arange(self.size)
        dice = np.random.default_rng(self.size)
        while len(ranks):
            ends = np.append(ranks[1:], self.size)
            self.lanes.append((ends - ranks, places[ends] - places[ranks], below))
            if len(ranks) <= SPARSER:
                break
            # The first node stands in all lanes, where every search begins.
            raised = dice.random(len(ranks)) * SPARSER < 1
            raised[0] = True
            below = np.flatnonzero(raised)
            ranks = ranks[below]

    def place(self, rank: int) -> int:
        """The code point at which the unit of this rank begins; the text's end after the last one."""
        node = place = 0
        for units, points, below in reversed(self.lanes):
            while node < len(units) and units[node] <= rank:
                rank -= units[node]
                place += points[node]
                node += 1
            if not rank:
                break
            node = below[node]
        return int(place)


def transform(text: str, numbers: list[int], plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> dict:
    """One text as a training example, cut and ordered by four random numbers."""
    units = UnitList(text)
    if not text or any(mark in text for mark in MARKS) or numbers[2] % 100 >= 100 - plain:
        return {"units": units.size, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    first, last = sorted(units.place(number % (units.size + 1)) for number in numbers[:2])
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if numbers[3] % 100 < suffix_first:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return {"units": units.size, "form": form, "prefix_chars": first, "middle_chars": last - first, "output": output}


def random_numbers(seed: int, doc_id: str) -> list[int]:
    """Four numbers of 32 bits for a document."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per document: doc_id, units, form, prefix_chars, middle_chars, output.

    ``output`` is the example's text. The lengths of prefix and middle are in code
    points, and null for plain texts.
    """
    made = pa.schema(
        [("units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            names = batch.column(1).to_pylist()
            rows = [transform(text, random_numbers(seed, name), plain, suffix_first) for name, text in zip(names, texts)]
            columns = pa.RecordBatch.from_pylist(rows, made).columns
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *made.names])

    name, text = (F.coalesce(F.col(k).cast("string"), F.lit("")) for k in ("doc_id", "text"))
    rows = docs.select("doc_id", name.alias("name"), text.alias("text"))
    others = "units long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(run, StructType([docs.schema["doc_id"], *StructType.fromDDL(others)]))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "|".join(MARKS), -1)
    orders = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = F.when(form == "plain", output)
    for name, order in orders.items():
        text = text.when(form == name, F.concat(*[F.get(parts, F.lit(k)) for k in order]))
    return text
