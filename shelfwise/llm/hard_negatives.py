"""Mining hard negatives: other labels' vectors that an anchor nearly confuses
with its own.

An anchor's positives are its closest vectors of the same label. For each of
them, the negatives are the closest vectors of other labels whose product with
the anchor lies in a band below that of the positive: near enough to teach
something, far enough not to be a wrongly labelled positive.

Both searches prune by coordinates. Vectors lie in buckets of similar length,
and each bucket holds a sorted list of every coordinate of its directions. The
product that an anchor still asks for, divided by its own length and the
bucket's longest vector, is the cosine that a vector must reach. It confines the
vector's value on each of the anchor's focus coordinates, those where the anchor
is largest, to a range. The slices of the sorted lists within these ranges are
intersected, and only what lies in all of them is multiplied out.

Buckets are searched in rounds, each with sixteen times as many as the last, so
that most are met with the bounds that the earlier ones gave.

Rows without id, label or vector take no part, nor do vectors with components
that are null, infinite or undefined. Of rows that share an id, the one with the
smallest label and vector counts. Shorter vectors count as filled up with zeros.
Labels are whole numbers. Products are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

#: Most vectors in a bucket, and most anchors searched together.
BUCKET, BLOCK = 2048, 512
#: Coordinates whose ranges are intersected.
FOCUS = 3
#: Each round searches so many times the buckets of the one before.
GROWTH = 16
#: The lengths within a bucket differ by at most 2 ** (1 / 8).
BANDS_PER_DOUBLING = 8


def labelled_vectors(vectors: DataFrame, label: Column, scale: int = 256) -> DataFrame:
    """vec_id, label, the components as floor(scale * x), and the vector's length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.select(F.col("vec_id").cast("long"), label.cast("long").alias("label"), "embedding")
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    kept = rows.where(finite).select("vec_id", F.struct("label", whole.alias("vector")).alias("row"))
    kept = kept.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return kept.withColumn("length", F.sqrt(squares))


def _matrix(column: pa.ListArray, width: int, fill: float = 0.0) -> np.ndarray:
    """The lists as rows, filled up to the width."""
    inside = np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]
    matrix = np.full((len(column), width), fill)
    matrix[inside] = column.flatten().to_numpy()
    return matrix


def _directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows at length 1, and their lengths."""
    lengths = np.sqrt((matrix**2).sum(axis=1))
    return matrix / np.maximum(lengths, 1e-300)[:, None], lengths


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Slices of up to ``most`` rows with equal values in the first two columns."""
    for batch in batches:
        part, band = (batch.column(k).to_numpy() for k in (0, 1))
        new = np.flatnonzero((part[1:] != part[:-1]) | (band[1:] != band[:-1])) + 1
        for start, stop in zip([0, *new], [*new, len(batch)]):
            for at in range(start, stop, most):
                yield batch.slice(at, min(most, stop - at))


def _packed(first: list, arrays: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row: the first values as they are, the arrays as bytes."""
    columns = [pa.array([x]) for x in first] + [pa.array([x.tobytes()], pa.binary()) for x in arrays]
    return pa.RecordBatch.from_arrays(columns, names)


def _buckets(vectors: DataFrame, part: Column, width: int, pieces: int) -> DataFrame:
    """The vectors of each part in buckets, with the sorted list of every coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _runs(batches, BUCKET):
            matrix = _matrix(some["vector"], width)
            directions, lengths = _directions(matrix)
            lists = np.argsort(directions, axis=0, kind="stable").T.astype(np.int16)
            arrays = [some["vec_id"].to_numpy(), some["label"].to_numpy(), matrix, lists]
            yield _packed([some["part"][0].as_py(), lengths.max()], arrays, ["part", "longest", "ids", "labels", "matrix", "lists"])

    band = F.when(F.col("length") > 0, F.floor(F.log2("length") * BANDS_PER_DOUBLING)).otherwise(-1).cast("int")
    rows = vectors.select(part.cast("long").alias("part"), band.alias("band"), "vec_id", "label", "vector")
    dealt = rows.repartition(pieces, "part", "band", F.pmod("vec_id", F.lit(pieces))).sortWithinPartitions("part", "band")
    made = dealt.mapInArrow(run, "part long, longest double, ids binary, labels binary, matrix binary, lists binary")
    draw = F.xxhash64("ids")
    return made.withColumn("piece", F.pmod(draw, F.lit(pieces))).withColumn("draw", draw / 2.0**64 + 0.5)


def _blocks(anchors: DataFrame, width: int, places: int) -> DataFrame:
    """The anchors of each part in blocks, with the least length that a block asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _runs(batches, BLOCK):
            bounds = [_matrix(some["lows"], places, np.inf), _matrix(some["highs"], places, -np.inf)]
            arrays = [some["vec_id"].to_numpy(), some["label"].to_numpy(), _matrix(some["vector"], width), *bounds]
            needed = some["needed"].to_numpy().min()
            yield _packed([some["part"][0].as_py(), needed], arrays, ["part", "needed", "own_ids", "own_labels", "own", "lows", "highs"])

    needed = F.greatest(F.array_min("lows") / F.greatest("length", F.lit(1.0)) * (1 - 1e-9), F.lit(0.0))
    rows = anchors.select("part", F.lit(0).alias("band"), needed.alias("needed"), "vec_id", "label", "vector", "lows", "highs")
    return rows.sortWithinPartitions("part", "needed").mapInArrow(
        run, "part long, needed double, own_ids binary, own_labels binary, own binary, lows binary, highs binary"
    )


def feasible_rows(direction: np.ndarray, cosine: float, directions: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """The rows that may reach the cosine, judged by the anchor's focus coordinates.

    ``lists`` has the rows in the order of each coordinate.
    """
    axes = np.argsort(-np.abs(direction), kind="stable")[:FOCUS]
    hits = np.zeros(len(directions), np.int8)
    # What lies within an angle of the anchor is that close to the anchor's own angle to an axis.
    around = np.arccos(min(1.0, cosine))
    for axis in axes:
        angle = np.arccos(np.clip(direction[axis], -1, 1))
        low, high = np.cos(min(np.pi, angle + around)), np.cos(max(0.0, angle - around))
        values = directions[lists[axis], axis]
        hits[lists[axis][np.searchsorted(values, low - 1e-7) : np.searchsorted(values, high + 1e-7, "right")]] += 1
    return np.flatnonzero(hits == len(axes))


def search_bucket(
    anchors: list[np.ndarray], bucket: list[np.ndarray], same_label: bool, best: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(anchor, place, ids, products): the best vectors within the bounds of each place.

    ``anchors`` has ids, labels, vectors and the places' lowest and highest
    products, ``bucket`` has ids, labels, vectors and sorted lists. Ties go to the
    smaller id.
    """
    own_ids, own_labels, own, lows, highs = anchors
    ids, labels, matrix, lists = bucket
    directions, lengths = _directions(matrix)
    own_directions, own_lengths = _directions(own)
    reach = own_lengths * lengths.max() * (1 + 1e-9)
    for a, lowest in enumerate(lows.min(axis=1)):
        if lowest > reach[a]:
            continue
        rows = np.arange(len(ids)) if lowest <= 0 else feasible_rows(own_directions[a], lowest / reach[a], directions, lists)
        rows = rows[((labels[rows] == own_labels[a]) == same_label) & (ids[rows] != own_ids[a])]
        products = matrix[rows] @ own[a]
        order = np.lexsort((ids[rows], -products))
        found, products = ids[rows][order], products[order]
        for place, (low, high) in enumerate(zip(lows[a], highs[a])):
            start = np.searchsorted(-products, -high)
            stop = min(start + best, np.searchsorted(-products, -low, "right"))
            if start < stop:
                yield own_ids[a], place, found[start:stop], products[start:stop]


def _search(
    anchors: DataFrame, vectors: DataFrame, part: Column, same_label: bool, best: int, places: int
) -> DataFrame:
    """The best vectors within the bounds of each anchor's places.

    ``anchors`` has the arrays lows and highs beside the columns of ``vectors``.
    An anchor meets the vectors of its own part only. Rows: anchor_id, place, rank,
    vec_id, score.
    """
    shape = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width, count = max(1, shape[1] or 0), -(-shape[0] // BUCKET)
    buckets = materialize(_buckets(vectors, part, width, max(1, count)), "vector-buckets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own_ids, own_labels, own, lows, highs, ids, labels, matrix, lists = (
                    np.frombuffer(batch.column(k)[row].as_buffer(), kind) for k, kind in enumerate("qqdddqqdh")
                )
                block = [own_ids, own_labels, own.reshape(-1, width), lows.reshape(-1, places), highs.reshape(-1, places)]
                bucket = [ids, labels, matrix.reshape(-1, width), lists.reshape(width, -1)]
                found = list(search_bucket(block, bucket, same_label, best))
                if found:
                    sizes = [len(f[2]) for f in found]
                    columns = [np.repeat([f[k] for f in found], sizes) for k in (0, 1)]
                    columns += [np.concatenate([f[k] for f in found]).astype(np.int64) for k in (2, 3)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "place", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    anchors = anchors.withColumn("part", part.cast("long"))
    found, reached, share = None, 0.0, 1.0
    while share * count > GROWTH:
        share /= GROWTH
    while reached < 1:
        seeking = anchors
        if found is not None:
            # What is found so far raises the bounds of places that are full.
            full = found.groupBy("anchor_id", "place").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("least"))
            full = full.where(F.col("n") == best).groupBy("anchor_id")
            full = full.agg(F.map_from_entries(F.collect_list(F.struct(F.col("place").cast("int"), "least"))).alias("least"))
            raised = F.transform("lows", lambda low, place: F.greatest(low, F.col("least")[place]))
            seeking = anchors.join(full, anchors["vec_id"] == full["anchor_id"], "left").withColumn("lows", raised)
        blocks = _blocks(seeking, width, places).withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max(1, count) - 1))))
        now = buckets.where((F.col("draw") >= reached) & (F.col("draw") < share if share < 1 else F.lit(True)))
        pairs = blocks.join(now, ["part", "piece"]).where("longest >= needed")
        pairs = pairs.select("own_ids", "own_labels", "own", "lows", "highs", "ids", "labels", "matrix", "lists")
        more = pairs.mapInArrow(run, "anchor_id long, place long, vec_id long, score long")
        more = more if found is None else more.unionByName(found.drop("rank"))
        ranked = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        found = materialize(ranked, "best-products")
        reached, share = share, share * GROWTH
    return found


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """The best negatives for every anchor and each of its positives.

    ``vectors`` comes from ``labelled_vectors``, and ``anchors`` says which of its
    rows are anchors. A negative's product is between ``least`` and ``most`` per
    cent of the positive's. Rows: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.
    """
    vectors = materialize(vectors, "labelled-vectors")
    anchors = vectors.where(anchors)
    anywhere = anchors.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    near = _search(anywhere, vectors, F.col("label"), True, positives, 1)
    near = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    by_anchor = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("near"))
    lows = F.transform("near", lambda p: F.ceil(p["positive_score"] * least / 100).cast("double"))
    highs = F.transform("near", lambda p: F.floor(p["positive_score"] * most / 100).cast("double"))
    bounded = anchors.join(by_anchor, anchors["vec_id"] == by_anchor["anchor_id"]).withColumns({"lows": lows, "highs": highs})
    found = _search(bounded.select(*anywhere.columns), vectors, F.lit(0), False, negatives, positives)
    return found.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
