"""Exact search for the vectors with the highest inner products.

Vectors are sorted by length into buckets. What a query still needs to beat
(its fifth best product so far) divided by its own length and the bucket's
longest vector is a cosine that a vector of the bucket must reach:

* above 1, the bucket holds nothing for the query;
* near 1, only vectors whose coordinate on the query's main axis lies in a
  narrow range can reach it, and a sorted list of that coordinate finds them;
* otherwise only vectors of a sufficient length can.

The products of what remains are worked out exactly. The bucket of the longest
vectors is searched first and gives every query its first bound. Queries and
buckets meet as packed blocks of rows, joined on the number of the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

BEST = 5
SCALE = 256
BUCKET = 4096
#: Queries searched together.
QUERIES = 512
#: Local cosine from which the coordinate range is narrower than the length range.
STEEP = 0.7


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, the components as floor(scale * x), and the vector's length.

    Vectors that are null or hold null, infinite or undefined components are
    left out, as are rows without id. Of rows that share an id, the one with the
    smallest vector counts.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    each = found.select("vec_id", whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return each.withColumn("length", F.sqrt(squares))


def _packed(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of a partition, longest first, as bytes.

    Columns: longest (length), needed (the least length with which a vector can reach
    the bound of any row), ids, matrix and bounds, from the columns vec_id, vector,
    length and bound.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found)
        table = table.sort_by([("length", "descending"), ("vec_id", "ascending")])
        for at in range(0, len(table), rows):
            block = table.slice(at, rows).combine_chunks()
            column = block["vector"].combine_chunks()
            sizes = pc.list_value_length(column).to_numpy()
            inside = np.arange(width) < sizes[:, None]
            matrix = np.zeros((len(block), width))
            matrix[inside] = column.flatten().to_numpy()
            made = [block["vec_id"].to_numpy(), matrix, block["bound"].to_numpy()]
            needed = max(0.0, (made[2] / np.maximum(block["length"].to_numpy(), 1)).min() * (1 - 1e-9))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (block["length"][0].as_py(), needed)] + [pa.array([x.tobytes()], pa.binary()) for x in made],
                ["longest", "needed", "ids", "matrix", "bounds"],
            )

    columns = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", "length", "bound")
    return columns.mapInArrow(run, "longest double, needed double, ids binary, matrix binary, bounds binary")


def search_bucket(
    query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, ids: np.ndarray, matrix: np.ndarray, best: int = BEST
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query, the ids and products of its best vectors in one bucket.

    ``matrix`` is sorted by falling length. Only products of at least the
    query's bound count. Ties go to the smaller id.
    """
    lengths = np.sqrt((matrix**2).sum(axis=1))
    unit = matrix / np.maximum(lengths, 1e-300)[:, None]
    own = np.sqrt((queries**2).sum(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(bounds > 0, bounds / own * (1 - 1e-9), 0.0)
    cosine = needed / max(lengths[0], 1e-300)
    sorted_by: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def top(q: int, rows: np.ndarray | slice, products: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        found = ids[rows]
        keep = (products >= bounds[q]) & (found != query_ids[q])
        if keep.sum() > best:
            keep &= products >= np.partition(products[keep], -best)[-best]
        found, products = found[keep], products[keep]
        order = np.lexsort((found, -products))[:best]
        return q, found[order], products[order]

    by_length = np.flatnonzero(cosine < STEEP)
    for at in range(0, len(by_length), 256):
        some = by_length[at : at + 256]
        reach = np.searchsorted(-lengths, -needed[some], "right")
        products = queries[some] @ matrix[: reach.max()].T
        for k, q in enumerate(some):
            yield top(q, slice(0, reach[k]), products[k, : reach[k]])
    for q in np.flatnonzero((cosine >= STEEP) & (cosine <= 1)):
        axis = int(np.argmax(np.abs(queries[q])))
        if axis not in sorted_by:
            order = np.argsort(unit[:, axis], kind="stable")
            sorted_by[axis] = order, unit[order, axis]
        order, values = sorted_by[axis]
        # A vector within the angle ``around`` of the query lies that close to the query's own angle to the axis.
        around, angle = np.arccos(cosine[q]), np.arccos(np.clip(queries[q, axis] / own[q], -1, 1))
        low, high = np.cos(min(np.pi, angle + around)), np.cos(max(0.0, angle - around))
        rows = order[np.searchsorted(values, low - 1e-7) : np.searchsorted(values, high + 1e-7, "right")]
        rows = rows[lengths[rows] >= needed[q]]
        yield top(q, rows, matrix[rows] @ queries[q])


def _search(blocks: DataFrame, buckets: DataFrame, width: int, best: int) -> DataFrame:
    """The best vectors of each query in the bucket that its block names: query_id, vec_id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_ids, queries, bounds, ids, matrix = (
                    np.frombuffer(batch[name][row].as_buffer(), kind)
                    for name, kind in zip(("query_ids", "queries", "query_bounds", "ids", "matrix"), "qddqd")
                )
                found = search_bucket(
                    query_ids, queries.reshape(-1, width), bounds, ids, matrix.reshape(-1, width), best
                )
                for q, near, products in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(near), query_ids[q])), pa.array(near), pa.array(products.astype(np.int64))],
                        ["query_id", "vec_id", "score"],
                    )

    queries = blocks.select(
        "bucket",
        F.col("ids").alias("query_ids"),
        F.col("matrix").alias("queries"),
        F.col("bounds").alias("query_bounds"),
    )
    pairs = queries.join(buckets.select("bucket", "ids", "matrix"), "bucket").drop("bucket")
    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest products per query: query_id, rank (from 1), vec_id, score.

    Both tables come from ``scaled_vectors``. A query never finds its own id.
    Shorter vectors count as filled up with zeros.
    """
    shape = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(1, shape["width"] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    parts = max(1, -(-shape["rows"] // BUCKET))
    open_bound = F.lit(float("-inf"))
    by_length = vectors.repartitionByRange(parts, F.desc("length"), "vec_id").withColumn("bound", open_bound)
    buckets = _packed(by_length, width, BUCKET).withColumn("at", F.monotonically_increasing_id())
    buckets = materialize(buckets, "vector-buckets")
    order = Window.orderBy(F.desc("longest"), "at")
    numbers = materialize(buckets.select("at", "longest", F.row_number().over(order).alias("bucket")), "bucket-numbers")
    buckets = buckets.drop("longest", "needed").join(numbers, "at")

    def for_buckets(first: int, last: int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last))).alias("bucket")

    blocks = _packed(queries.withColumn("bound", open_bound), width, QUERIES)
    first = materialize(_search(blocks.select("*", for_buckets(1, 1)), buckets, width, best), "products")
    bounds = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    bounded = queries.join(bounds, queries["vec_id"] == bounds["query_id"], "left").withColumn(
        "bound", F.when(F.col("n") >= best, F.col("least").cast("double")).otherwise(open_bound)
    )
    last = numbers.count()
    found = first
    if last > 1:
        # Buckets too short for a block are ruled out before any vectors meet.
        blocks = _packed(bounded, width, QUERIES).drop("longest").select("*", for_buckets(2, last))
        blocks = blocks.join(numbers.select("bucket", "longest"), "bucket").where("longest >= needed")
        found = found.unionByName(_search(blocks, buckets, width, best))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= best)
