"""Near-duplicate detection with dart-throwing weighted MinHash.

A text is a weighted set of word shingles. Every shingle owns a region as wide
as its weight, and a hash of the shingle throws darts into it: each dart has a
rank and one of ``BANDS * ROWS`` coordinates. A text keeps the earliest dart of
each coordinate. Two texts keep the same dart with a probability equal to
their weighted Jaccard similarity. As darts are thrown only up to the rank at
which all coordinates are likely to be hit, a text of n shingles costs n plus
a fixed number of darts, where plain MinHash costs n hashes per coordinate.

Near-duplicates are texts whose sets of shingles are similar, however often a
shingle occurs. So every shingle has weight 1 here, and the probability is the
plain Jaccard similarity; ``dart_signatures`` takes other weights as well.

Texts that agree on all rows of a band share a bucket. Candidate pairs from the
buckets are checked by their exact similarity, and the confirmed links are
joined into classes. Equal word sequences are collapsed first.

Pairs inside a bucket are listed in full only where the bucket is small. The
members of a large bucket are first compared with its most central text, which
joins most of them into one class. The links that this leaves out are found by
their rare shingles: with all shingles put in one order, rare ones first, two
similar texts must share one among the first few of each. So only texts of
different classes that share such a shingle are compared, and no link between
texts of a common bucket is lost.

Words are runs of letters, digits and underscores in lower case. A text of
fewer words than a shingle takes is one shingle. Texts without words are
near-duplicates only of equal texts. Null texts count as empty ones, and rows
that share an id are one document.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.batches import lists, map_texts
from shelfwise.llm.components import connected_components
from shelfwise.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 share no bucket with a probability of about 3e-6.
BANDS, ROWS = 32, 5
#: A bucket of up to so many texts is compared pair by pair.
SMALL_BUCKET = 32
#: Shingles are counted in so many cells to tell rare ones from common ones.
COUNT_CELLS = 1 << 18
#: So many texts of a class are compared with each other first to find those that stay.
FIRST_TEXTS = 16
#: Texts under one common shingle are compared in shares of about so many.
SHARE = 500

WORD = re.compile(r"\w+")
_WORDS_KEPT = 300_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def shingles(texts: list[str], hashes: _WordHashes, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Shingle hashes of all texts in a row, the number per text, and a digest
    of each text's word sequence."""
    words = [WORD.findall(text.lower()) for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = np.fromiter((hashes[w] for each in words for w in each), np.uint64, int(counts.sum()))
    ends = np.cumsum(counts)
    digests = [
        hashlib.md5(flat[end - n : end].tobytes() if n else b"text:" + text.encode()).digest()
        for text, n, end in zip(texts, counts.tolist(), ends.tolist())
    ]
    # A short text is filled up with zeros to one shingle.
    room = np.where(counts > 0, np.maximum(counts, size), 0)
    starts = np.cumsum(room) - room
    padded = np.zeros(int(room.sum()), np.uint64)
    padded[np.arange(len(flat)) - np.repeat(ends - counts - starts, counts)] = flat
    made = np.maximum(room - size + 1, 0)
    at = np.arange(int(made.sum())) + np.repeat(starts - np.cumsum(made) + made, made)
    found = np.zeros(len(at), np.uint64)
    for k in range(size):
        found = _mixed(found * _GOLDEN + padded[at + k])
    return found, made, digests


def dart_signatures(
    elements: np.ndarray, counts: np.ndarray, size: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """The rank of the earliest dart per coordinate, one row of ``size`` per set.

    ``elements`` holds the sets' element hashes in a row, ``counts`` their
    number per set, and ``weights`` their weights (1 by default; an element
    may repeat, which changes nothing). Empty sets get infinite ranks. An
    element's region is cut into layers (0, 1], (1, 2], (2, 4], ... of its
    weight axis. Each layer throws its own darts, at the same places for any
    weight, and those beyond the element's weight are discarded.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    if weights is None:
        low, width, beyond = np.zeros(len(elements)), np.ones(len(elements)), None
        seeds = elements
    else:
        layers = 1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
        layer = np.arange(int(layers.sum())) - np.repeat(np.cumsum(layers) - layers, layers)
        low = np.where(layer > 0, 2.0 ** (layer - 1), 0.0)
        width = np.where(layer > 0, low, 1.0)
        beyond = np.repeat(weights.astype(np.float64), layers)
        seeds = _mixed(np.repeat(elements, layers) + layer.astype(np.uint64) * _GOLDEN)
        owner = np.repeat(owner, layers)
    total = np.bincount(owner, width, len(counts))
    best = np.full(len(counts) * size, np.inf)
    reach = (np.log(size) + 3) / np.maximum(total, 1e-9)
    open_sets = counts > 0
    while open_sets.any():
        if open_sets.all():
            at = np.arange(len(owner))
        else:
            at = np.flatnonzero(open_sets[owner])
        rank, state = np.zeros(len(at)), seeds[at].copy()
        limit, rate, own = reach[owner[at]], size * width[at], owner[at] * size
        place = None if beyond is None else (low[at], width[at], beyond[at])
        while len(state):
            state = _mixed(state + _GOLDEN)
            rank = rank - np.log(_uniform(state)) / rate
            live = np.flatnonzero(rank <= limit)
            state, rank, limit, rate, own = state[live], rank[live], limit[live], rate[live], own[live]
            aim = _mixed(state ^ _GOLDEN)
            hit = own + ((aim >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            if place is None:
                np.minimum.at(best, hit, rank)
            else:
                place = tuple(x[live] for x in place)
                inside = place[0] + place[1] * _uniform(_mixed(aim)) <= place[2]
                np.minimum.at(best, hit[inside], rank[inside])
        open_sets &= ~np.isfinite(best.reshape(-1, size)).all(axis=1)
        reach = np.where(open_sets, reach * 2, reach)
    return best.reshape(-1, size)


def band_hashes(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit hash per band of each signature."""
    # The last bits of a logarithm may depend on where it stood in its array.
    bits = (signatures.view(np.uint64) + np.uint64(1 << 15)) >> np.uint64(16)
    grouped = bits.reshape(len(signatures), bands, -1)
    found = np.broadcast_to(np.arange(bands, dtype=np.uint64), grouped.shape[:2])
    for k in range(grouped.shape[2]):
        found = _mixed(found * _GOLDEN + grouped[:, :, k])
    return found


def _signed(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the digest of its words, and its buckets."""
    hashes = _WordHashes()

    def work(texts: list[str]) -> dict[str, pa.Array]:
        found, counts, digests = shingles(texts, hashes)
        buckets = band_hashes(dart_signatures(found, counts, BANDS * ROWS)).view(np.int64)
        sizes = np.where(counts > 0, BANDS, 0)
        return {
            "words": pa.array(digests, pa.binary()),
            "buckets": lists(buckets[counts > 0].ravel(), sizes),
        }

    return map_texts(docs, ["doc_id"], work, "words binary, buckets array<bigint>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """Per document: node (its id) and the sorted distinct shingles as 32-bit hashes."""
    hashes = _WordHashes()

    def work(texts: list[str]) -> dict[str, pa.Array]:
        found, counts, _ = shingles(texts, hashes)
        ends = np.cumsum(counts)
        sets = [np.unique(found[e - n : e].astype(np.uint32).view(np.int32)) for n, e in zip(counts, ends)]
        return {"shingles": lists(np.concatenate(sets), np.array([len(s) for s in sets]))}

    return map_texts(docs, ["doc_id"], work, "shingles array<int>").withColumnRenamed("doc_id", "node")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the given Jaccard similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    fewest, most = F.least(F.size("x"), F.size("y")), F.greatest(F.size("x"), F.size("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where((fewest >= similarity * most) & (shared >= similarity * (fewest + most - shared))).select("a", "b")


def _central(large: DataFrame) -> DataFrame:
    """Per bucket: its central text and the length of its shortest set.

    The central text is the one that meets the most others in all its buckets.
    """
    each = large.select("node", "length", "meets", F.explode("buckets").alias("bucket"))
    best = F.max(F.struct("meets", "node", "length")).alias("center")
    return each.join(each.groupBy("bucket").agg(best, F.min("length").alias("shortest")), "bucket")


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall in each of ``COUNT_CELLS`` cells."""
    cell = F.col("shingle").bitwiseAND(COUNT_CELLS - 1).alias("cell")
    cells = sets.select(F.explode("shingles").alias("shingle")).groupBy(cell).count().toPandas()
    counts = np.zeros(COUNT_CELLS, np.int64)
    counts[cells["cell"]] = cells["count"]
    return counts


def _first_shingles(sets: DataFrame, counts: np.ndarray) -> DataFrame:
    """The rarest shingles of each set, of which a similar set must share one.

    ``sets`` has the columns node, shortest (the least length of a set to
    compare with) and shingles. Rows: node, length, place (from 1) and shingle.
    Any fixed order of shingles gives right results; the counts keep common
    shingles, which many sets share, at the end.
    """
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def work(batches):
        for batch in batches:
            nodes, lengths, places, firsts = [], [], [], []
            for node, shortest, found in zip(*(batch.column(i) for i in range(3))):
                found = found.values.to_numpy()
                size = len(found)
                least = max(shortest.as_py(), SIMILARITY * size)
                kept = size - int(np.ceil(_least_shared(size, least))) + 1
                order = np.lexsort((found, shared.value[found & (COUNT_CELLS - 1)]))[:kept]
                nodes.append(np.full(len(order), node.as_py()))
                lengths.append(np.full(len(order), size, np.int32))
                places.append(np.arange(1, len(order) + 1, dtype=np.int32))
                firsts.append(found[order])
            if nodes:
                columns = [pa.array(np.concatenate(c)) for c in (nodes, lengths, places, firsts)]
                columns[0] = columns[0].cast(batch.schema.field(0).type)
                yield pa.RecordBatch.from_arrays(columns, ["node", "length", "place", "shingle"])

    key = sets.schema["node"].dataType.simpleString()
    rows = sets.select("node", "shortest", "shingles")
    return rows.mapInArrow(work, f"node {key}, length int, place int, shingle int")


def _least_shared(x, y):
    """How many shingles sets of these sizes share at least if they are similar."""
    return SIMILARITY / (1 + SIMILARITY) * (x + y) - 1e-6


def _across_classes(firsts: DataFrame) -> DataFrame:
    """Pairs of different classes that share a first shingle and may be similar.

    ``firsts`` is the result of ``_first_shingles`` with a column class. Most
    sets under a common shingle are of one class, whose members are compared
    only with the others there.
    """
    by_class = firsts.groupBy("shingle", "class").count()
    mixed = by_class.groupBy("shingle").agg(
        F.max(F.struct("count", "class")).alias("main"),
        F.count("*").alias("classes"),
        F.ceil(F.sum("count") / SHARE).cast("int").alias("shares"),
    )
    mixed = mixed.where("classes > 1").select("shingle", F.col("main.class").alias("main"), "shares")
    met = materialize(firsts.join(materialize(mixed, "mixed-shingles"), "shingle"), "shingle-members")
    x = met.where("class != main").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).alias("x")
    y = met.withColumn("share", F.pmod(F.xxhash64("node"), "shares").cast("int")).alias("y")
    # What follows the first shared shingle bounds the number of shared ones.
    rest = 1 + F.least(F.expr("x.length - x.place"), F.expr("y.length - y.place"))
    possible = rest >= _least_shared(F.col("x.length"), F.col("y.length"))
    same_share = F.expr("x.shingle = y.shingle and x.share = y.share and x.class != y.class")
    return x.join(y, same_share & possible).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    )


def _long_enough(x: Column, y: Column) -> Column:
    """Whether sets of these sizes can reach the similarity at all."""
    return F.least(x, y) >= SIMILARITY * F.greatest(x, y)


def _as_links(classes: DataFrame) -> DataFrame:
    return classes.select(F.col("class").alias("a"), F.col("node").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest id of its class.

    Documents belong to one class when a chain of links of at least
    ``SIMILARITY`` joins them. A null id is a class of its own.
    """
    return _classified(docs)[0]


def _classified(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The result of ``near_duplicates``; per document the smallest id with its words
    (``node``); and the shingle sets of the nodes that share a bucket."""
    signed = materialize(_signed(docs), "dart-signatures")
    # Stored first, so that the join can split a text with very many copies.
    copies = materialize(signed.groupBy("words").agg(F.min("doc_id").alias("node")), "texts")
    copies = materialize(signed.select("doc_id", "words").join(copies, "words").select("doc_id", "node"), "copies")
    nodes = copies.where("doc_id = node").select("node").distinct()
    placed = signed.select(F.col("doc_id").alias("node"), F.explode("buckets").alias("bucket")).join(
        nodes, "node", "left_semi"
    )
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(placed.join(sizes, "bucket"), "buckets")

    involved = members.select("node").distinct()
    known = docs.select("doc_id", "text").join(involved, docs["doc_id"] == involved["node"], "left_semi")
    sets = materialize(_shingle_sets(known), "shingle-sets")

    members = members.join(sets.select("node", F.size("shingles").alias("length")), "node")
    large = members.where(F.col("size") > SMALL_BUCKET).groupBy("node", "length")
    large = large.agg(F.collect_set("bucket").alias("buckets"), F.sum("size").alias("meets"))
    central = materialize(_central(materialize(large, "large-buckets")), "central-texts")
    to_center = central.where((F.col("node") != F.col("center.node")) & _long_enough(F.col("length"), F.col("center.length")))
    to_center = to_center.select(F.least("node", "center.node").alias("a"), F.greatest("node", "center.node").alias("b"))
    classes = connected_components(materialize(similar_pairs(to_center.distinct(), sets), "links"))

    crowded = sets.join(central.groupBy("node").agg(F.min("shortest").alias("shortest")), "node")
    firsts = _first_shingles(crowded, _shingle_counts(crowded)).join(classes, "node", "left")
    firsts = materialize(firsts.withColumn("class", F.coalesce("class", "node")), "first-shingles")

    # Texts that a large bucket has put into one class need no comparison in a small one.
    small = members.where(F.col("size") <= SMALL_BUCKET).join(classes, "node", "left").groupBy("bucket").agg(
        F.array_sort(F.collect_set(F.struct("node", "length", F.coalesce("class", "node").alias("class")))).alias("nodes")
    )
    pairs = (
        small.select(F.posexplode("nodes").alias("at", "x"), "nodes")
        .select("x", F.explode(F.slice("nodes", F.col("at") + 2, F.lit(SMALL_BUCKET))).alias("y"))
        .where((F.col("x.class") != F.col("y.class")) & _long_enough(F.col("x.length"), F.col("y.length")))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    pairs = pairs.unionByName(_across_classes(firsts)).distinct()
    found = materialize(similar_pairs(pairs, sets), "links")
    classes = connected_components(_as_links(classes).unionByName(found))
    by_node = copies.join(classes, "node", "left")
    found = by_node.select("doc_id", F.coalesce("class", "node").alias("class_id")).unionByName(
        signed.where("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"))
    )
    return found, copies, sets


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without those that are near copies of one that stays.

    A class may be a chain whose ends are not similar. So in each class the first
    texts are compared with each other, and those without a similar one before them
    stay. What is similar to these goes, and the rest of the class goes through the
    same again, with twice as many first texts each time. Documents without id stay.
    """
    found, copies, sets = _classified(docs)
    texts = found.join(copies.where("doc_id = node"), "doc_id").select("node", F.col("class_id").alias("class")).distinct()
    shared = texts.groupBy("class").count().where("count > 1").select("class")
    rest = materialize(texts.join(shared, "class", "left_semi"), "undecided-texts")
    gone = copies.where("doc_id != node").select("doc_id")
    first = FIRST_TEXTS
    while not rest.isEmpty():
        place = F.row_number().over(Window.partitionBy("class").orderBy("node"))
        leaders = materialize(rest.withColumn("place", place).where(F.col("place") <= first), "first-texts")
        before = leaders.select("class", F.col("node").alias("a"), F.col("place").alias("earlier"))
        pairs = before.join(leaders, "class").where("earlier < place").select("a", F.col("node").alias("b"))
        followers = similar_pairs(pairs, sets).select(F.col("b").alias("node"))
        stay = materialize(leaders.join(followers, "node", "left_anti").select("class", "node"), "kept-texts")
        others = materialize(rest.join(stay.select("node"), "node", "left_anti"), "other-texts")
        pairs = others.withColumnRenamed("node", "b").join(stay.withColumnRenamed("node", "a"), "class").select("a", "b")
        near = materialize(similar_pairs(pairs, sets).select(F.col("b").alias("node")).distinct(), "near-copies")
        gone = gone.unionByName(near.select(F.col("node").alias("doc_id")))
        rest = materialize(others.join(near, "node", "left_anti"), "undecided-texts")
        first *= 2
    return docs.join(materialize(gone.distinct(), "surplus-documents"), "doc_id", "left_anti").select(docs.columns)
