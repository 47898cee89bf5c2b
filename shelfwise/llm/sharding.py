"""Dividing a corpus into shards of equal size.

Equal texts form a group that moves as one. A group is a vector of its bytes,
words and rows, each as a share of what one shard may hold, and goes to the
shard whose remaining capacity has the highest dot product with it. Only a group
larger than a whole shard is divided, into parts that fit into one.

Large groups are placed first, by their sums alone. All others are dealt by a
hash into cells of about ``CELL`` documents. Each cell is spread by one task over
as many bins as there are shards, each as wide as the large groups leave room
for. The bins of one cell after another then go to different shards, the fullest
bin to the emptiest shard, so what is uneven in one cell is made up for by the
next ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

SHARDS = 40
CELL = 20_000
#: Bytes that a document takes beside its text.
OVERHEAD = 16
#: Balancing bytes counts so many times as much as words or rows.
BYTES_WEIGHT = 1000
AMOUNTS = ["size", "words", "count"]


def highest_dot_product(shares: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The shard of each group, whose shares are taken off what is ``left`` of the shards.

    Both have one column each for bytes, words and rows.
    """
    weights = np.array([BYTES_WEIGHT, 1, 1], float)
    shard = np.empty(len(shares), np.int64)
    for at in np.argsort(-(shares * weights).sum(axis=1), kind="stable"):
        chosen = int(np.argmax(left @ (shares[at] * weights)))
        left[chosen] -= shares[at]
        shard[at] = chosen
    return shard


def place_large(rows: DataFrame, full: np.ndarray, shards: int, cells: int) -> DataFrame:
    """One row per large group: digest, copies and its parts, each with shard and sums.

    ``full`` has the bytes, words and rows that one shard may hold. A group is
    large if it takes more than a quarter of what one cell gives to one shard.
    """
    size, _, count = full.tolist()
    fitting = F.greatest(F.lit(1), F.floor(F.least(size / F.col("size"), F.lit(count)))).cast("long")
    large = (
        rows.groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("size").alias("size"), F.max("words").alias("words"))
        .where((F.col("copies") > max(1.0, count / (4 * cells))) | (F.col("copies") * F.col("size") > size / (4 * cells)))
        .withColumn("parts", F.ceil(F.col("copies") / fitting))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("count", F.expr("(copies + parts - 1 - part) div parts"))
        .select("digest", "copies", "part", *[(F.col(k) * F.col("count")).alias(k) for k in ("size", "words")], "count")
    )

    def place(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = np.ones((shards, len(AMOUNTS)))
        for found in groups:
            yield found.assign(shard=highest_dot_product(found[AMOUNTS].to_numpy(float) / full, left))

    placed = (
        materialize(large, "large-texts")
        .coalesce(1)
        .sortWithinPartitions(F.desc("size"), F.desc("count"), "digest", "part")
        .mapInPandas(place, "digest binary, copies long, part long, size long, words long, count long, shard int")
    )
    parts = F.sort_array(F.collect_list(F.struct("part", "shard", *AMOUNTS))).alias("parts")
    return materialize(placed.groupBy("digest", "copies").agg(parts), "large-text-shards")


def join_cells(bins: Iterator[pd.DataFrame], filled: np.ndarray) -> Iterator[pd.DataFrame]:
    """The shard of each bin, and how many documents that shard holds before it.

    The bins come cell by cell, the fullest first. ``filled`` has the bytes of the
    large groups in each shard. Their documents come in further bins, one per
    shard, numbered from the number of shards on.
    """
    shards = len(filled)
    filled, documents = filled.copy(), np.zeros(shards, np.int64)
    current, free = None, None
    for found in bins:
        shard, base = np.empty(len(found), np.int64), np.empty(len(found), np.int64)
        for at, (cell, number, size, count) in enumerate(zip(*[found[k] for k in ("cell", "bin", "size", "count")])):
            if cell != current:
                current, free = cell, filled.copy()
            if number < shards:
                chosen = int(np.argmin(free))
                free[chosen] = np.inf
                filled[chosen] += size
            else:
                chosen = number - shards
            shard[at], base[at] = chosen, documents[chosen]
            documents[chosen] += count
        yield found[["cell", "bin"]].assign(shard=shard, base=base)


def assign_shards(docs: DataFrame, shards: int = SHARDS, cell: int = CELL) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the length of the text in UTF-8 plus ``OVERHEAD``, and
    ``slot`` numbers the documents of a shard from 0 without gaps. Null texts
    count as empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("words"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = materialize(rows, "document-sizes")
    total = rows.agg(F.sum("size"), F.sum("words"), F.count("*")).first()
    full = np.array([max(amount or 0, 1) for amount in total]) / shards
    cells = max(1, round(total[2] / cell))

    large = place_large(rows, full, shards, cells)
    taken = np.zeros((shards, len(AMOUNTS)))
    for shard, *amounts in large.select(F.inline("parts")).groupBy("shard").agg(*[F.sum(k) for k in AMOUNTS]).collect():
        taken[shard] = amounts
    left = 1 - taken / full

    # The copies of a large group are dealt in slices, so that no cell gets many more rows than others.
    slices = F.ceil(F.col("copies") * shards / cell)
    dealt = (
        rows.join(large.select("digest", "copies", F.col("parts.shard").alias("homes")), "digest", "left")
        .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("row"), slices), F.lit(0)))
        .withColumn("cell", ((F.pmod(F.xxhash64("digest"), F.lit(cells)) + F.col("slice")) % cells).cast("int"))
        .select("row", "size", "words", "digest", "homes", "slice", "cell")
    )

    def place(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("row")
        whole = found["homes"].notna().to_numpy()
        turn = found.groupby(["digest", "slice"]).cumcount() + found["slice"]
        bins = np.empty(len(found), np.int64)
        bins[whole] = [shards + homes[at % len(homes)] for homes, at in zip(found["homes"][whole], turn[whole])]
        small = found[~whole]
        group = small.groupby("digest", sort=False).ngroup().to_numpy()
        amounts = np.stack([small["size"], small["words"], np.ones(len(small))], axis=1)
        sums = np.stack([np.bincount(group, amounts[:, k]) for k in range(3)], axis=1)
        # The cell is packed as if it were all that is to fill the rest of the shards.
        shares = sums / np.maximum(sums.sum(axis=0), 1) * left.sum(axis=0)
        bins[~whole] = highest_dot_product(shares, left.copy())[group]
        found["bin"] = bins
        found["place"] = found.groupby("bin").cumcount()
        return found[["row", "size", "cell", "bin", "place"]]

    placed = materialize(
        dealt.groupBy("cell").applyInPandas(place, "row long, size long, cell int, bin int, place long"), "shard-places"
    )
    bins = placed.groupBy("cell", "bin").agg(F.sum("size").alias("size"), F.count("*").alias("count"))
    joined = (
        bins.coalesce(1)
        .sortWithinPartitions("cell", F.desc("size"), "bin")
        .mapInPandas(lambda found: join_cells(found, taken[:, 0]), "cell int, bin int, shard int, base long")
    )
    return (
        rows.join(placed.drop("size"), "row")
        .join(materialize(joined, "shard-bins"), ["cell", "bin"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("place")).alias("slot"))
    )
