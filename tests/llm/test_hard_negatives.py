"""Mined negatives against a plain search of all pairs, on vectors made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives as miner

SCHEMA = "vec_id long, embedding array<float>, label int, place string"


def made_up_vectors() -> list[tuple]:
    """Clustered vectors of several lengths, with ties and rows that take no part."""
    dice = np.random.default_rng(7)
    centers = dice.normal(size=(4, 6))
    rows = []
    for i in range(400):
        length = [0.2, 1.0, 3.0][i % 3]
        vector = (centers[i % 4] + dice.normal(size=6) * 0.4) * length
        rows.append((i, vector.tolist(), int(dice.integers(0, 3)), "x"))
    same = rows[8][1]
    rows += [(400 + i, same, i % 2, "x") for i in range(6)]
    rows += [(500, [0.0] * 6, 1, "x"), (501, [0.5, 0.5], 2, "x"), (550, [-1.0] * 6, 1, "x"), (560, [1.0] * 6, 9, "x")]
    rows += [(600, None, 1, "x"), (601, [1.0, None], 1, "x"), (602, [math.nan], 1, "x"), (603, [math.inf], 1, "x")]
    rows += [(604, [1.0], None, "x"), (None, [1.0], 1, "x"), rows[0], (1, rows[1][1], 99, "x")]
    return rows


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    kept = {}
    for i, vector, label, _ in rows:
        if i is None or label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        kept[i] = min(kept.get(i, (label, whole)), (label, whole))
    found = set()
    for a, (label, own) in kept.items():
        if a % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other == label) for i, (other, v) in kept.items() if i != a)
        for score, p, _ in [s for s in scored if s[2]][:5]:
            fitting = [s for s in scored if not s[2] and -50 * score <= -100 * s[0] <= -95 * score][:3]
            found |= {(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("bucket", [2048, 16])
def test_negatives_match_a_plain_search(spark, monkeypatch, bucket):
    monkeypatch.setattr(miner, "BUCKET", bucket)
    monkeypatch.setattr(miner, "BLOCK", max(2, bucket // 8))
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = miner.hard_negatives(miner.labelled_vectors(table, F.col("label")), F.col("vec_id") % 50 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(row) for row in found.collect()]
    expected = plain_negatives(rows)
    assert len(found) == len(expected) > 20 and set(found) == expected


def test_no_vectors_give_no_negatives(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert not miner.hard_negatives(miner.labelled_vectors(table, F.col("label")), F.lit(True)).collect()


def test_coordinate_ranges_keep_every_close_row_and_drop_far_ones():
    directions = np.random.default_rng(3).normal(size=(2000, 8))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    lists = np.argsort(directions, axis=0).T
    for cosine in (0.3, 0.7, 0.95):
        kept = miner.feasible_rows(directions[0], cosine, directions, lists)
        assert set(np.flatnonzero(directions @ directions[0] >= cosine)) <= set(kept)
    assert len(kept) < 200
