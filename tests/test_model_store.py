"""The published word-count model: stored as tables, reloaded, and scoring
the same reviews again from the stored tables gives the same rows."""

from __future__ import annotations

import os

from shelfwise.operators import corpus as C
from shelfwise.operators import count_nb as NB
from shelfwise.sources import tables as S
from tests.conftest import assert_same_rows, rows_of_spark


def test_scores_from_stored_model_are_repeatable(spark, small_dir, scratch_dir):
    reviews = S.reviews(spark, small_dir)
    path = os.path.join(scratch_dir, "model")
    NB.save_model(C.with_split(reviews, "train"), path, NB.STANDARD)
    assert os.path.isdir(os.path.join(path, NB.MODEL_TERMS))
    assert os.path.isdir(os.path.join(path, NB.MODEL_CLASSES))
    first = rows_of_spark(NB.score_stored(spark, path, reviews))
    again = rows_of_spark(NB.score_stored(spark, path, reviews))
    assert_same_rows(first, again)
    assert len(first) == 2 * reviews.count()
    fresh = NB.scores(C.with_split(reviews, "train"), reviews, NB.STANDARD)
    assert_same_rows([r[:3] for r in first], rows_of_spark(fresh.select("doc_id", "label_class", "score")))
