"""The labelled corpus read from one text file per split and class gives the
same classifier results as the same reviews read from the table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import corpus as C
from shelfwise.operators import count_nb as NB
from shelfwise.operators import evaluation as E
from shelfwise.sources import corpus as SC
from shelfwise.sources import tables as S


def test_corpus_from_text_files_matches_table(spark, small_dir, scratch_dir):
    reviews = S.reviews(spark, small_dir)
    files = {}
    for split in ("train", "test"):
        for label in (0.0, 1.0):
            rows = (reviews.filter((F.col("split") == split) & (F.col("label") == label))
                    .orderBy("doc_id").select("text").collect())
            folder = os.path.join(scratch_dir, f"{split}_{int(label)}")
            os.makedirs(folder)
            with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
                for r in rows:
                    fh.write(r.text.replace("\n", " ").replace("\r", " ") + "\n")
            files[(split, label)] = folder
    corpus = SC.read_labelled_corpus(spark, files)
    assert corpus.count() == reviews.count()
    assert corpus.select("doc_id").distinct().count() == corpus.count()
    counts = {(r.split, r.label): r["count"] for r in corpus.groupBy("split", "label").count().collect()}
    expected = {(r.split, r.label): r["count"] for r in reviews.groupBy("split", "label").count().collect()}
    assert counts == expected
    flat = reviews.withColumn("text", F.translate("text", "\n\r", "  "))
    for profile in (NB.PER_CLASS, NB.STANDARD):
        a = E.accuracy(NB.predictions(C.with_split(corpus, "train"), C.with_split(corpus, "test"), profile)).first()
        b = E.accuracy(NB.predictions(C.with_split(flat, "train"), C.with_split(flat, "test"), profile)).first()
        assert (a.n_test, a.n_correct) == (b.n_test, b.n_correct)
        assert a.accuracy == pytest.approx(b.accuracy)
    correct = E.correct_predictions(NB.predictions(C.with_split(corpus, "train"), C.with_split(corpus, "test"),
                                                   NB.STANDARD))
    assert correct.filter(F.col("prediction") != F.col("label")).count() == 0
