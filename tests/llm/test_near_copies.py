"""Which near copies go: every text that goes is similar to one that stays, and no
two that stay are similar. The texts are made up."""

from __future__ import annotations

import numpy as np

from shelfwise.llm import near_dedup


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def similar(x: str, y: str) -> bool:
    a, b = shingles(x), shingles(y)
    return len(a & b) >= 0.8 * len(a | b)


def check(spark, texts: list[str]) -> list[int]:
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, node int")
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    kept = sorted(r.doc_id for r in kept.collect())
    assert not [(i, j) for i in kept for j in kept if i < j and similar(texts[i], texts[j])]
    assert all(any(similar(texts[i], texts[k]) for k in kept) for i in range(len(texts)) if i not in kept)
    return kept


def test_only_similar_texts_of_a_chain_go(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([f"new{i}" for i in range(10 * step)] + words[10 * step :]) for step in range(8)]
    kept = check(spark, [*texts, texts[3], "alone " * 3])
    assert 2 < len(kept) < 8


def test_filled_in_forms_stay_unless_they_agree(spark):
    dice = np.random.default_rng(3)
    form = [f"label{i}" for i in range(120)]
    texts = []
    for i in range(150):
        own = list(form)
        own[60:60 + dice.integers(5, 25)] = [f"value{i}x{k}" for k in range(dice.integers(5, 25))]
        texts.append(" ".join(own))
    assert len(check(spark, texts)) > 10


def test_rows_without_id_or_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same text here"), (None, "same text here"), (1, None), (2, ""), (3, "a b"), (4, "A, b!")],
                                 "doc_id long, text string")
    assert sorted(map(str, (r.doc_id for r in near_dedup.drop_near_copies(docs).collect()))) == ["1", "3", "None", "None"]
    assert not near_dedup.drop_near_copies(docs.where("false")).collect()
