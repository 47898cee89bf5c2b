"""The corpus pipeline from start to end on small tables."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline


def test_documents_become_packed_sequences(spark, small_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    kept = {p.doc_id for p in pieces}
    assert kept < set(docs) and len(kept) > len(docs) / 2
    texts = [docs[i] for i in kept]
    assert len(set(texts)) == len(texts)
    toxic = {r.doc_id for r in spark.read.parquet(f"{small_dir}/labels.parquet").where("toxic = 1").collect()}
    assert len(toxic & kept) < len(toxic) / 2
    sequences, starts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        starts[p.doc_id].append((p.start, p.length))
    for places in [*sequences.values(), *starts.values()]:
        end = 0
        for start, length in sorted(places):
            assert start == end
            end += length
    assert max(sum(length for _, length in places) for places in sequences.values()) <= 2048
