"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tidemark.sources.lake import read_table


def test_every_stage_hands_on_documents(spark, smallest):
    whole = read_table(spark, smallest, "documents")
    docs, left = whole, whole.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, smallest).checkpoint()
        assert docs.columns == whole.columns and 0 < docs.count() <= left
        left = docs.count()
    assert left < whole.count()
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    places = defaultdict(list)
    for piece in corpus_pipeline.pack(spark, docs, smallest).collect():
        assert piece["doc_id"] in ids
        places[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
