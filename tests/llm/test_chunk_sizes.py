"""Results do not depend on how many chunks and buckets the texts fill."""

from __future__ import annotations

import random

import pytest

from salesmart.llm import byte_model, chunks
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.similar_documents import group_similar_documents


@pytest.mark.parametrize("operator", ["scores", "passages", "similar"])
def test_results_are_equal_for_one_chunk_and_for_many(spark, monkeypatch, operator):
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choice(["ka", "lomi", "tu", "sera", "mino"]) + str(draw.randrange(30)) for _ in range(n))
    shared = text(60)
    rows = [(i, f"{text(draw.randint(1, 60))} {shared if i % 5 == 0 else ''}") for i in range(60)] + [(60, None), (61, ""), (62, shared), (63, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    run = {
        "scores": lambda: byte_model.score_texts(docs, docs["doc_id"] % 5 != 1), "passages": lambda: remove_repeated_passages(docs),
        "similar": lambda: group_similar_documents(docs),
    }[operator]
    whole = sorted(map(tuple, run().collect()), key=str)
    for module in (chunks, byte_model):
        monkeypatch.setattr(module, "CHUNK_BYTES", 1_000)
    monkeypatch.setattr(chunks, "BUCKET_BYTES", 3_000)
    parts = sorted(map(tuple, run().collect()), key=str)
    assert len(parts) == len(rows)
    for a, b in zip(whole, parts, strict=True):
        assert a == pytest.approx(b) if operator == "scores" else a == b
