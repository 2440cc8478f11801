"""Stages of the corpus pipeline on small tables that the tests make up."""

from __future__ import annotations

import os
import random

import pytest

from corpus_pipeline import cut_repeated_passages, encode, keep_one_of_similar, mix, run
from salesmart.session import materialize

SCHEMA = "doc_id long, text string, source string, n_chars long"


def _text(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(words))


@pytest.mark.parametrize(
    ("ids", "kept"),
    [
        ([(1, 0), (1, 0), (2, 1)], [(1, 0), (2, 1)]),
        ([(None, 0), (None, 0), (None, 1)], [(None, 0), (None, 1)]),
        ([(4, 0), (None, 0), (3, 0), (3, 0)], [(3, 0)]),
        ([(5, 0), (5, 1), (2, 1)], [(5, 0), (2, 1)]),
        ([(7, 0), (6, 0), (8, 1)], [(6, 0), (8, 1)]),
    ],
    ids=["same id", "no id", "some ids", "two texts under one id", "ids of their own"],
)
def test_one_row_of_repeated_documents_reaches_the_mix(spark, ids, kept):
    docs = spark.createDataFrame([(i, _text(t), "a", len(_text(t))) for i, t in ids], SCHEMA).repartition(3)
    want = sorted((str(i), _text(t)) for i, t in kept)
    for stage in (keep_one_of_similar, cut_repeated_passages):
        docs = materialize(stage(spark, docs, ""))
        assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == want
    assert {str(r.doc_id) for r in mix(spark, docs, "").collect()} == {i for i, _ in want}


def test_ids_of_stretches_are_those_of_their_document(spark):
    import sentencepiece

    texts = [_text(i, 200).replace(" w1", "\nw1").replace(" w2", "  w2").replace(" w3", "\n\n\tw3") for i in range(4)] + [None, "", "\n starts", "one"]
    docs = spark.createDataFrame([(i, t, "a", 0) for i, t in enumerate(texts)], SCHEMA)
    rows = encode(spark, materialize(mix(spark, docs, "")), "").collect()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {}
    for row in sorted(rows, key=lambda row: (row.place, row.at)):
        found.setdefault(row.doc_id, []).append(row)
    assert found.keys() == {0, 1, 2, 3, 6, 7}
    for i, stretches in found.items():
        # One source is mixed once over, so each stretch occurs once; its first words tell where it belongs.
        whole = model.encode(texts[i]) + [model.eos_id()]
        parts = [row.ids for row in stretches]
        assert sum(map(len, parts)) == len(whole)
        while whole:
            part = next(part for part in parts if whole[: len(part)] == part)
            parts.remove(part)
            whole = whole[len(part) :]


def test_all_stages_take_empty_and_odd_tables(spark, tmp_path):
    good = [(i, _text(i), "a", 0) for i in range(30)]
    odd = [(None, None, None, None), (50, "", "b", 0), (50, "", "b", 0), (51, " \n ", None, 0), (52, _text(1), "b", 0)]
    for name, rows in (("none", []), ("odd", good + odd)):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, 1) for i in range(20)] if rows else [], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        ids = {row.doc_id for row in run(spark, folder).collect()}
        assert ids <= {row[0] for row in rows}
        assert 52 not in ids
        assert not rows or ids
