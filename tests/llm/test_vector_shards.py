"""Vectors of several shards against comparisons of all with all. All vectors are made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from salesmart.llm import similar_vectors, top_inner_products
from salesmart.llm.graph_index import GraphIndex


@pytest.fixture(scope="module")
def near_copies():
    """5,000 vectors of 16 components: chains of near copies and some equal ones among unrelated ones."""
    draw = np.random.default_rng(11)
    base = draw.normal(size=(4000, 16))
    chain = [base[:300]]
    for _ in range(3):
        chain.append(chain[-1] + 0.13 * draw.normal(size=(300, 16)))
    return np.concatenate([base, *chain[1:], base[:100]])[draw.permutation(5000)]


def test_groups_over_several_shards(spark, near_copies, monkeypatch):
    monkeypatch.setattr(similar_vectors, "SHARD_ROWS", 2000)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(near_copies)]
    unit = near_copies / np.linalg.norm(near_copies, axis=1)[:, None]
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    while True:
        new = np.minimum(root, np.where(linked, root, len(rows)).min(1))
        if (new == root).all():
            break
        root = new
    found = similar_vectors.group_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    assert max(Counter(root.tolist()).values()) > 2
    assert got == {i: (int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(rows))}


def test_audit_widens_the_beam_of_a_poor_graph(near_copies):
    unit = np.unique(near_copies / np.linalg.norm(near_copies, axis=1)[:, None], axis=0)
    graph = GraphIndex.build(unit.astype(np.float32))
    queries = similar_vectors.moved_copies(unit, 0.98, 256)
    assert np.allclose(np.linalg.norm(queries, axis=1), 1, atol=1e-5)
    assert ((queries @ unit.T.astype(np.float32)).max(1) >= 0.9899).all()
    beam = similar_vectors.audited_beam(graph, 0.98, queries)
    for links in graph.links:
        links[:, 3:] = -1
    assert similar_vectors.audited_beam(graph, 0.98, queries) > beam


def test_search_over_several_shards(spark, near_copies, monkeypatch):
    monkeypatch.setattr(top_inner_products, "SHARD_ROWS", 1500)
    whole = np.round(20 * near_copies)
    rows = [(i, v.tolist()) for i, v in enumerate(whole)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in top_inner_products.top_inner_products(df, F.col("vec_id") % 10 == 0).collect())
    want = []
    for query in range(0, len(rows), 10):
        scores = (whole @ whole[query]).astype(int)
        order = np.lexsort((np.arange(len(rows)), -scores))
        want += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(order[order != query][:20], 1)]
    assert got == want


def test_search_is_exact_without_the_smallest_impacts(near_copies):
    whole = np.round(20 * near_copies[:2000])
    ids = np.arange(len(whole))
    index = top_inner_products.ImpactIndex(ids, whole)
    assert len(index.stages) > 1 and index.stages[-1][0]
    index.stages.pop()
    for query, found, scores in index.search(whole[:50], ids[:50], 20):
        exact = whole @ whole[query]
        assert scores.tolist() == sorted(exact[ids != query], reverse=True)[:20]
        assert (exact[found] == scores).all()


def test_vectors_of_different_lengths_are_refused(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [1.0, 2.0, 3.0, 4.0], "a")], "vec_id long, embedding array<double>, label string")
    with pytest.raises(PythonException, match="different lengths"):
        top_inner_products.top_inner_products(df, F.lit(True)).collect()
    with pytest.raises(PythonException, match="different lengths"):
        similar_vectors.group_similar_vectors(df)
