"""Near-duplicate vectors of the same label, as connected groups.

Equal vectors are one vector with several rows. The others are dealt to
shards, each with its own small-world graph, and every shard of a label answers
the vectors of all of them. A shard stays in one task while the others' vectors
pass by it. Its beam is set by an audit first: stored vectors, moved a little,
must find what a comparison with the whole shard finds, the vector that each
was made from among it. The beam widens until they do. Links are verified by
cosine in double precision. A task returns no pairs, only a count for each
vector and the links that connect what it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.graph_index import LINKS, GraphIndex
from salesmart.llm.workers import pack_vectors, send_package
from salesmart.operators.components import components_of_links
from salesmart.session import materialize, remove_created

SHARD_ROWS = 8192
#: Vectors of a shard that are moved and looked up to audit it, and the share of their links to find.
AUDIT = 256
RECALL = 0.995

_SHARD = "label string, shard long, ids binary, copies binary, vectors binary, levels binary, links binary"


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very small or large components stay in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _build(key: tuple, table: pa.Table) -> pa.Table:
    ids, vectors = pack_vectors(table)
    vectors = _unit(vectors)
    graph = GraphIndex.build(vectors.astype(np.float32))
    packed = [ids, table.sort_by("id")["copies"].to_numpy().astype(np.int64)]
    packed += [vectors, graph.levels, np.stack(graph.links).astype(np.int32)]
    values = [pa.array([x.tobytes()], pa.binary()) for x in packed]
    return pa.table([pa.array([key[0].as_py()]), pa.array([key[1].as_py()]), *values], names=["label", "shard", "ids", "copies", "vectors", "levels", "links"])


def moved_copies(vectors: np.ndarray, least: float, count: int) -> np.ndarray:
    """About ``count`` of the unit ``vectors``, each turned away until its cosine with the original is halfway from 1 to ``least``."""
    some = vectors[:: max(1, len(vectors) // count)].astype(np.float64)
    aside = np.random.default_rng(len(vectors)).normal(size=some.shape)
    aside -= np.einsum("ij,ij->i", aside, some)[:, None] * some
    aside /= np.maximum(np.sqrt(np.einsum("ij,ij->i", aside, aside)), 1e-9)[:, None]
    cosine = (1 + least) / 2
    return (cosine * some + np.sqrt(1 - cosine**2) * aside).astype(np.float32)


def audited_beam(graph: GraphIndex, least: float, queries: np.ndarray) -> int:
    """The narrowest beam, from 32 on, with which ``queries`` find the share ``RECALL`` of their links."""
    true = int(np.count_nonzero(queries @ graph.vectors.T >= least))
    beam = 32
    while len(graph.near(queries, least, beam)[0]) < RECALL * true:
        beam *= 2
    return beam


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest node that each of ``size`` nodes is connected to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _meet(least: float):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loose = least - 1e-5
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["from"] is None:
                    ids, copies, levels = (np.frombuffer(row[x], np.int64) for x in ("ids", "copies", "levels"))
                    vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                    links = np.frombuffer(row["links"], np.int32).reshape(-1, len(ids), 2 * LINKS)
                    graph = GraphIndex(vectors.astype(np.float32), list(links), levels)
                    beam = audited_beam(graph, loose, moved_copies(vectors, least, AUDIT))
                    continue
                asking = np.frombuffer(row["ids"], np.int64)
                queries = np.frombuffer(row["vectors"]).reshape(len(asking), -1)
                if vectors.shape[1] != queries.shape[1]:
                    raise ValueError("vectors of one label have different lengths")
                query, node = graph.near(queries.astype(np.float32), loose, beam)
                # Numbers in the order of ids, so the smallest number is the smallest id.
                every = np.unique(np.concatenate([ids, asking]))
                near = np.concatenate([np.einsum("ij,ij->i", queries[query[i : i + 100_000]], vectors[node[i : i + 100_000]]) for i in range(0, len(query), 100_000)] or [np.empty(0)])
                linked = (near >= least) & (asking[query] != ids[node])
                query, node = query[linked], node[linked]
                count = np.bincount(query, copies[node], minlength=len(asking)).astype(np.int64)
                a, b = np.searchsorted(every, asking[query]), np.searchsorted(every, ids[node])
                root = every[_forest(a, b, len(every))]
                yield pa.RecordBatch.from_pydict(
                    {"id": np.concatenate([asking, every]), "links": np.concatenate([count, np.zeros(len(every), np.int64)]), "root": np.concatenate([asking, root])}
                )

    return meet


def group_similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.98
) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row of ``vectors``.

    Rows link when their labels are equal and not null and the cosine of their
    vectors is at least ``least``. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable, and ``kept`` says
    whether that is the row's own. Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, nor do rows without an
    id. Vectors of one label must have one length; different ones are an error.
    """
    spark = vectors.sparkSession
    send_package(spark)
    created: list[str] = []
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"), (vector.isNotNull() & ~bad).alias("whole"))
    usable = rows.where("whole and id is not null and label is not null").select("id", "label", F.transform("vector", lambda x: x + 0.0).alias("vector"))
    distinct = materialize(usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), created)
    members = materialize(usable.join(distinct, ["label", "vector"]).select("id", "first", "copies"), created)

    sizes = distinct.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards"))
    dealt = distinct.join(sizes, "label").select(
        "label", F.pmod(F.xxhash64("first"), "shards").alias("shard"), F.col("first").alias("id"), "copies", "vector"
    )
    shards = materialize(dealt.groupBy("label", "shard").applyInArrow(_build, _SHARD), created)
    names = shards.select("label", "shard")
    asked = shards.select("label", F.col("shard").alias("from"), "ids", "vectors").join(names, "label")
    # A shard sorts before the vectors that it answers.
    met = (
        shards.withColumn("from", F.lit(None).cast("long")).unionByName(asked, allowMissingColumns=True)
        .repartition("label", "shard").sortWithinPartitions("label", "shard", F.asc_nulls_first("from"))
    )
    found = materialize(met.mapInArrow(_meet(least), "id long, links long, root long"), created)

    component = components_of_links(members.select("id", "first").union(found.select("id", "root")))
    direct = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    counted = members.join(direct, "first").select("id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    result = materialize(
        rows.select("id").join(counted, "id", "left").join(component, "id", "left").select(
            F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id")
        ).withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
    remove_created(spark, created)
    return result
