"""Exact top-k search by inner product over an impact-ordered index.

Vectors have integer components. In the index of a shard, a posting segment
lists the rows whose component in one dimension has one quantised impact. A
search takes a block of queries through the segments by descending impact and
adds up partial scores. What the segments of smaller impact can still add to
a row's score is at most the length of the row's unseen part times that of the
query, so it is known which rows can be among the k best. Once those are few,
the smaller impacts are skipped. Possible members are scored exactly.

A shard is sent to one task and stays there, while the blocks of queries pass
by it: every query has to meet every shard, but no vector is stored or sent
once for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.workers import pack_vectors, send_package

SHARD_ROWS = 8192
QUERY_ROWS = 128
#: Most impacts a component can have on either side of zero.
IMPACTS = 64
#: Shares of all squared components that are still unseen when a search looks whether it can stop.
LOOKS = (0.01, 0.003, 0.001)
_PACKED = "part long, ids binary, vectors binary"


def _pack(key: tuple, table: pa.Table) -> pa.Table:
    ids, vectors = pack_vectors(table)
    return pa.table({"part": [key[0].as_py()], "ids": pa.array([ids.tobytes()], pa.binary()), "vectors": pa.array([vectors.tobytes()], pa.binary())})


class ImpactIndex:
    """Posting segments of one shard's vectors, by descending impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        unit = max(1.0, np.ceil(np.abs(vectors).max() / IMPACTS))
        impact = np.fix(vectors / unit)
        size = np.abs(impact).astype(np.int64)
        unseen = np.bincount(size.ravel(), (vectors**2).ravel())
        inexact = np.bincount(size.ravel(), ((vectors - unit * impact) ** 2).ravel())
        # Squares left once all impacts of at least 1, 2, ... have been taken.
        left = np.cumsum(unseen)[:-1] + inexact[::-1].cumsum()[::-1][1:]
        ends = {1}
        for share in LOOKS:
            ends.update(np.flatnonzero(left <= share * unseen.sum())[-1:] + 1)

        segments = []
        for dimension, column in enumerate(impact.T):
            order = np.argsort(column, kind="stable")
            values, first = np.unique(column[order], return_index=True)
            segments += [(abs(v), dimension, unit * v, rows) for v, rows in zip(values, np.split(order, first[1:]), strict=True) if v]
        segments.sort(key=lambda segment: -segment[0])
        #: (segments to take, length of what is then unseen of each row)
        self.stages, before = [], np.inf
        for end in sorted(ends, reverse=True):
            rest = np.where(size >= end, vectors - unit * impact, vectors)
            self.stages.append(([x[1:] for x in segments if end <= x[0] < before], np.sqrt((rest**2).sum(1))))
            before = end

    def _possible(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Which rows (down) may be among the k best of which queries (across)."""
        weights, length = np.ascontiguousarray(queries.T), np.sqrt((queries**2).sum(1)) * (1 + 1e-9)
        itself = self.ids[:, None] == own
        partial = np.zeros(itself.shape)
        place = max(len(self.ids) - k, 0)
        for segments, rest in self.stages:
            for dimension, value, rows in segments:
                partial[rows] += value * weights[dimension]
            missing = rest[:, None] * length
            bar = np.partition(np.where(itself, -np.inf, partial - missing), place, axis=0)[place]
            possible = (partial + missing >= bar) & ~itself
            if possible.sum() <= 8 * k * len(queries):
                break
        return possible

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(id of the query, ids, scores) of the k best rows of each query, without rows of its own id."""
        for query, mine, possible in zip(queries, own, self._possible(queries, own, k).T, strict=True):
            rows = np.flatnonzero(possible)
            scores = self.vectors[rows] @ query
            best = np.lexsort((self.ids[rows], -scores))[:k]
            yield mine, self.ids[rows[best]], scores[best]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                if row["block"] is None:
                    index = ImpactIndex(ids, vectors)
                    continue
                if index.vectors.shape[1] != vectors.shape[1]:
                    raise ValueError("vectors have different lengths")
                found = list(index.search(vectors, ids, k))
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(ids, [len(x[1]) for x in found]),
                    "vec_id": np.concatenate([x[1] for x in found]),
                    "score": np.concatenate([x[2] for x in found]).astype(np.int64),
                })

    return search


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query with all other rows.

    ``queries`` is a condition on the input's columns that says which rows ask.
    Vectors hold integers (of any numeric type), all of one length; vectors of
    different lengths are an error. Null or empty vectors and vectors with null
    or non-finite components take no part; neither do rows without an id. Ties
    go to smaller ids.
    """
    send_package(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (
        vectors.where(F.col(id_col).isNotNull() & vector.isNotNull() & (F.size(vector) > 0) & ~bad)
        .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    )
    count, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = -(-max(count, 1) // SHARD_ROWS), -(-max(asking, 1) // QUERY_ROWS)

    def packed(df: DataFrame, parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
        return df.select(part, "id", "vector").groupBy("part").applyInArrow(_pack, _PACKED)

    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    asked = packed(rows.where("asks"), blocks).select(every_shard.alias("shard"), F.col("part").alias("block"), "ids", "vectors")
    kept = packed(rows, shards).select(F.col("part").alias("shard"), F.lit(None).cast("long").alias("block"), "ids", "vectors")
    # A shard sorts before the blocks that it answers.
    met = kept.union(asked).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", F.asc_nulls_first("block"))
    found = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
