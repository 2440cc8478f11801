"""Connected components of linked rows, in a number of rounds that grows with the logarithm of the longest chain.

Links are contracted to stars: in turn, every node points its larger
neighbours to its smallest one, and every node points its smaller neighbours
and itself to the smallest of them. Each step is a grouped minimum (combined
before the shuffle) and an equi-join, and keeps what is connected. When a
round changes nothing, every node points to the smallest node of its component.

Rows that share a key value need no row pairs: a key links each of its rows to
the smallest of them, which is one link per row however common the key is.
Each round's links are written to the checkpoint folder, and the tables of
earlier rounds are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize, remove_created


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least)


def components_of_links(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from every id of a table of links.

    ``links`` has two columns of one type. A link from an id to itself and a
    link with a null end connect nothing; ids without other links are left out.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    older: list[str] = []
    state = None
    while True:
        written: list[str] = []
        current = materialize(current, written)
        # Stars are the only links that both steps leave as they are.
        now = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.countDistinct("a")
        ).first()
        remove_created(spark, older)
        if now == state or now[0] == 0:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        state, older = now, written
        current = _small_star(_large_star(current).distinct()).distinct()


def connected_components(edges: DataFrame, id_col: str, key_col: str = "_key") -> DataFrame:
    """Component label (smallest id) per id of an (id, key) edge table.

    ``edges`` holds one row per (id, key) link; an id with no key is its own
    component only if it appears with some key (give it a unique key).
    Returns (id_col, "Component").
    """
    created: list[str] = []
    keyed = materialize(edges.select(id_col, key_col).where(F.col(key_col).isNotNull()).distinct(), created)
    smallest = keyed.groupBy(key_col).agg(F.min(id_col).alias("_first"))
    found = components_of_links(keyed.join(smallest, key_col).select(id_col, "_first"))
    return (
        keyed.select(id_col).distinct()
        .join(found.withColumnRenamed("id", id_col), id_col, "left")
        .select(id_col, F.coalesce("component", id_col).alias("Component"))
    )
