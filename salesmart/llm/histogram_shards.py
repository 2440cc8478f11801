"""Shards of equal size in bytes, cut out of one global order (histogram sort).

Rows are ordered by a hash key of fixed length: first the text, so equal
texts are neighbours, then the id, so a text with very many copies can still
be cut. Key prefixes are candidate boundaries. The bytes below them are
counted exactly over all partitions; prefixes that hold more than the tolerance
are probed further with longer ones, until every cell between two boundaries
is small. The shards' splitters are then known together with the number of
rows before each cell, so rows go straight to their shard and place in a
single exchange, and no task holds more than one cell at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import materialize

#: Hexadecimal digits of the first boundaries: 4,096 cells.
FIRST_DIGITS = 3
KEY_DIGITS = 32


def _digits(hashed: Column) -> Column:
    return F.lpad(F.hex(hashed), KEY_DIGITS // 2, "0")


def _cells(rows: DataFrame, probes: list[DataFrame]) -> DataFrame:
    """``rows`` with the cell of each: the prefix of its key that the last probe of it used."""
    rows = rows.withColumn("_cell", F.substring("_key", 1, FIRST_DIGITS))
    for probe in probes:
        finer = F.expr("substring(_key, 1, coalesce(_digits, length(_cell)))")
        rows = rows.join(probe, "_cell", "left").withColumn("_cell", finer).drop("_digits")
    return rows


def shard_by_bytes(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.01
) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within a shard).

    ``size`` is the text's length in UTF-8 bytes plus 1; null texts count as
    empty. Shards differ from an equal share by at most ``tolerance`` of it,
    or by one row where a single row is larger. Rows that are equal in id and
    text cannot be told apart and stay together. Input columns of the three
    names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.drop("shard", "slot").withColumns(
        {
            "size": (F.octet_length(text) + 1).cast("long"),
            "_key": F.concat(_digits(F.xxhash64(text)), _digits(F.xxhash64(F.col(id_col)))),
        }
    )
    keys = materialize(rows.select("_key", "size"))
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    most = total * tolerance / shards
    probes: list[DataFrame] = []
    while True:
        cells = materialize(
            _cells(keys, probes).groupBy("_cell").agg(
                F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min("_key").alias("low"), F.max("_key").alias("high")
            )
        )
        heavy = cells.where((F.col("bytes") > most) & (F.col("low") != F.col("high")))
        if heavy.isEmpty():
            break
        # The next boundaries lie where the keys of the cell begin to differ.
        shared = F.size(F.filter(F.sequence(F.lit(1), F.lit(KEY_DIGITS)), lambda i: F.col("low").substr(F.lit(1), i) == F.col("high").substr(F.lit(1), i)))
        probes.append(materialize(heavy.select("_cell", F.least(shared + 2, F.lit(KEY_DIGITS)).alias("_digits"))))
    # One row per cell: a few thousand, whatever the input's size.
    before = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    placed = cells.select(
        "_cell", "rows", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard")
    ).withColumn("_before", F.coalesce(F.sum("rows").over(Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("_cell").orderBy("_key"))
    return (
        _cells(rows, probes).join(placed.drop("rows"), "_cell")
        .withColumn("slot", (F.col("_before") + within - 1).cast("long"))
        .drop("_cell", "_key", "_before")
    )
