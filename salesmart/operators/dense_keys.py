"""Dense surrogate keys 1..n in a total sort order, without a single-task sort.

Rows are range-partitioned on the sort key and sorted inside each partition;
each row records its partition and its position there. That tagged table is
written to the reliable checkpoint folder, because range bounds are sampled
and a second evaluation could split rows differently. The per-partition row
counts form a table with one row per partition, whose running sums are the
partition offsets; it is broadcast (its size is the partition count) and added
to every row's position. Inputs of every size take this path; adaptive
execution merges the neighbouring ranges of a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import materialize


def assign_dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    partitions: int | None = None,
    created: list[str] | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n without gaps in ``order_by`` order.

    ``order_by`` must be a total order (unique per row) for the numbering to
    be fully determined; rows equal on it get distinct, arbitrary numbers.
    ``partitions`` fixes the number of ranges. The folder written on the way is
    appended to ``created`` when given.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    tagged = materialize(
        ranged.sortWithinPartitions(*keys)
        .withColumn("_dk_part", F.spark_partition_id())
        .withColumn("_dk_row", F.monotonically_increasing_id()),
        created,
    )
    sizes = tagged.groupBy("_dk_part").agg(
        F.count(F.lit(1)).alias("_dk_rows"), F.min("_dk_row").alias("_dk_first")
    )
    before = Window.orderBy("_dk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(
        "_dk_offset", F.coalesce(F.sum("_dk_rows").over(before), F.lit(0))
    ).drop("_dk_rows")
    numbered = tagged.join(F.broadcast(offsets), "_dk_part").withColumn(
        id_col,
        (F.col("_dk_offset") + F.col("_dk_row") - F.col("_dk_first") + 1).cast("bigint"),
    )
    return numbered.drop("_dk_part", "_dk_row", "_dk_first", "_dk_offset")
