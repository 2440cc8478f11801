"""Unnesting parallel lists: one row per list position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest_parallel_lists(
    df: DataFrame,
    lists: Sequence[str],
    keep: Sequence[str] = (),
    position: str = "Position",
) -> DataFrame:
    """One row per record and position 1..m of the given array columns.

    m is the length of the *shortest* of ``lists``: pieces past it in longer
    arrays are dropped, never padded with nulls (``arrays_zip`` alone would
    pad). ``position`` counts from 1. The explode runs inside the scan's stage;
    nothing is shuffled.
    """
    shortest = F.least(*[F.size(c) for c in lists])
    zipped = F.slice(F.arrays_zip(*[F.col(c) for c in lists]), 1, shortest)
    exploded = df.select(*keep, F.posexplode(zipped).alias("_pos", "_piece"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias(position),
        *[F.col("_piece")[c].alias(c) for c in lists],
    )
