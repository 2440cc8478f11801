"""Name-to-ID lookups: the highest ID wins when a name has several rows.

A dimension is distinct on its whole natural tuple, so one name can hold
several rows (a product at two prices, a customer at two addresses). Lookups
keep one ID per name, the highest, and joins go through the lookup, never
straight to the dimension, which would multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def highest_id_lookup(df: DataFrame, key: str | Column, id_col: str, key_name: str | None = None) -> DataFrame:
    """One row per key value with the highest ``id_col`` among its rows."""
    key_col = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else "Name")
    return df.groupBy(key_col.alias(name)).agg(F.max(id_col).alias(id_col))
