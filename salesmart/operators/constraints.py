"""Integrity checks of the store: primary keys, not-null columns, foreign keys.

Each table is scanned once for its key and null counts: rows are grouped by
the key (partial aggregation combines map-side), then the groups are summed.
Foreign keys are anti-joins of the child's non-null keys against the parent's
keys; Spark picks broadcast or shuffle by the parent's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schema import FOREIGN_KEYS, StoreTables


def _table_checks(name: str, df: DataFrame) -> DataFrame:
    key, *others = df.columns
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"_null_{c}") for c in others],
    )
    duplicated = (F.col(key).isNull()) | (F.col("_rows") > 1)
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(duplicated, F.col("_rows")).otherwise(0)), F.lit(0)).alias("primary key"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"not null {c}") for c in others],
    )
    names = ["primary key"] + [f"not null {c}" for c in others]
    stacked = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return totals.selectExpr(
        f"'{name}' as Table", f"stack({len(names)}, {stacked}) as (Constraint, Violations)"
    )


def _foreign_key_check(child: DataFrame, column: str, parent: DataFrame, child_name: str) -> DataFrame:
    parent_key = parent.columns[0]
    parents = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    orphans = child.select(column).where(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("Violations")).select(
        F.lit(child_name).alias("Table"),
        F.lit(f"foreign key {column}").alias("Constraint"),
        "Violations",
    )


def check_constraints(store: StoreTables) -> DataFrame:
    """One row per (Table, Constraint) with its violation count, zero counts included."""
    tables = store.as_dict()
    parts = [_table_checks(name, df) for name, df in tables.items()]
    parts += [
        _foreign_key_check(tables[child], column, tables[parent], child)
        for child, column, parent in FOREIGN_KEYS
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
