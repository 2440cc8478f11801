"""What replacing a store by another would change, by content rather than by ID.

Each row gets a fingerprint of its content in which the fingerprint of the row
that a foreign key points to stands for the key. So a country is equal to another only if
their regions are, and an order line only if customer and product are, all the way up,
however the two stores number their rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import StoreTables
from salesmart.session import materialize, remove_created
from salesmart.sources.store import table_path

#: Rows of both stores that one task compares, so that its memory does not grow with them.
ROWS_PER_TASK = 1_000_000
#: Foreign keys of each table and the table that they point to, parents first.
REFERENCES = {
    "dim_region": {},
    "dim_country": {"RegionID": "dim_region"},
    "dim_customer": {"CountryID": "dim_country"},
    "dim_category": {},
    "dim_product": {"ProductCategoryID": "dim_category"},
    "order_detail": {"CustomerID": "dim_customer", "ProductID": "dim_product"},
}


def _digest(values: list[Column]) -> Column:
    return F.unhex(F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).cast("binary")))


def fingerprints(store: StoreTables, created: list[str]) -> dict[str, DataFrame]:
    """Every table with ``_content``, null for a row that points, directly or further up, to a missing row."""
    tables, found = store.as_dict(), {}
    for name, parents in REFERENCES.items():
        table = tables[name]
        own = table.columns[0]
        for key, parent in parents.items():
            above = found[parent].select(F.col(found[parent].columns[0]).alias(key), F.col("_content").alias(f"_{key}"))
            table = table.join(above, key, "left")
        values = [F.hex(f"_{c}").alias(c) if c in parents else F.col(c) for c in tables[name].columns if c != own]
        whole = reduce(Column.__and__, [F.col(f"_{key}").isNotNull() for key in parents], F.lit(True))
        table = table.select(*tables[name].columns, F.when(whole, _digest(values)).alias("_content"))
        # Parents are read once by their own comparison and once by each table below them.
        found[name] = table if name == "order_detail" else materialize(table, created)
    return found


def preview_reload(spark: SparkSession, store: StoreTables, rebuilt: StoreTables, folder: str) -> DataFrame:
    """(Table, Same, Removed, Added) for every table; equal rows match one to one.

    The rows that would go or come are written to ``<folder>/<table>.parquet``, one
    for each content, with how many of them are ``Removed`` or ``Added`` and with
    one such row of the ``Old`` or ``New`` table. Neither store is changed.
    """
    created: list[str] = []
    old, new = fingerprints(store, created), fingerprints(rebuilt, created)
    counts = []
    for name in store.as_dict():
        sides = []
        for side, table in (("Old", old[name]), ("New", new[name])):
            columns = [c for c in table.columns if c != "_content"]
            # A row with a missing reference matches nothing, so it is a content of its own.
            alone = F.when(F.col("_content").isNull(), F.concat(F.lit(side), F.col(columns[0]).cast("string")))
            row = F.struct(*columns)
            sides.append(table.select(
                "_content", alone.alias("_alone"), *[(row if s == side else F.lit(None).cast(table.select(row).schema[0].dataType)).alias(s) for s in ("Old", "New")],
                F.lit(1 if side == "Old" else -1).alias("_side"),
            ))
        more = F.sum("_side")
        rows = store.as_dict()[name].count()
        tasks = (rows + rebuilt.as_dict()[name].count()) // ROWS_PER_TASK + 1
        changed = (
            sides[0].unionByName(sides[1]).repartition(tasks, "_content", "_alone").groupBy("_content", "_alone")
            .agg(F.greatest(more, F.lit(0)).alias("Removed"), F.greatest(-more, F.lit(0)).alias("Added"),
                 F.first("Old", ignorenulls=True).alias("Old"), F.first("New", ignorenulls=True).alias("New"))
            .where("Removed > 0 OR Added > 0").drop("_content", "_alone")
        )
        changed.write.mode("overwrite").parquet(table_path(folder, name))
        written = spark.read.schema(changed.schema).parquet(table_path(folder, name))
        removed, added = written.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("Removed", "Added")]).first()
        counts.append((name, rows - removed, removed, added))
    remove_created(spark, created)
    return spark.createDataFrame(counts, "Table string, Same bigint, Removed bigint, Added bigint")
