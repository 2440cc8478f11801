"""Repairing a store: rows with dangling references set aside, customers of one name merged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import store_name_key
from salesmart.operators.lookups import highest_id_lookup
from salesmart.schema import FOREIGN_KEYS, StoreTables
from salesmart.session import materialize, remove_created
from salesmart.sources.store import read_table, table_path, write_store

_COUNTS = ["Rows", "Quarantined", "Merged", "Changed"]


def _with_missing(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The table with ``Missing``: the absent rows (Table, ID) it points to, itself or through other rows.

    Tables it points to must have their ``Missing`` already. A null reference is missing, too.
    """
    rows, missing = tables[name], []
    columns = rows.columns
    for child, column, parent in FOREIGN_KEYS:
        if child != name:
            continue
        # A repeated ID counts as its soundest row, so that no row is joined twice.
        soundest = F.min(F.struct(F.size("Missing").alias("n"), F.col("Missing")))
        states = tables[parent].groupBy(F.col(tables[parent].columns[0]).alias(column)).agg(
            soundest["Missing"].alias(f"_{column}")
        )
        rows = rows.join(states, column, "left")
        absent = F.array(F.struct(F.lit(parent).alias("Table"), F.col(column).alias("ID")))
        missing.append(F.coalesce(F.col(f"_{column}"), absent))
    none = F.array().cast("array<struct<Table:string,ID:bigint>>")
    return rows.select(*columns, F.concat(none, *missing).alias("Missing"))


def _merged_customers(customers: DataFrame) -> DataFrame:
    """CustomerID and MergedInto, the highest ID of the same name, for each customer that is not that one."""
    named = customers.select("CustomerID", store_name_key("FirstName", "LastName").alias("_name"))
    highest = highest_id_lookup(named, "_name", "CustomerID").withColumnRenamed("CustomerID", "MergedInto")
    return (
        named.join(highest, "_name")
        .where(F.col("CustomerID") < F.col("MergedInto"))
        .groupBy("CustomerID")
        .agg(F.max("MergedInto").alias("MergedInto"))
    )


def _count(table: str, column: str, rows: DataFrame, sign: int = 1) -> DataFrame:
    """One row for ``table`` with the number of ``rows`` in ``column`` and 0 in the other counts."""
    return rows.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(table).alias("Table"),
        *[(F.col("_n") * (sign if c == column else 0)).cast("bigint").alias(c) for c in _COUNTS],
    )


def repair_store(spark: SparkSession, store: StoreTables, folder: str) -> DataFrame:
    """Write a repaired copy of ``store`` to the new folder ``<folder>/store``; the store itself stays as it is.

    First, rows that point to a missing row, directly or further up, go to
    ``<folder>/quarantine/<table>.parquet`` with the references that are
    missing. Then, of customers whose names are exactly equal, the one with the highest ID stays and
    takes over the order lines of the others; ``<folder>/merged_customers.parquet``
    says which went into which. Customers with a missing name are left alone, and so are repeated order lines.

    Returns per table its Rows after the repair and how many rows were
    Quarantined, Merged, or Changed to another customer.
    """
    created: list[str] = []
    tables = store.as_dict()
    try:
        for name in ("dim_region", "dim_category", "dim_country", "dim_product", "dim_customer"):
            tables[name] = materialize(_with_missing(tables, name), created)
        tables["order_detail"] = _with_missing(tables, "order_detail")
        sound = {name: rows.where(F.size("Missing") == 0).drop("Missing") for name, rows in tables.items()}
        for name, rows in tables.items():
            rows.where(F.size("Missing") > 0).write.parquet(table_path(f"{folder}/quarantine", name))

        merged_path = table_path(folder, "merged_customers")
        _merged_customers(sound["dim_customer"]).write.parquet(merged_path)
        merged = spark.read.parquet(merged_path)
        sound["dim_customer"] = sound["dim_customer"].join(merged, "CustomerID", "left_anti")
        sound["order_detail"] = (
            sound["order_detail"].join(merged, "CustomerID", "left")
            .withColumn("CustomerID", F.coalesce("MergedInto", "CustomerID"))
            .select(store.order_detail.columns)
        )
        write_store(sound, f"{folder}/store")
    finally:
        remove_created(spark, created)

    counts = [_count("dim_customer", "Merged", merged)]
    for name in tables:
        quarantined = spark.read.parquet(table_path(f"{folder}/quarantine", name))
        counts.append(_count(name, "Rows", read_table(spark, f"{folder}/store", name)))
        counts.append(_count(name, "Quarantined", quarantined))
    # Order lines of merged customers, less those set aside (the last table read above).
    counts.append(_count("order_detail", "Changed", store.order_detail.join(merged, "CustomerID", "left_semi")))
    counts.append(_count("order_detail", "Changed", quarantined.join(merged, "CustomerID", "left_semi"), sign=-1))
    return reduce(DataFrame.unionByName, counts).groupBy("Table").agg(*[F.sum(c).alias(c) for c in _COUNTS])
