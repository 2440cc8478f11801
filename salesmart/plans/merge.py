"""Incremental merge of export lines into an existing store.

Existing rows keep their IDs (orphans included); each natural key not yet in
the store gets one new row with an ID above the table's current maximum,
numbered in natural-key order. Names then resolve to the highest ID of the
name, new rows included. Every accepted order line becomes a new order_detail
row. A ledger of merged (SourceFile, LineNo) keys makes a rerun add nothing; it
is part of the store's version, so tables and ledger become valid in one step.
The new lines are parsed once, as in a load (customer tuples, packed
positions, short lines), and judged against the merged dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import exact_price
from salesmart.functions.text import store_name_key
from salesmart.operators.dense_keys import assign_dense_keys
from salesmart.operators.lookups import highest_id_lookup
from salesmart.plans.normalize import NormalizedLoad
from salesmart.schema import LINE_KEY, StoreTables
from salesmart.sources.store import (
    current_folder,
    load_store,
    new_version,
    publish_version,
    read_table,
    table_path,
    write_store,
)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _append_new(
    existing: DataFrame, candidates: DataFrame, key: list[str], id_col: str, created: list[str]
) -> DataFrame:
    """``existing`` plus one row per candidate key it lacks, IDs continuing above its maximum."""
    fresh = candidates.select(*key).distinct().join(existing.select(*key), key, "left_anti")
    # One value: the table's largest ID.
    top = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = assign_dense_keys(fresh, key, "_n", created=created)
    return existing.unionByName(
        numbered.withColumn(id_col, F.col("_n") + F.lit(top)).select(*existing.columns)
    )


def merge_export_batch(spark: SparkSession, store_dir: str, exports: DataFrame, out_dir: str) -> DataFrame:
    """Merge export lines into the store of ``store_dir``; write the updated store and rejects to ``out_dir``.

    Both may be the same folder. The new tables and the keys of all lines merged so far
    (``merged_lines``) are a new version of the store in ``out_dir``: a merge that
    stops anywhere leaves the store as it was and can be run again. Returns the row count of each updated table.
    """
    out_dir = out_dir.rstrip("/")
    current = current_folder(spark, store_dir)
    store = load_store(spark, current)
    merged_before = None
    if _path_exists(spark, table_path(current, "merged_lines")):
        merged_before = spark.read.parquet(table_path(current, "merged_lines"))
        exports = exports.join(merged_before, LINE_KEY, "left_anti")
    load = NormalizedLoad(exports)
    created = load.created
    try:
        people = load.people
        region = _append_new(store.region, people, ["Region"], "RegionID", created)
        region_lookup = highest_id_lookup(region, "Region", "RegionID")

        country = _append_new(
            store.country, people.join(region_lookup, "Region"), ["Country", "RegionID"], "CountryID", created
        )
        country_lookup = highest_id_lookup(country, "Country", "CountryID")

        customer = _append_new(
            store.customer,
            people.join(country_lookup, "Country"),
            ["FirstName", "LastName", "Address", "City", "CountryID"],
            "CustomerID",
            created,
        )
        customer_lookup = highest_id_lookup(
            customer, store_name_key("FirstName", "LastName"), "CustomerID", key_name="_name_key"
        )

        positions = load.positions
        category = _append_new(
            store.category,
            positions.where("_category_step"),
            ["ProductCategory", "ProductCategoryDescription"],
            "ProductCategoryID",
            created,
        )
        category_lookup = highest_id_lookup(category, "ProductCategory", "ProductCategoryID")

        product_pieces = (
            positions.where("_product_step")
            .select(*LINE_KEY, "Position", "ProductName", "ProductCategory", "Price")
            .join(category_lookup, "ProductCategory", "left")
        )
        triples = (
            product_pieces.where(F.col("Price").isNotNull() & F.col("ProductCategoryID").isNotNull())
            .select("ProductName", "Price", "ProductCategoryID")
            .distinct()
        )
        stored = store.product.select("ProductName", exact_price("ProductUnitPrice").alias("Price"), "ProductCategoryID")
        fresh = triples.join(stored, ["ProductName", "Price", "ProductCategoryID"], "left_anti")
        top = store.product.agg(F.max("ProductID")).first()[0] or 0
        new_products = assign_dense_keys(
            fresh, ["ProductName", "Price", "ProductCategoryID"], "_n", created=created
        ).select(
            (F.col("_n") + F.lit(top)).alias("ProductID"),
            "ProductName",
            F.col("Price").cast("double").alias("ProductUnitPrice"),
            "ProductCategoryID",
        )
        product = store.product.unionByName(new_products)
        product_lookup = highest_id_lookup(product, "ProductName", "ProductID")

        order_pieces = (
            positions.where("_order_step")
            .select("SourceFile", "LineNo", "ReceivedAt", "_name_key", "Position", "ProductName",
                    "QuantityOrdered", "OrderDate")
            .join(product_lookup, "ProductName", "left")
        )
        order_reason = (
            F.when(F.col("QuantityOrdered").isNull(), "bad_quantity")
            .when(F.col("OrderDate").isNull(), "bad_date")
            .when(F.col("ProductID").isNull(), "unknown_product")
        )
        order_pieces = order_pieces.withColumn("Reason", order_reason)
        good = order_pieces.where(F.col("Reason").isNull()).join(customer_lookup, "_name_key")
        top_order = store.order_detail.agg(F.max("OrderID")).first()[0] or 0
        new_orders = assign_dense_keys(
            good.select("ReceivedAt", "SourceFile", "LineNo", "Position", "CustomerID", "ProductID",
                        "OrderDate", "QuantityOrdered"),
            ["ReceivedAt", "SourceFile", "LineNo", "Position"],
            "_n",
            created=created,
        ).select((F.col("_n") + F.lit(top_order)).alias("OrderID"), "CustomerID", "ProductID", "OrderDate",
                 "QuantityOrdered")
        order_detail = store.order_detail.unionByName(new_orders)

        product_reason = F.when(F.col("Price").isNull(), "bad_price").when(
            F.col("ProductCategoryID").isNull(), "unknown_category"
        )
        rejects = reduce(
            DataFrame.unionByName,
            [
                load.short_lines.select(
                    *LINE_KEY, F.lit("line").alias("Step"), F.lit(None).cast("bigint").alias("Position"),
                    F.lit("short_line").alias("Reason"),
                ),
                product_pieces.select(*LINE_KEY, F.lit("product").alias("Step"), "Position",
                                      product_reason.alias("Reason")).where(F.col("Reason").isNotNull()),
                order_pieces.where(F.col("Reason").isNotNull()).select(
                    *LINE_KEY, F.lit("order").alias("Step"), "Position", "Reason"
                ),
            ],
        )
        rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects.parquet")

        merged = StoreTables(region=region, country=country, category=category, customer=customer,
                             product=product, order_detail=order_detail)
        version = new_version(spark, out_dir)
        write_store(merged.as_dict(), version)
        lines = load.wide.select(*LINE_KEY)
        lines = lines if merged_before is None else merged_before.unionByName(lines)
        lines.write.parquet(table_path(version, "merged_lines"))
        publish_version(spark, version)
    finally:
        load.release()
    counts = [
        read_table(spark, version, name).agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("Table"), "Rows")
        for name in merged.as_dict()
    ]
    return reduce(DataFrame.unionByName, counts)
