"""Ingest and data-quality monitoring over export lines and the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import exact_price
from salesmart.functions.parsing import parse_order_date
from salesmart.functions.text import line_name_key, store_name_key
from salesmart.plans.normalize import NormalizedLoad, accepted
from salesmart.schema import LINE_KEY, StoreTables
from salesmart.sources.exports import is_short_line, split_lists


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def duplicate_deliveries(exports: DataFrame) -> DataFrame:
    """Export files with a line that arrived more than once, with line and row counts."""
    per_line = exports.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_line.groupBy("SourceFile")
        .agg(
            F.count(F.lit(1)).alias("Lines"),
            F.sum("_copies").cast("bigint").alias("Rows"),
            F.max("_copies").alias("_most"),
        )
        .where(F.col("_most") > 1)
        .drop("_most")
    )


def ragged_export_rows(wide: DataFrame) -> DataFrame:
    """Accepted lines whose six parallel lists differ in length, with each length."""
    sizes = accepted(wide).select(
        *LINE_KEY,
        F.size("ProductName").cast("bigint").alias("Names"),
        F.size("ProductCategory").cast("bigint").alias("Categories"),
        F.size("ProductCategoryDescription").cast("bigint").alias("Descriptions"),
        F.size("ProductUnitPrice").cast("bigint").alias("Prices"),
        F.size("QuantityOrdered").cast("bigint").alias("Quantities"),
        F.size("OrderDate").cast("bigint").alias("Dates"),
    )
    counts = ["Names", "Categories", "Descriptions", "Prices", "Quantities", "Dates"]
    return sizes.where(F.greatest(*counts) != F.least(*counts))


def late_export_files(exports: DataFrame, days: int = 30) -> DataFrame:
    """Files that landed more than ``days`` days after the latest valid order date in them.

    Short lines hold no order dates, but count for when the file landed.
    """
    lines = split_lists(exports)
    per_line = lines.select(
        "SourceFile",
        "ReceivedAt",
        F.when(~is_short_line(), F.array_max(F.transform("OrderDate", parse_order_date))).alias("_latest"),
    )
    per_file = per_line.groupBy("SourceFile").agg(
        F.max("ReceivedAt").alias("ReceivedAt"), F.max("_latest").alias("LatestOrderDate")
    )
    return (
        per_file.where(F.col("LatestOrderDate").isNotNull())
        .withColumn("DaysLate", F.datediff(utc_date("ReceivedAt"), "LatestOrderDate").cast("bigint"))
        .where(F.col("DaysLate") > days)
    )


def new_customers_in_exports(wide: DataFrame, store: StoreTables) -> DataFrame:
    """Export name keys that no store customer holds, with first arrival and line count."""
    keyed = wide.select("ReceivedAt", line_name_key("Name").alias("Name")).where(F.col("Name") != "")
    known = store.customer.select(store_name_key("FirstName", "LastName").alias("Name")).distinct()
    return (
        keyed.join(known, "Name", "left_anti")
        .groupBy("Name")
        .agg(F.min("ReceivedAt").alias("FirstSeen"), F.count(F.lit(1)).alias("Lines"))
    )


def customer_name_variants(wide: DataFrame) -> DataFrame:
    """Groups of export name keys equal after lower-casing, with two or more spellings."""
    keys = (
        wide.select(line_name_key("Name").alias("_key"))
        .where(F.col("_key") != "")
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        keys.groupBy(F.lower("_key").alias("Folded"))
        .agg(F.count(F.lit(1)).alias("Variants"), F.sum("_lines").cast("bigint").alias("Lines"))
        .where(F.col("Variants") >= 2)
    )


def export_price_drift(load: NormalizedLoad, store: StoreTables) -> DataFrame:
    """Products whose exported prices differ from the price the store resolves the name to."""
    triples = load.product_triples.select("ProductName", "Price")
    store_price = store.product.groupBy("ProductName").agg(
        F.max_by("ProductUnitPrice", "ProductID").alias("StorePrice")
    )
    compared = triples.join(store_price, "ProductName").withColumn(
        "_differs", F.col("Price") != exact_price("StorePrice")
    )
    return (
        compared.groupBy("ProductName", "StorePrice")
        .agg(
            F.countDistinct("Price").alias("ExportPrices"),
            F.min("Price").cast("double").alias("MinExportPrice"),
            F.max("Price").cast("double").alias("MaxExportPrice"),
            F.count(F.when(F.col("_differs"), 1)).alias("Lines"),
        )
        .where(F.col("Lines") > 0)
    )


def duplicate_customer_names(store: StoreTables) -> DataFrame:
    """Customer name keys held by several store rows, with the row lookups resolve to."""
    return (
        store.customer.groupBy(store_name_key("FirstName", "LastName").alias("Name"))
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.countDistinct("Address").alias("Addresses"),
            F.max("CustomerID").alias("ResolvedID"),
        )
        .where(F.col("Rows") >= 2)
    )


def product_price_variants(store: StoreTables) -> DataFrame:
    """Product names stored at several rows, with the price lookups resolve to."""
    return (
        store.product.groupBy("ProductName")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.min("ProductUnitPrice").alias("MinPrice"),
            F.max("ProductUnitPrice").alias("MaxPrice"),
            F.max("ProductID").alias("ResolvedID"),
            F.max_by("ProductUnitPrice", "ProductID").alias("ResolvedPrice"),
        )
        .where(F.col("Rows") >= 2)
    )


def export_file_summary(load: NormalizedLoad) -> DataFrame:
    """Per export file: arrival, lines, short lines, accepted order lines and rejected elements.

    Every count is over distinct (SourceFile, LineNo) lines, so a file
    delivered twice is counted once.
    """
    lines = load.wide.groupBy("SourceFile").agg(
        F.max("ReceivedAt").alias("ReceivedAt"),
        F.count(F.lit(1)).alias("Lines"),
        F.count(F.when(is_short_line(), 1)).alias("ShortLines"),
    )
    accepted_lines = (
        load.order_positions.where(F.col("Reason").isNull())
        .groupBy("SourceFile")
        .agg(F.count(F.lit(1)).alias("OrderLines"))
    )
    rejected = (
        load.rejects.where(F.col("Step") != "line")
        .groupBy("SourceFile")
        .agg(F.count(F.lit(1)).alias("RejectedElements"))
    )
    return (
        lines.join(accepted_lines, "SourceFile", "left")
        .join(rejected, "SourceFile", "left")
        .select(
            "SourceFile",
            "ReceivedAt",
            "Lines",
            "ShortLines",
            F.coalesce("OrderLines", F.lit(0)).alias("OrderLines"),
            F.coalesce("RejectedElements", F.lit(0)).alias("RejectedElements"),
        )
    )
