"""Approximate aggregates with stated error bounds, all mergeable map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import line_amount
from salesmart.schema import StoreTables


def approx_distinct_customers_by_month(store: StoreTables, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customers per calendar month by HyperLogLog++ (``rsd`` relative error)."""
    return store.order_detail.groupBy(
        F.year("OrderDate").cast("bigint").alias("Year"), F.month("OrderDate").cast("bigint").alias("Month")
    ).agg(F.approx_count_distinct("CustomerID", rsd).cast("double").alias("ApproxCustomers"))


def approx_line_amount_quantiles(store: StoreTables, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order-line amounts per region.

    ``percentile_approx`` keeps a mergeable quantile summary per region; its
    rank error is at most 1/``accuracy`` of the region's line count.
    """
    geography = (
        store.customer.select("CustomerID", "CountryID")
        .join(store.country.select("CountryID", "RegionID"), "CountryID")
        .join(store.region.select("RegionID", "Region"), "RegionID")
        .select("CustomerID", "Region")
    )
    lines = (
        store.order_detail.select("CustomerID", "ProductID", "QuantityOrdered")
        .join(store.product.select("ProductID", "ProductUnitPrice"), "ProductID")
        .join(geography, "CustomerID")
        .select("Region", line_amount().cast("double").alias("_amount"))
    )
    q = F.percentile_approx("_amount", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("Region").agg(q.alias("_q")).select(
        "Region", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"), F.col("_q")[2].alias("P99")
    )


def approx_top_products(store: StoreTables, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their line counts.

    Per-product counts combine map-side into one row per product, so the
    counts are exact at the cost of a sketch; the total is a scalar subquery.
    """
    lines = store.order_detail.select("ProductID")
    total = lines.select(F.count(F.lit(1))).scalar()
    return (
        lines.groupBy("ProductID")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .where(F.col("_lines") >= F.lit(share) * total)
        .select("ProductID", F.col("_lines").cast("double").alias("ApproxLines"))
    )
