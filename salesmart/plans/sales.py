"""Building blocks shared by the sales reports and analytics.

Order lines are reduced before dimension joins wherever the result allows:
per customer before customer, country and region rows are joined, per
product before prices where the price is per product, and per (customer,
day) before per-customer windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import line_amount
from salesmart.schema import StoreTables

# Column holding an exact decimal amount.
AMOUNT = "_amount"


def priced_lines(store: StoreTables) -> DataFrame:
    """Order lines that have a product row, with their exact amount."""
    prices = store.product.select("ProductID", "ProductUnitPrice")
    return store.order_detail.join(prices, "ProductID").withColumn(AMOUNT, line_amount())


def customer_amounts(store: StoreTables, *keys: str | Column) -> DataFrame:
    """Exact sales per customer (and optional extra keys) over priced lines."""
    return priced_lines(store).groupBy("CustomerID", *keys).agg(
        F.sum(AMOUNT).alias(AMOUNT), F.count(F.lit(1)).alias("_lines")
    )


def customer_geography(store: StoreTables) -> DataFrame:
    """CustomerID with its country and region names (inner joins)."""
    return (
        store.customer.select("CustomerID", "CountryID")
        .join(store.country.select("CountryID", "Country", "RegionID"), "CountryID")
        .join(store.region.select("RegionID", "Region"), "RegionID")
    )


def customer_country(store: StoreTables) -> DataFrame:
    return store.customer.select("CustomerID", "CountryID").join(
        store.country.select("CountryID", "Country"), "CountryID"
    )


def order_days(store: StoreTables) -> DataFrame:
    """One row per (CustomerID, OrderDate) with its line count.

    A customer's rows are bounded by the calendar days in the data, however
    many lines the customer has, so per-customer windows over them stay small.
    """
    return store.order_detail.groupBy("CustomerID", "OrderDate").agg(F.count(F.lit(1)).alias("_lines"))


def product_quantities(store: StoreTables, *keys: str | Column) -> DataFrame:
    """Lines and quantity per product (and keys), priced afterwards.

    A product's price is one value, so its sales are price * summed quantity:
    the order lines are reduced before any join.
    """
    per_product = store.order_detail.groupBy(*keys, "ProductID").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("QuantityOrdered").alias("_qty")
    )
    return per_product.join(
        store.product.select("ProductID", "ProductName", "ProductUnitPrice", "ProductCategoryID"), "ProductID"
    ).withColumn(AMOUNT, line_amount("ProductUnitPrice", "_qty"))
