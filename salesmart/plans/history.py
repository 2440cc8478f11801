"""What the exports tell about the past: where customers were, and what products cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import PRICE_DECIMAL, line_amount, rounded
from salesmart.functions.parsing import parse_order_date, parse_price
from salesmart.functions.text import line_name_key
from salesmart.operators.unnest import unnest_parallel_lists
from salesmart.plans.normalize import accepted
from salesmart.schema import StoreTables

_LOCATION = ["Address", "City", "Country", "Region"]


def customer_location_history(wide: DataFrame) -> DataFrame:
    """Each customer's locations with the time from which, and until which, each was valid.

    Of several lines that arrived at once, the last by file and line counts.
    Lines are reduced to one row per customer and arrival before the windows.
    """
    arrivals = (
        accepted(wide)
        .select(line_name_key("Name").alias("Name"), "ReceivedAt", F.struct("SourceFile", "LineNo").alias("_line"),
                F.struct(*_LOCATION).alias("_at"))
        .where("Name != ''")
        .groupBy("Name", "ReceivedAt")
        .agg(F.max_by("_at", "_line").alias("_at"))
    )
    in_time = Window.partitionBy("Name").orderBy("ReceivedAt")
    moves = arrivals.withColumn("_before", F.lag("_at").over(in_time)).where("NOT (_before <=> _at)")
    return moves.select(
        "Name",
        F.col("ReceivedAt").alias("ValidFrom"),
        F.lead("ReceivedAt").over(in_time).alias("ValidTo"),
        *[F.col("_at")[c].alias(c) for c in _LOCATION],
    )


def sales_at_dated_prices(wide: DataFrame, store: StoreTables) -> DataFrame:
    """Monthly sales at stored prices beside those at the price in force on each order date.

    The exports date a product's prices; the highest of a day counts. Order
    lines are summed per product and day first, so the window that carries a
    price forward sees days, not lines.
    """
    pieces = unnest_parallel_lists(accepted(wide), ["ProductName", "ProductUnitPrice", "OrderDate"])
    prices = (
        pieces.select("ProductName", parse_order_date(F.col("OrderDate")).alias("OrderDate"),
                      parse_price(F.col("ProductUnitPrice")).cast(PRICE_DECIMAL).alias("_dated"))
        .where("OrderDate IS NOT NULL AND _dated IS NOT NULL")
        .groupBy("ProductName", "OrderDate")
        .agg(F.max("_dated").alias("_dated"))
    )
    sold = (
        store.order_detail.groupBy("ProductID", "OrderDate")
        .agg(F.sum("QuantityOrdered").alias("_quantity"), F.count(F.lit(1)).alias("_lines"))
        .join(store.product.select("ProductID", "ProductName", "ProductUnitPrice"), "ProductID")
        .drop("ProductID")
    )
    # Rows of one day are peers in the window's frame: a price holds from its own day on.
    until_day = Window.partitionBy("ProductName").orderBy("OrderDate").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valued = (
        sold.unionByName(prices, allowMissingColumns=True)
        .withColumn("_dated", F.last("_dated", ignorenulls=True).over(until_day))
        .where("_lines IS NOT NULL")
    )
    return (
        valued.groupBy(F.trunc("OrderDate", "month").cast("date").alias("Month"))
        .agg(
            rounded(F.sum(line_amount("ProductUnitPrice", "_quantity")), 2).alias("StoredSales"),
            rounded(F.sum(line_amount(F.coalesce("_dated", F.col("ProductUnitPrice").cast(PRICE_DECIMAL)), "_quantity")),
                    2).alias("DatedSales"),
            F.sum(F.when(F.col("_dated").isNull(), F.col("_lines")).otherwise(0)).cast("bigint").alias("UndatedLines"),
        )
    )
