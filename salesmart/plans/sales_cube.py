"""Tables for dashboards: sales with all subtotals, and distinct customers of any period from stored sketches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import rounded
from salesmart.plans.sales import AMOUNT, customer_geography, product_quantities
from salesmart.schema import StoreTables

#: Two to this power registers a sketch: 16 KB at most, and an error of 0.8% on average.
SKETCH_SIZE = 14
#: Order lines that one task sums at a time, so that its memory does not grow with the store.
LINES_PER_TASK = 500_000


def sales_cube(store: StoreTables) -> DataFrame:
    """Lines, quantity, exact sales and distinct customers for every region, category and period, with all subtotals.

    Null stands for all regions, all categories, all quarters of a year or all
    time. Order lines that lack a row in any dimension are left out. Lines are
    summed per customer, product and quarter before anything is joined, and per
    customer and names before the subtotals.
    """
    period = [F.year("OrderDate").cast("bigint").alias("Year"), F.quarter("OrderDate").cast("bigint").alias("Quarter")]
    names = store.category.select("ProductCategoryID", "ProductCategory")
    tasks = store.order_detail.count() // LINES_PER_TASK + 1
    # By product too, as one customer can have a large share of all lines.
    spread = replace(store, order_detail=store.order_detail.repartition(tasks, "CustomerID", "ProductID"))
    lines = product_quantities(spread, "CustomerID", *period).join(names, "ProductCategoryID").join(customer_geography(store), "CustomerID")
    keys = ["Region", "ProductCategory", "Year", "Quarter"]
    sums = [F.sum("_lines").alias("_lines"), F.sum("_qty").alias("_qty"), F.sum(AMOUNT).alias(AMOUNT)]
    # Only a customer's few sums meet in one task; there they are counted once for each subtotal.
    per_customer = lines.repartition(tasks, *keys, "CustomerID").groupBy(*keys, "CustomerID").agg(*sums).repartition(tasks, "CustomerID")
    times = [["Year", "Quarter"], ["Year"], []]
    sets = [[*region, *category, *time] for region in (["Region"], []) for category in (["ProductCategory"], []) for time in times]
    subtotals = F.array(*[
        F.struct(F.lit(i).alias("_set"), *[(F.col(c) if c in columns else F.lit(None).cast(per_customer.schema[c].dataType)).alias(c) for c in keys])
        for i, columns in enumerate(sets)
    ])
    rows = per_customer.select("CustomerID", "_lines", "_qty", AMOUNT, F.explode(subtotals).alias("_row"))
    rows = rows.select("CustomerID", "_lines", "_qty", AMOUNT, "_row.*")
    return rows.groupBy("_set", *keys, "CustomerID").agg(*sums).groupBy("_set", *keys).agg(
        F.sum("_lines").cast("bigint").alias("Lines"), F.sum("_qty").cast("bigint").alias("Quantity"),
        rounded(F.sum(AMOUNT), 2).alias("Sales"), F.count("CustomerID").alias("Customers"),
    ).drop("_set")


def write_month_sketches(spark: SparkSession, orders: DataFrame, folder: str) -> None:
    """Add a sketch of the distinct customers of each month that has none in ``folder`` yet; the others stay as they are."""
    month = F.trunc("OrderDate", "month").cast("date")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    lines = orders.select(month.alias("Month"), "CustomerID")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        lines = lines.join(month_sketches(spark, folder).select("Month"), "Month", "left_anti")
    lines.groupBy("Month").agg(F.hll_sketch_agg("CustomerID", SKETCH_SIZE).alias("Sketch")).write.mode("append").parquet(folder)


def month_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("Month date, Sketch binary").parquet(folder)


def distinct_customers_by_period(sketches: DataFrame) -> DataFrame:
    """(FromMonth, ToMonth, ApproxCustomers) of every period from one month with orders to the same or a later one.

    Sketches are merged along the months, so each period takes one merge more than
    the one before. Order lines are not read.
    """
    starts = sketches.select(F.col("Month").alias("FromMonth"))
    months = starts.join(sketches, F.col("FromMonth") <= F.col("Month"))
    so_far = Window.partitionBy("FromMonth").orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_sketch_estimate(F.hll_union_agg("Sketch").over(so_far))
    return months.select("FromMonth", F.col("Month").alias("ToMonth"), merged.cast("double").alias("ApproxCustomers"))
