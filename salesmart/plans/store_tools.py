"""Store maintenance: verified copies and SQL-defined reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import line_amount, rounded
from salesmart.schema import StoreTables
from salesmart.sources.store import read_table, write_store

# A customized report expressed in Spark SQL over the store's table names:
# exact sales per region and calendar year, rounded to cents.
REGION_YEAR_SQL = """
SELECT r.Region,
       CAST(year(o.OrderDate) AS BIGINT) AS Year,
       CAST(round(sum(CAST(p.ProductUnitPrice AS DECIMAL(38,4))
                      * CAST(o.QuantityOrdered AS DECIMAL(19,0))), 2) AS DOUBLE) AS Total
FROM order_detail o
JOIN dim_product p ON p.ProductID = o.ProductID
JOIN dim_customer c ON c.CustomerID = o.CustomerID
JOIN dim_country n ON n.CountryID = c.CountryID
JOIN dim_region r ON r.RegionID = n.RegionID
GROUP BY r.Region, year(o.OrderDate)
"""


def build_sales_mart(spark: SparkSession, store: StoreTables, folder: str) -> DataFrame:
    """One wide row per order line, written to ``folder`` split by month, for tools that cannot join.

    Order lines that lack a row in any dimension are left out. A month's rows are
    gathered into files of even size, however many lines it has.
    """
    mart = (
        store.order_detail.join(store.product, "ProductID")
        .join(store.category, "ProductCategoryID")
        .join(store.customer, "CustomerID")
        .join(store.country, "CountryID")
        .join(store.region, "RegionID")
        .select(
            "OrderID", F.trunc("OrderDate", "month").cast("date").alias("Month"), "OrderDate", "CustomerID",
            "FirstName", "LastName", "City", "Country", "Region", "ProductID", "ProductName", "ProductCategory",
            "ProductUnitPrice", "QuantityOrdered", rounded(line_amount(), 2).alias("Amount"),
        )
    )
    mart.hint("rebalance", "Month").write.mode("overwrite").partitionBy("Month").parquet(folder)
    return spark.read.schema(mart.schema).parquet(folder).select(mart.columns)


class CopyMismatch(RuntimeError):
    """Raised when a table read back differs from what was written."""


def copy_store(spark: SparkSession, store: StoreTables, folder: str, passes: int = 2) -> DataFrame:
    """Write the six tables to ``folder`` ``passes`` times (overwrite), read back and verify.

    Each table read back must equal its input as a multiset of rows with the
    same column names and types; the check is two ``exceptAll`` anti-joins
    per table, distributed like any shuffle. Returns the row count per table.
    """
    tables = store.as_dict()
    for _ in range(passes):
        write_store(tables, folder)
    counts = []
    for name, original in tables.items():
        copy = read_table(spark, folder, name)
        if copy.schema != original.schema:
            raise CopyMismatch(f"{name}: schema {copy.schema} != {original.schema}")
        differences = original.exceptAll(copy).unionByName(copy.exceptAll(original))
        if not differences.isEmpty():
            raise CopyMismatch(f"{name}: rows read back differ from the input")
        counts.append(copy.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("Table"), "Rows"))
    return reduce(DataFrame.unionByName, counts)
