"""Sales reports over the store.

All money is exact decimal (``price * quantity``), rounded half away from zero
only at the end and returned as double. Joins are inner unless a report keeps
lines without a customer row. Where a report needs customer, country or region
rows, the order lines are first aggregated per customer, so those joins see
one row per customer instead of every order line (one customer can hold a
large share of all lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import line_amount, rounded
from salesmart.functions.text import display_name, store_name_key, strip
from salesmart.plans.sales import (
    AMOUNT,
    customer_amounts,
    customer_country,
    customer_geography,
    order_days,
    priced_lines,
    product_quantities,
)
from salesmart.schema import StoreTables


def _quarter(date: Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))


def _customers_named(store: StoreTables, name: str) -> DataFrame:
    """Customer rows whose name key equals the stripped parameter (case counts)."""
    return store.customer.where(store_name_key("FirstName", "LastName") == strip(F.lit(name)))


# ------------------------------------------------------------ single customer


def customer_order_lines(store: StoreTables, name: str) -> DataFrame:
    """Every order line of the customer a name resolves to (its highest CustomerID)."""
    # A scalar subquery: the filter reaches the Parquet scan, so row groups
    # whose CustomerID range excludes the customer are skipped.
    target = _customers_named(store, name).agg(F.max("CustomerID")).scalar()
    lines = store.order_detail.where(F.col("CustomerID") == target)
    people = store.customer.select("CustomerID", display_name("FirstName", "LastName").alias("Name"))
    return (
        lines.join(store.product.select("ProductID", "ProductName", "ProductUnitPrice"), "ProductID")
        .join(people, "CustomerID")
        .select(
            "Name",
            "ProductName",
            F.date_format("OrderDate", "yyyy-MM-dd").alias("OrderDate"),
            F.col("ProductUnitPrice").cast("double").alias("ProductUnitPrice"),
            F.col("QuantityOrdered").cast("bigint").alias("QuantityOrdered"),
            rounded(line_amount(), 2).alias("Total"),
        )
    )


def customer_total(store: StoreTables, name: str) -> DataFrame:
    """Total sales of every customer row carrying a name, rounded to cents."""
    named = _customers_named(store, name).select(
        "CustomerID", display_name("FirstName", "LastName").alias("Name")
    )
    totals = priced_lines(store).join(named.select("CustomerID"), "CustomerID", "left_semi")
    return (
        totals.groupBy("CustomerID")
        .agg(F.sum(AMOUNT).alias(AMOUNT))
        .join(named, "CustomerID")
        .select("Name", rounded(AMOUNT, 2).alias("Total"))
    )


# ----------------------------------------------------------- totals by entity


def customer_totals(store: StoreTables) -> DataFrame:
    """Sales per customer row with lines, rounded to cents, largest first."""
    people = store.customer.select("CustomerID", display_name("FirstName", "LastName").alias("Name"))
    return (
        customer_amounts(store)
        .join(people, "CustomerID")
        .orderBy(F.col(AMOUNT).desc(), F.col("CustomerID").asc())
        .select("Name", rounded(AMOUNT, 2).alias("Total"))
    )


def region_totals(store: StoreTables) -> DataFrame:
    """Sales per region across the snowflake, rounded to cents, largest first."""
    return (
        customer_amounts(store)
        .join(customer_geography(store), "CustomerID")
        .groupBy("RegionID", "Region")
        .agg(F.sum(AMOUNT).alias(AMOUNT))
        .orderBy(F.col(AMOUNT).desc(), F.col("Region").asc())
        .select("Region", rounded(AMOUNT, 2).alias("Total"))
    )


def country_totals(store: StoreTables) -> DataFrame:
    """Sales per country name, rounded to whole units, largest first."""
    return (
        customer_amounts(store)
        .join(customer_country(store), "CustomerID")
        .groupBy("Country")
        .agg(rounded(F.sum(AMOUNT), 0).alias("Total"))
        .orderBy(F.col("Total").desc(), F.col("Country").asc())
    )


def _region_country_amounts(store: StoreTables) -> DataFrame:
    return (
        customer_amounts(store)
        .join(customer_geography(store), "CustomerID")
        .groupBy("Region", "Country")
        .agg(F.sum(AMOUNT).alias(AMOUNT))
    )


def country_rank_in_region(store: StoreTables) -> DataFrame:
    """Countries ranked within their region on the rounded total (ties share a rank)."""
    totals = _region_country_amounts(store).withColumn("CountryTotal", rounded(AMOUNT, 0))
    by_region = Window.partitionBy("Region").orderBy(F.col("CountryTotal").desc())
    return (
        totals.withColumn("TotalRank", F.rank().over(by_region).cast("bigint"))
        .orderBy("Region", F.col("CountryTotal").desc(), "Country")
        .select("Region", "Country", "CountryTotal", "TotalRank")
    )


def top_country_per_region(store: StoreTables) -> DataFrame:
    """The country (or tied countries) with the largest exact total in each region."""
    by_region = Window.partitionBy("Region").orderBy(F.col(AMOUNT).desc())
    return (
        _region_country_amounts(store)
        .withColumn("CountryRegionalRank", F.rank().over(by_region).cast("bigint"))
        .where(F.col("CountryRegionalRank") == 1)
        .orderBy("Region", "Country")
        .select("Region", "Country", rounded(AMOUNT, 0).alias("CountryTotal"), "CountryRegionalRank")
    )


# ------------------------------------------------------------------ calendar


def _quarterly_sales(store: StoreTables) -> DataFrame:
    return (
        priced_lines(store)
        .groupBy(
            _quarter(F.col("OrderDate")).alias("Quarter"),
            F.year("OrderDate").cast("bigint").alias("Year"),
            "CustomerID",
        )
        .agg(rounded(F.sum(AMOUNT), 0).alias("Total"))
    )


def customer_quarterly_sales(store: StoreTables) -> DataFrame:
    """Sales per customer per calendar quarter, rounded to whole units."""
    return _quarterly_sales(store).orderBy("Year", "Quarter", "CustomerID")


def top_customers_per_quarter(store: StoreTables, top: int = 5) -> DataFrame:
    """The top customers of each quarter by rounded sales; ties at the cut kept."""
    by_quarter = Window.partitionBy("Quarter", "Year").orderBy(F.col("Total").desc())
    return (
        _quarterly_sales(store)
        .withColumn("CustomerRank", F.rank().over(by_quarter).cast("bigint"))
        .where(F.col("CustomerRank") <= top)
        .orderBy("Year", "Quarter", "CustomerRank", "CustomerID")
    )


def monthly_sales_rank(store: StoreTables) -> DataFrame:
    """Sales per month of the year (years pooled), each line rounded first, ranked."""
    per_month = (
        priced_lines(store)
        .groupBy(F.month("OrderDate").alias("_month"))
        .agg(F.sum(F.round(F.col(AMOUNT), 0)).cast("double").alias("Total"))
    )
    # At most twelve rows reach this window.
    ranking = Window.orderBy(F.col("Total").desc(), F.col("_month").asc())
    return (
        per_month.withColumn("TotalRank", F.row_number().over(ranking).cast("bigint"))
        .withColumn("Month", F.date_format(F.make_date(F.lit(2000), F.col("_month"), F.lit(1)), "MMMM"))
        .orderBy("TotalRank")
        .select("Month", "Total", "TotalRank")
    )


def max_days_without_order(store: StoreTables) -> DataFrame:
    """Each customer's longest gap between consecutive order lines, with its dates.

    Lines on one day are consecutive with a gap of 0, so the longest gap is
    the longest gap between consecutive distinct order days, or 0 when all of
    a customer's (two or more) lines share one day. Ties go to the earliest
    later date.
    """
    in_order = Window.partitionBy("CustomerID").orderBy("OrderDate")
    days = order_days(store).withColumn("_previous", F.lag("OrderDate").over(in_order))

    def candidate(gap: Column, previous: Column) -> Column:
        # Ordered by gap, then by the earlier later date.
        return F.struct(
            gap.alias("_gap"),
            (-F.unix_date("OrderDate")).alias("_later"),
            F.col("OrderDate").alias("OrderDate"),
            previous.alias("PreviousOrderDate"),
        )

    between_days = F.when(
        F.col("_previous").isNotNull(), candidate(F.datediff("OrderDate", "_previous"), F.col("_previous"))
    )
    same_day = F.when(F.col("_lines") > 1, candidate(F.lit(0), F.col("OrderDate")))
    # The window already clusters rows by customer, so this aggregate adds no shuffle.
    best = (
        days.groupBy("CustomerID")
        .agg(F.max(between_days).alias("_between"), F.max(same_day).alias("_same"))
        .select("CustomerID", F.greatest("_between", "_same").alias("_best"))
        .where(F.col("_best").isNotNull())
    )
    return (
        best.join(store.customer.select("CustomerID", "FirstName", "LastName", "CountryID"), "CustomerID")
        .join(store.country.select("CountryID", "Country"), "CountryID")
        .select(
            "CustomerID",
            "FirstName",
            "LastName",
            "Country",
            F.date_format("_best.OrderDate", "yyyy-MM-dd").alias("OrderDate"),
            F.date_format("_best.PreviousOrderDate", "yyyy-MM-dd").alias("PreviousOrderDate"),
            F.col("_best._gap").cast("double").alias("MaxDaysWithoutOrder"),
        )
        .orderBy(F.col("MaxDaysWithoutOrder").desc(), F.col("CustomerID").desc())
    )


# ---------------------------------------------------------- wider reporting


def product_sales_totals(store: StoreTables) -> DataFrame:
    """Lines, quantity and sales per product row."""
    return product_quantities(store).select(
        "ProductID",
        "ProductName",
        F.col("_lines").alias("Lines"),
        F.col("_qty").cast("bigint").alias("Quantity"),
        rounded(AMOUNT, 2).alias("Total"),
    )


def category_sales_totals(store: StoreTables) -> DataFrame:
    """Lines, quantity and sales per product category name."""
    return (
        product_quantities(store)
        .join(store.category.select("ProductCategoryID", "ProductCategory"), "ProductCategoryID")
        .groupBy("ProductCategory")
        .agg(
            F.sum("_lines").cast("bigint").alias("Lines"),
            F.sum("_qty").cast("bigint").alias("Quantity"),
            rounded(F.sum(AMOUNT), 2).alias("Total"),
        )
    )


def region_category_sales(store: StoreTables) -> DataFrame:
    """Sales per (region, product category) pair."""
    return (
        product_quantities(store, "CustomerID")
        .join(store.category.select("ProductCategoryID", "ProductCategory"), "ProductCategoryID")
        .groupBy("CustomerID", "ProductCategory")
        .agg(F.sum(AMOUNT).alias(AMOUNT))
        .join(customer_geography(store), "CustomerID")
        .groupBy("Region", "ProductCategory")
        .agg(rounded(F.sum(AMOUNT), 2).alias("Total"))
    )


def yearly_region_sales(store: StoreTables) -> DataFrame:
    """Sales and active customers per region and calendar year."""
    return (
        customer_amounts(store, F.year("OrderDate").cast("bigint").alias("Year"))
        .join(customer_geography(store), "CustomerID")
        .groupBy("Region", "Year")
        .agg(rounded(F.sum(AMOUNT), 2).alias("Total"), F.countDistinct("CustomerID").cast("bigint").alias("Customers"))
    )


def country_quarterly_sales(store: StoreTables) -> DataFrame:
    """Sales and line counts per country name per calendar quarter."""
    return (
        customer_amounts(
            store,
            F.year("OrderDate").cast("bigint").alias("Year"),
            _quarter(F.col("OrderDate")).alias("Quarter"),
        )
        .join(customer_country(store), "CustomerID")
        .groupBy("Country", "Year", "Quarter")
        .agg(F.sum("_lines").cast("bigint").alias("Lines"), rounded(F.sum(AMOUNT), 0).alias("Total"))
    )


def customer_monthly_sales(store: StoreTables) -> DataFrame:
    """Sales per customer per calendar month."""
    return customer_amounts(
        store,
        F.year("OrderDate").cast("bigint").alias("Year"),
        F.month("OrderDate").cast("bigint").alias("Month"),
    ).select(
        "CustomerID", "Year", "Month", F.col("_lines").alias("Lines"), rounded(AMOUNT, 2).alias("Total")
    )


def top_products_per_category(store: StoreTables, top: int = 3) -> DataFrame:
    """The best-selling products of each category name by exact sales; ties kept."""
    ranked = Window.partitionBy("ProductCategory").orderBy(F.col(AMOUNT).desc())
    return (
        product_quantities(store)
        .join(store.category.select("ProductCategoryID", "ProductCategory"), "ProductCategoryID")
        .withColumn("ProductRank", F.rank().over(ranked).cast("bigint"))
        .where(F.col("ProductRank") <= top)
        .select("ProductCategory", "ProductID", "ProductName", rounded(AMOUNT, 2).alias("Total"), "ProductRank")
    )


def top_customers_per_region(store: StoreTables, top: int = 10) -> DataFrame:
    """The largest customers of each region by exact sales; ties kept."""
    ranked = Window.partitionBy("Region").orderBy(F.col(AMOUNT).desc())
    people = store.customer.select("CustomerID", display_name("FirstName", "LastName").alias("Name"))
    return (
        customer_amounts(store)
        .join(customer_geography(store), "CustomerID")
        .withColumn("CustomerRank", F.rank().over(ranked).cast("bigint"))
        .where(F.col("CustomerRank") <= top)
        .join(people, "CustomerID")
        .select("Region", "CustomerID", "Name", rounded(AMOUNT, 2).alias("Total"), "CustomerRank")
    )


def daily_sales(store: StoreTables) -> DataFrame:
    """Lines, quantity and sales per calendar day."""
    return (
        product_quantities(store, "OrderDate")
        .groupBy("OrderDate")
        .agg(
            F.sum("_lines").cast("bigint").alias("Lines"),
            F.sum("_qty").cast("bigint").alias("Quantity"),
            rounded(F.sum(AMOUNT), 2).alias("Total"),
        )
    )


def category_share_by_region(store: StoreTables) -> DataFrame:
    """Each product category's sales in every region and its share of the region's sales."""
    pairs = (
        product_quantities(store, "CustomerID")
        .join(store.category.select("ProductCategoryID", "ProductCategory"), "ProductCategoryID")
        .groupBy("CustomerID", "ProductCategory")
        .agg(F.sum(AMOUNT).alias(AMOUNT))
        .join(customer_geography(store), "CustomerID")
        .groupBy("Region", "ProductCategory")
        .agg(F.sum(AMOUNT).alias(AMOUNT))
    )
    # One row per category of the region reaches each window partition.
    region_total = F.sum(AMOUNT).over(Window.partitionBy("Region"))
    return pairs.select(
        "Region",
        "ProductCategory",
        rounded(AMOUNT, 2).alias("Total"),
        (F.col(AMOUNT).cast("double") / region_total.cast("double")).alias("Share"),
    )


def product_first_sale(store: StoreTables, launch_days: int = 90) -> DataFrame:
    """First and last order date of every product row, with its sales in its first days.

    The launch window runs from the first order date through ``launch_days - 1``
    days after it. Order lines are reduced to one row per (product, day) before
    the window over a product's days, so a best-selling product brings at most
    one row per calendar day to its window partition; the final aggregate keeps
    the window's partitioning by product.
    """
    first_day = F.min("OrderDate").over(Window.partitionBy("ProductID"))
    in_launch = F.col("OrderDate") < F.date_add(first_day, launch_days)
    return (
        product_quantities(store, "OrderDate")
        .withColumn("_launch", in_launch)
        .groupBy("ProductID", "ProductName")
        .agg(
            F.min("OrderDate").alias("FirstOrderDate"),
            F.max("OrderDate").alias("LastOrderDate"),
            F.sum("_lines").cast("bigint").alias("Lines"),
            F.sum(F.when(F.col("_launch"), F.col("_lines")).otherwise(0)).cast("bigint").alias("LaunchLines"),
            F.sum(F.when(F.col("_launch"), F.col("_qty"))).cast("bigint").alias("LaunchQuantity"),
            rounded(F.sum(F.when(F.col("_launch"), F.col(AMOUNT))), 2).alias("LaunchTotal"),
        )
    )
