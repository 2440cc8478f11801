"""Products bought together and the order in which customers take up categories.

Sets are found by growing a tree of frequent patterns (FP-growth), sequences
by extending frequent prefixes (PrefixSpan). Both spread the work over the
cluster by item or prefix and find every pattern above the threshold.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schema import StoreTables
from salesmart.session import materialize, remove_created


def _support(percent: float) -> float:
    """A share just below the wanted one, as the libraries round up; callers compare counts exactly."""
    return percent / 100 * (1 - 1e-9)


def product_sets(orders: DataFrame, per_mille: int = 5) -> DataFrame:
    """Sets of two or more products that at least ``per_mille`` of all baskets contain, with the best product to offer.

    A basket is what one customer ordered in one calendar quarter. ``Offer`` is
    the product most likely in a basket that has all others of the set, and
    ``Confidence`` how likely it is.
    """
    created: list[str] = []
    quarter = [F.year("OrderDate").alias("_year"), F.quarter("OrderDate").alias("_quarter")]
    baskets = materialize(orders.groupBy("CustomerID", *quarter).agg(F.collect_set("ProductID").alias("items")).select("items"), created)
    total = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=_support(per_mille / 10), minConfidence=1.0).fit(baskets)
    found = model.freqItemsets.where(1000 * F.col("freq") >= per_mille * total).select(F.array_sort("items").alias("_set"), F.col("freq").alias("Baskets"))
    found = materialize(found, created)
    others = found.toDF("_others", "_with_others")
    offers = (
        found.where(F.size("_set") > 1).withColumn("Offer", F.explode("_set"))
        .withColumn("_others", F.array_remove("_set", F.col("Offer"))).join(others, "_others")
        .groupBy("_set", "Baskets").agg(F.min(F.struct("_with_others", "Offer")).alias("_best"))
    )
    # The fewer baskets have the others, the higher the confidence.
    result = materialize(offers.select(
        F.array_join(F.col("_set").cast("array<string>"), ";").alias("Products"), "Baskets", F.col("_best.Offer").alias("Offer"),
        (F.col("Baskets") / F.col("_best._with_others")).alias("Confidence"),
    ))
    remove_created(orders.sparkSession, created)
    return result


def category_paths(store: StoreTables, percent: int = 10) -> DataFrame:
    """Orders in which at least ``percent`` of all customers took up two or more product categories.

    A customer takes up a category on the first day with a line of it; each
    further one of a path must come on a later day. ``Continued`` is the share of
    those who went the path up to its last category and then took up that too.
    """
    created: list[str] = []
    names = store.product.join(store.category, "ProductCategoryID").select("ProductID", "ProductCategory")
    days = store.order_detail.groupBy("CustomerID", "ProductID").agg(F.min("OrderDate").alias("_day"))
    first = days.join(names, "ProductID").groupBy("CustomerID", "ProductCategory").agg(F.min("_day").alias("_day"))
    steps = first.groupBy("CustomerID", "_day").agg(F.collect_list("ProductCategory").alias("_taken"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("_day", "_taken"))), lambda step: step["_taken"])
    paths = materialize(steps.groupBy("CustomerID").agg(ordered.alias("sequence")).select("sequence"), created)
    total = paths.count()
    categories = first.select("ProductCategory").distinct().count()
    span = PrefixSpan(minSupport=_support(percent), maxPatternLength=max(categories, 1), sequenceCol="sequence")
    found = span.findFrequentSequentialPatterns(paths).where(100 * F.col("freq") >= percent * total)
    # Categories taken up on one day have no order.
    found = found.where(F.forall("sequence", lambda step: F.size(step) == 1)).select(F.flatten("sequence").alias("_path"), F.col("freq").alias("Customers"))
    found = materialize(found, created)
    before = found.toDF("_before", "_customers")
    longer = found.where(F.size("_path") > 1).withColumn("_before", F.slice("_path", F.lit(1), F.size("_path") - 1))
    result = materialize(longer.join(before, "_before").select(
        F.array_join("_path", ";").alias("Path"), "Customers", (F.col("Customers") / F.col("_customers")).alias("Continued")
    ))
    remove_created(store.order_detail.sparkSession, created)
    return result
