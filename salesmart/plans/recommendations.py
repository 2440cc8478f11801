"""Products a customer has not bought yet, ranked by a model of who buys what.

The model factorizes the table of customers and products (alternating least
squares on implicit feedback), so customers with similar baskets get similar
recommendations. Only order lines before the cut-off date are used, and later
ones can tell how good the recommendations were.

A score is the inner product of a customer's and a product's vector, so it is at
most the product of their lengths. Products are therefore compared from the
longest vector on, and a customer is done when no shorter one can reach the
products found: the result is that of scoring every product, but most are never
scored. Customers who need more than the longest ``HEAD`` vectors, such as one
who has bought nearly everything, are compared with the whole catalogue.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dense_keys import assign_dense_keys
from salesmart.session import materialize, remove_created

#: Products that every worker holds, by descending length of their vectors.
HEAD = 50_000
#: Products that a customer is compared with at first, and customers compared at once.
FIRST, TOGETHER = 256, 64


def best_of_head(tastes: DataFrame, items: DataFrame, products: int, head: int) -> DataFrame:
    """(_customer, _product, Score): the best products that each customer has not bought.

    ``tastes`` has each customer's vector and bought products. Who cannot be
    settled with the ``head`` longest vectors gets one row without a product.
    """
    head = max(head, products)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    longest = items.select("id", "features", length.alias("_length")).orderBy(F.desc("_length"), "id").limit(head + 1).toArrow()
    ids = longest["id"].to_numpy()[:head]
    lengths = longest["_length"].to_numpy()
    vectors = np.array(longest["features"].to_pylist()[:head], np.float64)
    by_id = np.argsort(ids)
    first, together = FIRST, TOGETHER

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), together):
                batch = whole.slice(start, together)
                customers = batch.column("_customer").to_numpy()
                taste = batch.column("features").flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
                reach = np.linalg.norm(taste, axis=1)
                owner = np.repeat(np.arange(len(batch)), batch.column("_products").value_lengths().to_numpy())
                owned = batch.column("_products").flatten().to_numpy()
                place = by_id[np.minimum(np.searchsorted(ids, owned, sorter=by_id), len(ids) - 1)]
                known = ids[place] == owned
                owner, place = owner[known], place[known]
                left, depth = np.arange(len(batch)), min(max(first, products), len(ids))
                while len(left):
                    scores = np.full((len(batch), depth), -np.inf)
                    scores[left] = taste[left] @ vectors[:depth].T
                    near = place < depth
                    scores[owner[near], place[near]] = -np.inf
                    scores = scores[left]
                    best = np.argpartition(-scores, min(products, depth) - 1, axis=1)[:, :products]
                    found = np.take_along_axis(scores, best, axis=1)
                    # The next vector is the longest of those not compared yet.
                    done = found.min(axis=1) >= (reach[left] * lengths[depth] if depth < len(lengths) else -np.inf)
                    row, column = np.nonzero(done[:, None] & (found > -np.inf))
                    yield pa.RecordBatch.from_pydict({
                        "_customer": customers[left[row]], "_product": ids[best[row, column]], "Score": found[row, column],
                    })
                    left = left[~done]
                    if depth == len(ids):
                        yield pa.RecordBatch.from_pydict({
                            "_customer": customers[left], "_product": pa.nulls(len(left), pa.int32()), "Score": pa.nulls(len(left), pa.float64()),
                        })
                        break
                    depth = min(4 * depth, len(ids))

    return tastes.mapInArrow(search, "_customer int, _product int, Score double")


def product_recommendations(orders: DataFrame, before: dt.date, products: int = 10, head: int = HEAD) -> DataFrame:
    """(CustomerID, Rank, ProductID, Score): the best new products of every customer with an order before the date.

    Candidates are the products that others bought before the date and the
    customer did not; who has bought all but a few gets those few. ``head``
    is how many products every worker holds; it does not change the result.
    """
    created: list[str] = []
    times = orders.where(F.col("OrderDate") < F.lit(before)).groupBy("CustomerID", "ProductID").agg(F.count(F.lit(1)).cast("float").alias("_times"))
    times = materialize(times, created)
    # The model wants numbers of the size of an int, whatever the store's IDs are.
    customers = assign_dense_keys(times.select("CustomerID").distinct(), ["CustomerID"], "_customer", created=created)
    offered = assign_dense_keys(times.select("ProductID").distinct(), ["ProductID"], "_product", created=created)
    bought = materialize(
        times.join(customers, "CustomerID").join(offered, "ProductID").select(F.col("_customer").cast("int"), F.col("_product").cast("int"), "_times"),
        created,
    )
    schema = "CustomerID bigint, Rank bigint, ProductID bigint, Score double"
    if bought.isEmpty():
        return orders.sparkSession.createDataFrame([], schema)
    model = ALS(userCol="_customer", itemCol="_product", ratingCol="_times", implicitPrefs=True, rank=8, regParam=1.0, seed=7).fit(bought)
    owned = bought.groupBy("_customer").agg(F.collect_list("_product").alias("_products"))
    vectors = model.userFactors.withColumnRenamed("id", "_customer")
    found = materialize(best_of_head(vectors.join(owned, "_customer"), model.itemFactors, products, head), created)
    others = found.where(F.col("_product").isNull()).select("_customer").join(vectors, "_customer")
    every = model.itemFactors.select(F.col("id").alias("_product"), F.col("features").alias("_vector"))
    score = sum(F.col("features")[i].cast("double") * F.col("_vector")[i] for i in range(model.rank))
    deep = others.crossJoin(every).select("_customer", "_product", score.alias("Score")).join(bought, ["_customer", "_product"], "left_anti")
    order = Window.partitionBy("_customer").orderBy(F.desc("Score"), "_product")
    new = found.where(F.col("_product").isNotNull()).unionByName(deep).withColumn("Rank", F.row_number().over(order).cast("bigint"))
    result = materialize(
        new.where(F.col("Rank") <= products).join(customers, "_customer").join(offered, "_product").select("CustomerID", "Rank", "ProductID", "Score")
    )
    remove_created(orders.sparkSession, created)
    return result
