"""Entity resolution over store customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import store_name_key
from salesmart.operators.components import connected_components
from salesmart.schema import StoreTables


def customer_entity_groups(store: StoreTables) -> DataFrame:
    """Group customer rows that probably are one customer.

    Rows are linked by an equal lower-cased name key, or by an equal
    non-empty Address with equal City and CountryID; groups are the connected
    components of those links. GroupID is the smallest CustomerID in the
    group, GroupSize its number of rows.
    """
    customers = store.customer.select(
        "CustomerID",
        F.lower(store_name_key("FirstName", "LastName")).alias("_name"),
        F.when(
            F.col("Address") != "",
            F.to_json(F.struct("Address", "City", "CountryID")),
        ).alias("_place"),
    )
    edges = customers.select("CustomerID", F.concat(F.lit("n:"), "_name").alias("_key")).unionByName(
        customers.where(F.col("_place").isNotNull()).select(
            "CustomerID", F.concat(F.lit("a:"), "_place").alias("_key")
        )
    )
    groups = connected_components(edges, "CustomerID").withColumnRenamed("Component", "GroupID")
    sizes = groups.groupBy("GroupID").agg(F.count(F.lit(1)).alias("GroupSize"))
    return groups.join(sizes, "GroupID").select("CustomerID", "GroupID", "GroupSize")
