"""Likely typing errors: seemingly new export customers whose name is close to a stored one.

Two names within two edits of each other become equal when at most two characters
are left out of each. So each name is indexed under all strings that this gives,
and only names with a common one are compared. The first ``INDEXED``
characters are enough for that: what two edits shift out of one name's
beginning, they shift out of the other's too. The number of keys of a name is
therefore limited, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.text import store_name_key
from salesmart.plans.monitoring import new_customers_in_exports
from salesmart.schema import StoreTables

#: Characters of a name that are indexed, and the most edits that are forgiven.
INDEXED, MOST_EDITS = 20, 2


def _keyed(names: DataFrame) -> DataFrame:
    """Each name with each of its keys: hashes of its beginning without any two, any one and none of its characters."""
    name = names.columns[0]
    text, size = F.col("_text"), F.length("_text")
    # Places past the end leave nothing out.
    without = F.transform(
        F.sequence(F.lit(1), size + 1),
        lambda i: F.transform(
            F.sequence(i + 1, size + 2),
            lambda j: F.xxhash64(
                F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, j - i - 1), F.substring(text, j + 1, size))
            ),
        ),
    )
    beginnings = names.select(name, F.substring(F.lower(name), 1, INDEXED).alias("_text"))
    return beginnings.select(name, F.explode(F.array_distinct(F.flatten(without))).alias("_key"))


def close_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """(Name, StoreName, Distance): for each of ``names`` (Name) the nearest of ``others`` (StoreName).

    Distance counts inserted, deleted and replaced characters after lower-casing.
    Names without another within two edits are left out; all ties stay.
    """
    # A name has some 200 keys, so neither side's keys are held whole: both are shuffled and merged.
    new, old = _keyed(names.select("Name")), _keyed(others.select("StoreName"))
    edits = F.levenshtein(F.lower("Name"), F.lower("StoreName"), MOST_EDITS).cast("bigint")
    near = new.join(old.hint("merge"), "_key").select("Name", "StoreName", edits.alias("Distance")).where("Distance >= 0").distinct()
    least = F.min("Distance").over(Window.partitionBy("Name"))
    return near.withColumn("_least", least).where("Distance = _least").drop("_least")


def match_new_customers(wide: DataFrame, store: StoreTables) -> DataFrame:
    """For each export customer without a store row, the stored names that it probably misspells."""
    stored = store.customer.select(store_name_key("FirstName", "LastName").alias("StoreName")).distinct()
    return close_names(new_customers_in_exports(wide, store).select("Name"), stored)
