"""Erasing a customer and repairing a store, on small tables made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators.constraints import check_constraints
from salesmart.plans.erasure import erase_customer
from salesmart.plans.repair import repair_store
from salesmart.schema import EXPORT_SCHEMA, PAYLOAD_FIELDS, STORE_SCHEMAS, StoreTables
from salesmart.sources.store import load_store, table_path


def _store(spark, **rows) -> StoreTables:
    return StoreTables.from_dict(
        {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in STORE_SCHEMAS.items()}
    )


def _exports(spark, names):
    return spark.createDataFrame(
        [("f", i, None, name, *[None] * (len(PAYLOAD_FIELDS) - 1)) for i, name in enumerate(names)], EXPORT_SCHEMA
    )


CUSTOMERS = [
    (1, "Zoë", "Blum Ltd", "a", "b", 1),
    (2, "ZOË", "Blum  ltd", "a", "b", 1),
    (3, "Zoë", "Blum", "a", "b", 1),
    (4, "Zoë", None, "a", "b", 1),
]


def test_erasing_takes_out_one_customer_and_nothing_else(spark, tmp_path):
    store = _store(spark, dim_customer=CUSTOMERS,
                   order_detail=[(1, 1, 1, None, 1), (2, 2, 1, None, 1), (3, 3, 1, None, 1), (4, None, 1, None, 1)])
    exports = _exports(spark, ["zoë blum LTD ", "zoë blum ltd", "Zoë Blum", "Zoë Blum Ltd 2", None])
    texts = {
        # The header stays even if it reads like the customer; a short line of the customer goes.
        "mixed": "Zoë Blum Ltd\tx\r\nZoë  Blum Ltd\tx\ty\r\n \t \r\nOther\tZoë Blum Ltd\n\rzoë blum ltd\rLast\t1",
        "emptied": "Name\nZoë Blum Ltd\t1",
        "empty": "",
        "none": None,
    }
    files = spark.createDataFrame(list(texts.items()), "SourceFile string, Content string")
    folder = str(tmp_path)
    counts = erase_customer(exports, files, store.customer, store.order_detail, " ZOË blum   ltd", folder)
    assert {r.Table: (r.Erased, r.Kept) for r in counts.collect()} == {
        "order_exports": (2, 3), "export_files": (3, 2), "dim_customer": (2, 2), "order_detail": (2, 2),
    }
    kept = {r.SourceFile: r.Content for r in spark.read.parquet(table_path(folder, "export_files")).collect()}
    assert kept == {
        "mixed": "Zoë Blum Ltd\tx\r\n \t \r\nOther\tZoë Blum Ltd\n\rLast\t1", "emptied": "Name\n", "empty": "",
        "none": None,
    }
    orders = spark.read.parquet(table_path(folder, "order_detail"))
    assert orders.columns == store.order_detail.columns
    assert sorted(r.OrderID for r in orders.collect()) == [3, 4]

    again = erase_customer(
        spark.read.parquet(table_path(folder, "order_exports")), spark.read.parquet(table_path(folder, "export_files")),
        spark.read.parquet(table_path(folder, "dim_customer")), orders, "Zoë Blum Ltd", f"{folder}/again",
    )
    assert {r.Erased for r in again.collect()} == {0}


def test_a_blank_name_erases_nobody(spark, tmp_path):
    store = _store(spark)
    files = spark.createDataFrame([], "SourceFile string, Content string")
    with pytest.raises(ValueError):
        erase_customer(_exports(spark, []), files, store.customer, store.order_detail, "  ", str(tmp_path))


def test_repair_sets_orphans_aside_and_merges_names(spark, tmp_path):
    store = _store(
        spark,
        dim_region=[(1, "North")],
        dim_country=[(1, "Norway", 1), (2, "Nowhere", 9)],
        dim_category=[(1, "Tea", "")],
        dim_product=[(1, "Green", 1.0, 1), (2, "Lost", 1.0, 7), (3, "Green", 2.0, 1)],
        dim_customer=[
            (1, "Ann", "Lee", "a", "x", 1),
            (2, "Ann", "Lee", "b", "x", 1),
            (3, "Ann", "Lee", "c", "x", 2),  # its country's region is missing, so it takes over nothing
            (4, "ann", "Lee", "a", "x", 1),  # another name, as case counts
            (5, None, "Lee", "a", "x", 1),
            (6, None, "Lee", "a", "x", 1),
        ],
        order_detail=[
            (1, 1, 1, None, 1),  # goes to customer 2
            (2, 1, 2, None, 1),  # its product's category is missing
            (3, 2, 3, None, 1),
            (4, 3, 8, None, 1),  # two references are missing
            (5, None, 1, None, 1),
            (6, 4, 1, None, 1),
            (6, 4, 1, None, 1),  # repeated lines stay
        ],
    )
    folder = str(tmp_path)
    counts = {r.Table: tuple(r)[1:] for r in repair_store(spark, store, folder).collect()}
    assert counts == {
        "dim_region": (1, 0, 0, 0), "dim_country": (1, 1, 0, 0), "dim_category": (1, 0, 0, 0),
        "dim_product": (2, 1, 0, 0), "dim_customer": (4, 1, 1, 0), "order_detail": (4, 3, 0, 1),
    }
    repaired = load_store(spark, f"{folder}/store")
    assert sorted((r.OrderID, r.CustomerID) for r in repaired.order_detail.collect()) == [(1, 2), (3, 2), (6, 4), (6, 4)]
    aside = spark.read.parquet(table_path(f"{folder}/quarantine", "order_detail"))
    assert {r.OrderID: [tuple(m) for m in r.Missing] for r in aside.collect()} == {
        2: [("dim_category", 7)], 4: [("dim_region", 9), ("dim_product", 8)], 5: [("dim_customer", None)],
    }
    assert [tuple(r) for r in spark.read.parquet(table_path(folder, "merged_customers")).collect()] == [(1, 2)]
    dangling = check_constraints(repaired).where(F.col("Constraint").startswith("foreign key") & (F.col("Violations") > 0))
    assert dangling.isEmpty()
    again = {r.Table: tuple(r)[1:] for r in repair_store(spark, repaired, f"{folder}/again").collect()}
    assert again == {name: (rows, 0, 0, 0) for name, (rows, *_) in counts.items()}


def test_repair_of_an_empty_store(spark, tmp_path):
    assert {tuple(r)[1:] for r in repair_store(spark, _store(spark), str(tmp_path)).collect()} == {(0, 0, 0, 0)}
