"""A preview of a reload on two small stores, worked out by hand. All rows are made up for this test."""

from __future__ import annotations

import datetime as dt

from salesmart.plans import reload_preview
from salesmart.plans.reload_preview import preview_reload
from salesmart.schema import STORE_SCHEMAS, StoreTables
from salesmart.sources.store import run_sql

DAY = dt.date(2024, 2, 1)


def _store(spark, shift, products, orders):
    """The same two regions, countries and customers under IDs moved by ``shift``."""
    up = lambda *ids: [i + shift for i in ids]
    tables = {
        "dim_region": [(*up(1), "North"), (*up(2), "South")],
        "dim_country": [(*up(1), "A", *up(1)), (*up(2), "A", *up(2))],
        "dim_category": [(*up(1), "Tea", "hot")],
        "dim_customer": [(*up(1), "Ann", "Lee", "x", "y", *up(1)), (*up(2), "Ann", "Lee", "x", "y", *up(2))],
        "dim_product": [(i + shift, name, price, 1 + shift) for i, name, price in products],
        "order_detail": [(i + shift, customer + shift, product + shift, DAY, n) for i, customer, product, n in orders],
    }
    return StoreTables.from_dict({name: spark.createDataFrame(rows, STORE_SCHEMAS[name]) for name, rows in tables.items()})


def test_rows_are_matched_by_content_one_to_one(spark, tmp_path):
    old = _store(spark, 0, [(1, "mint", 2.5), (2, "sage", 1.0)], [(1, 1, 1, 3), (2, 1, 1, 3), (3, 1, 1, 3), (4, 2, 1, 3), (5, 9, 1, 3), (6, 1, 2, 1)])
    new = _store(spark, 70, [(1, "mint", 2.5), (2, "sage", 1.1)], [(1, 1, 1, 3), (2, 1, 1, 3), (3, 9, 1, 3), (4, 1, 2, 1)])
    found = {row.Table: (row.Same, row.Removed, row.Added) for row in preview_reload(spark, old, new, str(tmp_path)).collect()}
    assert found == {
        "dim_region": (2, 0, 0), "dim_country": (2, 0, 0), "dim_category": (1, 0, 0), "dim_customer": (2, 0, 0),
        # The price changed, and with it the order line of that product. Lines without a customer match nothing.
        "dim_product": (1, 1, 1), "order_detail": (2, 4, 2),
    }
    changed = spark.read.parquet(f"{tmp_path}/dim_product.parquet").collect()
    assert {(row.Removed, row.Added, (row.Old or row.New).ProductUnitPrice) for row in changed} == {(1, 0, 1.0), (0, 1, 1.1)}
    again = preview_reload(spark, old, old, str(tmp_path)).where("Removed + Added > 0").collect()
    assert [(row.Table, row.Same, row.Removed, row.Added) for row in again] == [("order_detail", 5, 1, 1)]


def test_more_rows_are_compared_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reload_preview, "ROWS_PER_TASK", 5)
    products = [(i, f"tea {i}", 2.5) for i in range(1, 41)]
    old, new = _store(spark, 0, products, []), _store(spark, 70, products[:1], [])
    found = {row.Table: (row.Same, row.Removed, row.Added) for row in preview_reload(spark, old, new, str(tmp_path)).collect()}
    assert found["dim_product"] == (1, 39, 0)
    assert len(list((tmp_path / "dim_product.parquet").glob("part-*"))) > 4


def test_sql_with_a_bound_value(spark):
    store = _store(spark, 0, [(1, "mint", 2.5)], [(1, 1, 1, 3), (2, 2, 1, 4)])
    sql = "SELECT sum(QuantityOrdered) AS n FROM order_detail WHERE CustomerID = :customer"
    assert run_sql(spark, store, sql, {"customer": 2}).first().n == 4
