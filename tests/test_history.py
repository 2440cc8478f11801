"""Hand-worked cases of location history, dated prices, raw export files, the wide sales table and safe replacement.

The names, places and deliberately broken lines are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from salesmart.plans import normalize as N
from salesmart.plans.history import customer_location_history, sales_at_dated_prices
from salesmart.plans.merge import merge_export_batch
from salesmart.plans.store_tools import build_sales_mart
from salesmart.schema import EXPORT_SCHEMA
from salesmart.sources.exports import read_export_files, read_wide_orders, write_export_files
from salesmart.sources.store import load_store


def _lines(spark, *lines):
    """Export lines from (line number, day of January 2024, name, city, prices, dates) of one product."""
    rows = [
        ("f", no, dt.datetime(2024, 1, day), name, "a", city, "x", "r", "tea;tea", "k;k", "d;d", prices, "1;1", dates)
        for no, day, name, city, prices, dates in lines
    ]
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


@pytest.fixture(scope="module")
def exports(spark):
    return _lines(
        spark,
        (2, 1, "Ann  Lee", "Delft", "2.00;3.00", "20240105;20240110"),
        (3, 2, "Ann Lee ", "Delft", "2.50;bad", "20240105;20240107"),
        (4, 3, "Ann Lee", "Oslo", "3.00;3.00", "20240110;20240110"),
        (5, 3, "Ann Lee", "Lyon", "3.00;3.00", "20240110;20240110"),
        (6, 4, "Ann Lee", "Delft", "3.00;3.00", "20240110;20240110"),
        (7, 4, " ", "Delft", "3.00;3.00", "20240110;20240110"),
    )


def test_locations_have_periods_and_returns_start_new_ones(spark, exports):
    got = customer_location_history(read_wide_orders(exports.unionByName(exports))).orderBy("ValidFrom").collect()
    day = [None, *[dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]]
    assert [(r.Name, r.ValidFrom, r.ValidTo, r.City) for r in got] == [
        ("Ann Lee", day[1], day[3], "Delft"), ("Ann Lee", day[3], day[4], "Lyon"), ("Ann Lee", day[4], None, "Delft"),
    ]


def _store(spark, exports):
    folder = tempfile.mkdtemp(prefix="salesmart-history-")
    N.normalize_exports(spark, exports, folder, keep_rejects=True)
    return folder, load_store(spark, folder)


def test_order_lines_take_the_latest_price_up_to_their_day(spark, exports):
    store = _store(spark, exports)[1]
    sold = spark.createDataFrame(
        [(1, 1, 3, dt.date(2024, 1, 4), 1), (2, 1, 3, dt.date(2024, 1, 5), 2), (3, 1, 3, dt.date(2024, 1, 9), 1),
         (4, 1, 3, dt.date(2024, 2, 1), 5)], store.order_detail.schema)
    assert [(r.ProductID, r.ProductUnitPrice) for r in store.product.orderBy("ProductID").collect()] == [
        (1, 2.0), (2, 2.5), (3, 3.0)]
    priced = type(store).from_dict(store.as_dict() | {"order_detail": sold})
    got = sales_at_dated_prices(read_wide_orders(exports), priced).orderBy("Month").collect()
    # January: 1 line before any price (3.00), then 2 and 1 at 2.50, the higher price of the 5th.
    assert [(r.Month, r.StoredSales, r.DatedSales, r.UndatedLines) for r in got] == [
        (dt.date(2024, 1, 1), 12.0, 10.5, 1), (dt.date(2024, 2, 1), 15.0, 15.0, 0)]


def test_raw_files_with_any_line_end_and_blank_lines(spark):
    line = "Ann Lee\ta\tDelft\tx\tr\ttea\tk\td\t2.00\t1\t20240105"
    texts = [f"\ufeffhead\r\n{line}\r\n \r\n{line}\textra", f"head\r{line}\rBob\ta\r", "head", f"head\n \t{line[7:]}\n{line[:-8]} \n", ""]
    files = spark.createDataFrame([(t,) for t in texts], "Content string")
    folder = tempfile.mkdtemp(prefix="salesmart-files-") + "/new"
    write_export_files(files, folder)
    # One folder to list, however many files.
    assert not [x for x in Path(folder).iterdir() if x.is_dir()] and len(list(Path(folder).glob("*.txt"))) >= len(texts)
    load = N.NormalizedLoad(read_export_files(spark, folder))
    assert load.order_detail.count() == 3
    assert [r.Reason for r in load.rejects.collect()] == ["short_line"] * 3


def test_wide_table_has_every_order_line_once(spark, exports):
    store = _store(spark, exports)[1]
    folder = tempfile.mkdtemp(prefix="salesmart-mart-")
    for _ in range(2):
        mart = build_sales_mart(spark, store, folder)
    assert mart.count() == store.order_detail.count() == mart.select("OrderID").distinct().count()
    first = mart.orderBy("OrderID").first()
    assert (first.Month, first.Amount, first.ProductName, first.Region) == (dt.date(2024, 1, 1), 3.0, "tea", "r")


def test_failed_check_leaves_the_old_store(spark, exports):
    folder, store = _store(spark, exports)
    before = store.order_detail.collect()
    load = N.NormalizedLoad(exports)
    load.__dict__["region"] = load.region.unionByName(load.region)  # a repeated key
    with pytest.raises(RuntimeError, match="violates"):
        N.write_load(spark, load, folder, keep_rejects=True)
    assert load_store(spark, folder).order_detail.collect() == before


def test_merge_into_the_stores_own_folder(spark, exports):
    folder, store = _store(spark, exports)
    lines = store.order_detail.count()
    counts = {r.Table: r.Rows for r in merge_export_batch(spark, folder, exports, folder).collect()}
    assert counts["order_detail"] == 2 * lines and counts["dim_region"] == 1
