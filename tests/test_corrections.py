"""Hand-worked cases: landing time of a file with a short last line, and amounts at the limits of the load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.functions.money import line_amount
from salesmart.plans.monitoring import late_export_files


def test_short_line_counts_for_the_landing_time(spark):
    names = ["SourceFile", "LineNo", "ReceivedAt", "Name", "Address", "City", "Country", "Region", "ProductName",
             "ProductCategory", "ProductCategoryDescription", "ProductUnitPrice", "QuantityOrdered", "OrderDate"]
    january, june = dt.datetime(2024, 1, 20), dt.datetime(2024, 6, 1)
    full = ("f", 1, january, "A B", "a", "c", "x", "r", "p", "k", "d", "1.5", "2", "20240110")
    short = ("f", 2, june, "A B", "a", *[None] * 9)
    schema = ", ".join(f"{n} {'long' if n == 'LineNo' else 'timestamp' if n == 'ReceivedAt' else 'string'}" for n in names)
    rows = late_export_files(spark.createDataFrame([full, short], schema)).collect()
    assert [(r.ReceivedAt, r.LatestOrderDate, r.DaysLate) for r in rows] == [(june, dt.date(2024, 1, 10), 143)]


def test_large_prices_and_quantities_have_an_amount(spark):
    rows = spark.createDataFrame([(150000000000000.0, 1), (1.0, 2 * 10**18)], "ProductUnitPrice double, QuantityOrdered long")
    assert [r[0] for r in rows.select(line_amount()).collect()] == [Decimal("150000000000000"), Decimal(2 * 10**18)]
