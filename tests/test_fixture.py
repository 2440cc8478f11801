"""A four-line export file with ties, ragged lists, a one-word name and
lower-case names, through the TSV source, the load and every original report.

The customers, places and products are made up for the test; the expected
values are worked out by hand from the load and report rules.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from salesmart.plans import normalize as N
from salesmart.plans import reports as R
from salesmart.sources.exports import read_export_files

HEADER = ["Name", "Address", "City", "Country", "Region", "ProductName", "ProductCategory",
          "ProductCategoryDescription", "ProductUnitPrice", "QuantityOrdered", "OrderDate"]
ROWS = [
    ["Zoe van Dam", "1 Quay", "Delft", "NL", "West", "Tea;Jam;Tea", "Drink;Food;Drink", "Wet;Dry;Wet",
     "2.50;1.25;2.50", "1;2;1", "20200110;20200120;20200130"],
    ["Ari", "2 Hill", "Lyon", "FR", "West", "Jam;Tea", "Food;Drink", "Dry;Wet", "1.25;2.50", "2;2",
     "20200401;20200401"],
    ["Bo O'Neil", "3 Dock", "Oslo", "NO", "North", "Nut;Tea", "Food;Drink", "Dry;Wet", "0.40;2.50", "1",
     "20210105;20210106"],
    ["al Kim", "4 Park", "Bonn", "DE", "West", "Nut;Jam", "Food;Food", "Dry;Dry", "0.40;1.25", "1;6",
     "20200215;20201231"],
]


@pytest.fixture(scope="module")
def load(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-fixture-")
    with open(os.path.join(folder, "export.tsv"), "w", encoding="utf-8") as f:
        for row in [HEADER, *ROWS]:
            f.write("\t".join(row) + "\n")
    return N.NormalizedLoad(read_export_files(spark, os.path.join(folder, "*.tsv")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_source_numbers_lines(load):
    assert sorted(r.LineNo for r in load.exports.collect()) == [2, 3, 4, 5]


def test_dimensions(load):
    assert rows(load.region.orderBy("RegionID")) == [(1, "North"), (2, "West")]
    assert [r.Country for r in load.country.orderBy("CountryID").collect()] == ["DE", "FR", "NL", "NO"]
    customers = rows(load.customer.orderBy("CustomerID").select("CustomerID", "FirstName", "LastName"))
    assert customers == [(1, "Ari", ""), (2, "Bo", "O'Neil"), (3, "Zoe", "van Dam"), (4, "al", "Kim")]
    assert [r.ProductCategory for r in load.category.orderBy("ProductCategoryID").collect()] == ["Drink", "Food"]
    assert [r.ProductName for r in load.product.orderBy("ProductID").collect()] == ["Jam", "Nut", "Tea"]


def test_order_lines_follow_file_order(load):
    lines = load.order_detail.orderBy("OrderID").collect()
    assert [r.OrderID for r in lines] == list(range(1, 9))
    assert [r.CustomerID for r in lines] == [3, 3, 3, 1, 1, 2, 4, 4]
    assert load.rejects.count() == 0


def test_reports(load):
    store = load.tables()
    assert sorted(rows(R.customer_order_lines(store, "Ari").select("Name", "ProductName", "Total"))) == [
        ("Ari ", "Jam", 2.5), ("Ari ", "Tea", 5.0)]
    assert rows(R.customer_total(store, "Bo O'Neil")) == [("Bo O'Neil", 0.4)]
    assert rows(R.customer_total(store, "Nobody")) == []
    assert rows(R.customer_totals(store)) == [
        ("al Kim", 7.9), ("Ari ", 7.5), ("Zoe van Dam", 7.5), ("Bo O'Neil", 0.4)]
    assert rows(R.region_totals(store)) == [("West", 22.9), ("North", 0.4)]
    assert rows(R.country_totals(store)) == [("DE", 8.0), ("FR", 8.0), ("NL", 8.0), ("NO", 0.0)]
    assert rows(R.country_rank_in_region(store)) == [
        ("North", "NO", 0.0, 1), ("West", "DE", 8.0, 1), ("West", "FR", 8.0, 1), ("West", "NL", 8.0, 1)]
    assert rows(R.top_country_per_region(store)) == [("North", "NO", 0.0, 1), ("West", "DE", 8.0, 1)]
    assert rows(R.customer_quarterly_sales(store)) == [
        ("Q1", 2020, 3, 8.0), ("Q1", 2020, 4, 0.0), ("Q2", 2020, 1, 8.0), ("Q4", 2020, 4, 8.0), ("Q1", 2021, 2, 0.0)]
    assert [r.CustomerRank for r in R.top_customers_per_quarter(store).collect()] == [1, 2, 1, 1, 1]
    assert rows(R.monthly_sales_rank(store)) == [
        ("January", 9.0, 1), ("April", 8.0, 2), ("December", 8.0, 3), ("February", 0.0, 4)]
    gaps = rows(R.max_days_without_order(store).select(
        "FirstName", "OrderDate", "PreviousOrderDate", "MaxDaysWithoutOrder"))
    assert gaps == [("al", "2020-12-31", "2020-02-15", 320.0), ("Zoe", "2020-01-20", "2020-01-10", 10.0),
                    ("Ari", "2020-04-01", "2020-04-01", 0.0)]


def test_multi_split_file_numbers_every_line(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-splits-")
    path = os.path.join(folder, "big.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\t".join(HEADER) + "\n")
        for i in range(3000):
            row = list(ROWS[i % 4])
            row[1] = f"{i} Street"
            f.write("\t".join(row) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_export_files(spark, path)
        got = {r.LineNo: r.Address for r in lines.select("LineNo", "Address").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {i + 2: f"{i} Street" for i in range(3000)}


def test_short_and_odd_fields(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-odd-")
    with open(os.path.join(folder, "odd.tsv"), "w", encoding="utf-8") as f:
        f.write("\t".join(HEADER) + "\n")
        f.write("\t".join(["Ann  Lee", "", "Rome", "IT", "South", "Pen", "Office", "Desk", "abc", "7.0",
                           "20130230", "extra"]) + "\n")
        f.write("\t".join(["Ann Lee", '"5 Gate', "Rome", "IT", "South"]) + "\n")
    load = N.NormalizedLoad(read_export_files(spark, os.path.join(folder, "*.tsv")))
    first = [r for r in load.exports.collect() if r.LineNo == 2][0]
    assert first.Address == "" and first.OrderDate == "20130230"
    reasons = sorted((r.Step, r.Reason) for r in load.rejects.collect())
    assert reasons == [("line", "short_line"), ("order", "bad_quantity"), ("product", "bad_price")]
    assert rows(load.customer.select("FirstName", "LastName", "Address")) == [("Ann", "Lee", "")]
