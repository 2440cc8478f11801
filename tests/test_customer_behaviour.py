"""Name matching, recommendations, patterns, subtotals, trend breaks and silence alerts against plain Python.

All names, orders and export lines here are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import sales_cube as C
from salesmart.plans.name_matching import close_names
from salesmart.plans.patterns import category_paths, product_sets
from salesmart.plans.recommendations import best_of_head, product_recommendations
from salesmart.plans.trend_breaks import sales_trend_breaks
from salesmart.schema import EXPORT_SCHEMA, STORE_SCHEMAS, StoreTables
from salesmart.streaming.silent_customers import silent_customers_stream

CATEGORIES = ["Tea", "Soap", "Tools", "Toys"]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_close_names_are_those_of_a_full_comparison(spark):
    draw = random.Random(4)
    stored = {"".join(draw.choice("abÉ ") for _ in range(draw.randint(1, 6))) for _ in range(60)}
    stored |= {"Harbour Supply Company of the North", "ann lee", "Ann Lee", "x" * 400}
    new = {"Habour Supply Company of the Nort", "ANN LEE", "nn Lee", "Xavier", "", "x" * 398, "y" + "x" * 399 + "y"}
    new |= {"".join(draw.choice("abé ") for _ in range(draw.randint(1, 6))) for _ in range(40)}
    frames = [spark.createDataFrame([(x,) for x in sorted(names)], f"{column} string") for names, column in ((new, "Name"), (stored, "StoreName"))]
    expected = set()
    for name in new:
        found = {other: _edits(name.lower(), other.lower()) for other in stored if abs(len(name) - len(other)) < 3}
        least = min(found.values(), default=9)
        expected |= {(name, other, least) for other, edits in found.items() if edits == least <= 2}
    assert {tuple(row) for row in close_names(*frames).collect()} == expected
    assert close_names(frames[0], frames[1].limit(0)).count() == 0


def test_close_names_hold_no_whole_side_in_memory(spark, capsys):
    names = spark.createDataFrame([("Ann Lee",)], "Name string")
    close_names(names, names.withColumnRenamed("Name", "StoreName")).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.fixture(scope="module")
def store(spark):
    """A small store whose order lines repeat and point to missing customers and products now and then."""
    draw = random.Random(6)
    lines = []
    for _ in range(900):
        day = dt.date(2023, 1, 1) + dt.timedelta(draw.randrange(700))
        lines.append((len(lines), draw.randint(1, 31), min(draw.randint(1, 9), draw.randint(1, 9)), day, draw.randint(1, 30)))
    lines += [(1000 + i, *line[1:]) for i, line in enumerate(lines[:40])]
    tables = {
        "dim_region": [(1, "North"), (2, "South")],
        "dim_country": [(1, "A", 1), (2, "B", 2), (3, "C", 2)],
        "dim_category": [(i + 1, name, "") for i, name in enumerate([*CATEGORIES, "Tea"])],
        "dim_customer": [(i, f"F{i}", "L", "", "", i % 3 + 1) for i in range(1, 31)],
        "dim_product": [(i, f"P{i}", 0.35 * i, i % 5 + 1) for i in range(1, 9)],
        "order_detail": lines,
    }
    return StoreTables.from_dict({name: spark.createDataFrame(rows, STORE_SCHEMAS[name]) for name, rows in tables.items()})


def _joined(store):
    """(region, category, customer, date, quantity, amount) of the lines with all their rows."""
    tables = {name: {row[0]: row for row in df.collect()} for name, df in store.as_dict().items()}
    found = []
    for line in tables["order_detail"].values():
        customer, product = tables["dim_customer"].get(line.CustomerID), tables["dim_product"].get(line.ProductID)
        if customer and product:
            region = tables["dim_region"][tables["dim_country"][customer.CountryID].RegionID].Region
            amount = Fraction(str(round(product.ProductUnitPrice, 2))) * line.QuantityOrdered
            found.append((region, tables["dim_category"][product.ProductCategoryID].ProductCategory, line.CustomerID, line.OrderDate, line.QuantityOrdered, amount))
    return found


def test_recommendations_are_new_products_ranked_without_gaps(spark, store):
    cut = dt.date(2024, 3, 1)
    orders = store.order_detail.unionByName(spark.createDataFrame([(9000 + i, 77, i, dt.date(2023, 5, 1), 1) for i in range(1, 10)], STORE_SCHEMAS["order_detail"]))
    found = product_recommendations(orders, cut, 3).collect()
    bought = defaultdict(set)
    for line in orders.where(F.col("OrderDate") < cut).collect():
        bought[line.CustomerID].add(line.ProductID)
    every = set().union(*bought.values())
    rows = defaultdict(list)
    for row in sorted(found, key=lambda row: row.Rank):
        rows[row.CustomerID].append(row)
    assert 77 not in rows
    for customer, products in bought.items():
        mine = rows[customer]
        assert [row.Rank for row in mine] == list(range(1, min(3, len(every - products)) + 1))
        assert not {row.ProductID for row in mine} & products and len({row.ProductID for row in mine}) == len(mine)
        assert sorted((row.Score for row in mine), reverse=True) == [row.Score for row in mine]
    later = product_recommendations(orders.where(F.col("OrderDate") < cut), cut, 3)
    assert later.groupBy("CustomerID").count().exceptAll(spark.createDataFrame(found).groupBy("CustomerID").count()).isEmpty()
    assert product_recommendations(orders, dt.date(2000, 1, 1)).count() == 0


def test_recommendations_are_the_best_of_the_whole_catalogue(spark):
    draw = random.Random(8)
    # Made-up vectors; the first customer has bought the longest ones, the second nearly everything.
    items = [(i, [draw.gauss(0, 1) * 50 / (50 + i) for _ in range(4)]) for i in range(1, 1201)]
    bought = {1: set(range(1, 400)), 2: set(range(1, 1199))} | {c: {draw.randint(1, 1200) for _ in range(30)} for c in range(3, 90)}
    tastes = [(c, [draw.gauss(0, 1) for _ in range(4)], sorted(owned)) for c, owned in bought.items()]
    frames = (
        spark.createDataFrame(tastes, "_customer int, features array<float>, _products array<int>").coalesce(1),
        spark.createDataFrame(items, "id int, features array<float>"),
    )
    expected = {}
    for customer, taste, owned in frames[0].collect():
        scores = {row.id: sum(x * y for x, y in zip(taste, row.features, strict=True)) for row in frames[1].collect() if row.id not in owned}
        expected[customer] = set(sorted(scores, key=scores.get)[-5:])
    for head in (600, 1200, 5000):
        found = defaultdict(set)
        for row in best_of_head(*frames, 5, head).collect():
            found[row._customer].add(row._product)
        # Who needs more than the head is marked, all others have their best products.
        assert found[2] == ({None} if head == 600 else expected[2])
        assert all(products in ({None}, expected[customer]) for customer, products in found.items()) and len(found) == len(bought)
        assert sum(products == {None} for products in found.values()) < (20 if head == 600 else 1)


def test_recommendations_do_not_depend_on_the_products_held(spark, store):
    cut = dt.date(2024, 3, 1)
    whole, few = (
        {(row.CustomerID, row.Rank): (row.ProductID, round(row.Score, 4)) for row in product_recommendations(store.order_detail, cut, 3, head).collect()}
        for head in (1000, 4)
    )
    assert whole.keys() == few.keys()
    assert all(abs(whole[key][1] - few[key][1]) < 1e-3 for key in whole)


def test_product_sets_are_those_of_counting_every_combination(store):
    baskets = defaultdict(set)
    for line in store.order_detail.collect():
        baskets[line.CustomerID, line.OrderDate.year, (line.OrderDate.month - 1) // 3].add(line.ProductID)
    counts = Counter(items for basket in baskets.values() for size in range(1, 10) for items in combinations(sorted(basket), size))
    expected = {}
    for items, n in counts.items():
        if len(items) > 1 and 1000 * n >= 50 * len(baskets):
            best = max(items, key=lambda i: (Fraction(n, counts[tuple(x for x in items if x != i)]), -i))
            expected[";".join(map(str, items))] = n, best, n / counts[tuple(x for x in items if x != best)]
    assert len(expected) > 10
    assert {row.Products: (row.Baskets, row.Offer, row.Confidence) for row in product_sets(store.order_detail, 50).collect()} == expected


def test_category_paths_are_those_of_trying_every_order(store):
    products = {row.ProductID: row.ProductCategoryID for row in store.product.collect()}
    names = {row.ProductCategoryID: row.ProductCategory for row in store.category.collect()}
    first = defaultdict(dict)
    for line in store.order_detail.collect():
        if line.ProductID in products:
            name = names[products[line.ProductID]]
            first[line.CustomerID][name] = min(first[line.CustomerID].get(name, line.OrderDate), line.OrderDate)
    follow = lambda path: sum(all(x in days for x in path) and all(days[a] < days[b] for a, b in zip(path, path[1:], strict=False)) for days in first.values())
    expected = {}
    for size in range(2, 5):
        for path in permutations(CATEGORIES, size):
            if 10 * follow(path) >= len(first):
                expected[";".join(path)] = follow(path), follow(path) / follow(path[:-1])
    assert expected
    assert {row.Path: (row.Customers, row.Continued) for row in category_paths(store).collect()} == expected


def test_cube_has_every_subtotal(store):
    expected = defaultdict(list)
    for region, category, customer, day, quantity, amount in _joined(store):
        for a in (region, None):
            for b in (category, None):
                for time in ((day.year, (day.month + 2) // 3), (day.year, None), (None, None)):
                    expected[a, b, *time].append((customer, quantity, amount))
    rows = C.sales_cube(store).collect()
    assert len(rows) == len(expected)
    for row in rows:
        lines = expected[tuple(row)[:4]]
        assert (row.Lines, row.Quantity, row.Customers) == (len(lines), sum(x[1] for x in lines), len({x[0] for x in lines}))
        assert row.Sales == pytest.approx(float(sum(x[2] for x in lines)), abs=0.0051)


def test_periods_are_answered_from_sketches_that_new_months_leave_alone(spark, store):
    folder = tempfile.mkdtemp(prefix="salesmart-sketches-") + "/months"
    early = store.order_detail.where("OrderDate < '2024-01-01'")
    C.write_month_sketches(spark, early, folder)
    before = {row.Month: bytes(row.Sketch) for row in C.month_sketches(spark, folder).collect()}
    C.write_month_sketches(spark, store.order_detail, folder)
    after = {row.Month: bytes(row.Sketch) for row in C.month_sketches(spark, folder).collect()}
    assert len(before) == 12 and before.items() <= after.items() and len(after) > 12
    months = defaultdict(set)
    for line in store.order_detail.collect():
        months[line.OrderDate.replace(day=1)].add(line.CustomerID)
    found = {(row.FromMonth, row.ToMonth): row.ApproxCustomers for row in C.distinct_customers_by_period(C.month_sketches(spark, folder)).collect()}
    assert found.keys() == {(a, b) for a in months for b in months if a <= b}
    for (a, b), estimate in found.items():
        assert estimate == pytest.approx(len(set().union(*(x for month, x in months.items() if a <= month <= b))), rel=0.05)


def test_trend_breaks_are_the_cheapest_cuts(store):
    series = defaultdict(lambda: defaultdict(Fraction))
    for region, category, _, day, _, amount in _joined(store):
        series[region, category][12 * day.year + day.month - 1] += amount
    rows = defaultdict(list)
    for row in sorted(sales_trend_breaks(store, 4).collect(), key=lambda row: row.FromMonth):
        rows[row.Region, row.ProductCategory].append(row)
    assert rows.keys() == series.keys()
    misfit = lambda part: sum(x * x for x in part) - sum(part) ** 2 / len(part)
    for key, sales in series.items():
        first = min(sales)
        values = [sales[month] for month in range(first, max(sales) + 1)]
        ways = []
        for count in range(len(values) // 4):
            for cuts in combinations(range(4, len(values) - 3), count):
                ends = [0, *cuts, len(values)]
                if all(b - a >= 4 for a, b in zip(ends, ends[1:], strict=False)):
                    ways.append((sum(misfit(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)) + misfit(values) / 10 * count, count, ends))
        ends = min(ways)[2]
        assert [12 * row.FromMonth.year + row.FromMonth.month - 1 - first for row in rows[key]] == ends[:-1]
        means = [sum(values[a:b]) / (b - a) for a, b in zip(ends, ends[1:], strict=False)]
        assert [row.MeanSales for row in rows[key]] == pytest.approx(list(map(float, means)))
        assert rows[key][0].Change is None
        assert [row.Change for row in rows[key][1:]] == pytest.approx([float(b / a - 1) for a, b in zip(means, means[1:], strict=False)])


def _alerts_day_by_day(lines):
    """Judge every customer at the end of every day by the lines received until then."""
    start, end = min(x[0] for x in lines), max(x[0] for x in lines)
    found = {}
    for today in (start + dt.timedelta(i) for i in range((end - start).days + 1)):
        for name in {x[1] for x in lines}:
            days = sorted({day for seen, who, day in lines if who == name and seen <= today})
            if len(days) > 1:
                gap = max((b - a).days for a, b in zip(days, days[1:], strict=False))
                if (today - days[-1]).days > gap:
                    found.setdefault((name, days[-1]), (today, gap))
    return {(name, last, *found_) for (name, last), found_ in found.items()}


@pytest.mark.parametrize("parts", [1, 4])
def test_silence_alerts_do_not_depend_on_batches(spark, parts):
    draw = random.Random(12)
    lines = []
    for _ in range(160):
        seen = dt.date(2024, 1, 10) + dt.timedelta(draw.randrange(90))
        lines.append((seen, draw.choice(["Ann Lee", "Bo", "Cy  Day"]), seen - dt.timedelta(draw.choice([0, 1, 2, 5, 9, 40]))))
    lines = sorted(lines[:40] + [(seen, name, day) for seen, name, day in lines[40:] if name == "Bo" and seen.day % 3])
    rows = [
        ("f", i, dt.datetime(seen.year, seen.month, seen.day, i % 24), name, "a", "c", "x", "r", "tea;tea", "k", "d", "1", "1;bad", f"{day:%Y%m%d};20240101")
        for i, (seen, name, day) in enumerate(lines)
    ]
    folder, state = tempfile.mkdtemp(prefix="salesmart-silent-"), tempfile.mkdtemp(prefix="salesmart-silent-state-")
    size = -(-len(rows) // parts)
    for part in range(parts):
        # Each run resumes where the last one stopped; every file but the first repeats a line.
        batch = rows[part * size : (part + 1) * size] + rows[part * size - 1 : part * size]
        spark.createDataFrame(batch, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        found = silent_customers_stream(spark, folder, state)
    expected = {(" ".join(name.split()), *rest) for name, *rest in _alerts_day_by_day(lines)}
    assert len(expected) > 3
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_subtotals_use_more_tasks_for_more_order_lines(store, monkeypatch, capsys):
    expected = Counter(map(tuple, C.sales_cube(store).collect()))
    monkeypatch.setattr(C, "LINES_PER_TASK", 70)
    cube = C.sales_cube(store)
    cube.explain()
    assert f", {store.order_detail.count() // 70 + 1}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert Counter(map(tuple, cube.collect())) == expected
