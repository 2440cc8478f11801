"""Analytics: exact jobs against plain SQL; approximate ones against their error bounds;
entity groups against a union-find over the collected rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from salesmart.plans import approx as P
from salesmart.plans.entities import customer_entity_groups
from salesmart.sources.store import load_store

from .conftest import data_dir
from .helpers import duck_query


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_bound(spark, tables):
    folder = data_dir(tables)
    got = {(r.Year, r.Month): r.ApproxCustomers for r in P.approx_distinct_customers_by_month(load_store(spark, folder)).collect()}
    exact, _ = duck_query(
        "SELECT year(OrderDate), month(OrderDate), count(DISTINCT CustomerID) FROM order_detail GROUP BY 1, 2", folder
    )
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, tables):
    folder = data_dir(tables)
    got = {r.Region: r for r in P.approx_line_amount_quantiles(load_store(spark, folder)).collect()}
    rows, _ = duck_query(
        """SELECT r.Region, CAST(CAST(p.ProductUnitPrice AS DECIMAL(18,4)) * o.QuantityOrdered AS DOUBLE)
           FROM order_detail o JOIN dim_product p USING (ProductID) JOIN dim_customer c USING (CustomerID)
           JOIN dim_country n USING (CountryID) JOIN dim_region r USING (RegionID)""",
        folder,
    )
    amounts: dict[str, list[float]] = {}
    for region, amount in rows:
        amounts.setdefault(region, []).append(amount)
    assert set(got) == set(amounts)
    for region, values in amounts.items():
        n = len(values)
        for q, v in ((0.5, got[region].P50), (0.9, got[region].P90), (0.99, got[region].P99)):
            at_most = sum(1 for x in values if x <= v + 1e-9) / n
            below = sum(1 for x in values if x < v - 1e-9) / n
            assert at_most >= q - 0.01 and below <= q + 0.01, (region, q, v)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_top_products_bounds(spark, tables):
    folder = data_dir(tables)
    got = {r.ProductID: r.ApproxLines for r in P.approx_top_products(load_store(spark, folder)).collect()}
    rows, _ = duck_query("SELECT ProductID, count(*) FROM order_detail GROUP BY 1", folder)
    total = sum(n for _, n in rows)
    exact = dict(rows)
    for pid, n in exact.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.005 * total:
            assert pid not in got
    for pid, v in got.items():
        assert abs(v - exact[pid]) <= 0.02 * exact[pid]


def _union_find_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key: dict = {}
    for cid, name, address, city, country in rows:
        by_key.setdefault(("n", name), []).append(cid)
        if address != "":
            by_key.setdefault(("a", address, city, country), []).append(cid)
    for members in by_key.values():
        for other in members[1:]:
            union(members[0], other)
    roots = {cid: find(cid) for cid in parent}
    sizes = Counter(roots.values())
    return {cid: (root, sizes[root]) for cid, root in roots.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_customer_entity_groups_match_union_find(spark, tables):
    folder = data_dir(tables)
    rows, _ = duck_query(
        "SELECT CustomerID, lower(trim(FirstName || ' ' || LastName)), Address, City, CountryID FROM dim_customer",
        folder,
    )
    expected = _union_find_groups(rows)
    got = {r.CustomerID: (r.GroupID, r.GroupSize) for r in customer_entity_groups(load_store(spark, folder)).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())
