"""Dense keys, constraint checks, verified copies and the incremental merge."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.operators.constraints import check_constraints
from salesmart.operators.dense_keys import assign_dense_keys
from salesmart.plans import merge
from salesmart.plans.merge import merge_export_batch
from salesmart.plans.normalize import NormalizedLoad
from salesmart.plans.store_tools import copy_store
from salesmart.schema import StoreTables
from salesmart.sources.exports import read_export_table
from salesmart.sources.store import load_store

from .conftest import data_dir


@pytest.mark.parametrize("ranges", [None, 5])
@pytest.mark.parametrize("partitions", [1, 7])
def test_dense_keys_do_not_depend_on_partitioning(spark, ranges, partitions):
    lines = load_store(spark, data_dir("sf0.01")).order_detail.select("OrderID", "OrderDate")
    shuffled = lines.repartition(partitions, F.rand(seed=3))
    numbered = assign_dense_keys(shuffled, ["OrderDate", "OrderID"], "LineNumber", partitions=ranges)
    got = {r.OrderID: r.LineNumber for r in numbered.collect()}
    expected = {oid: i + 1 for i, (_, oid) in enumerate(sorted((r.OrderDate, r.OrderID) for r in lines.collect()))}
    assert got == expected


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_dense_keys_of_fewer_rows_than_ranges(spark, rows):
    numbered = assign_dense_keys(spark.range(rows), ["id"], "n", partitions=6)
    assert sorted((r.id, r.n) for r in numbered.collect()) == [(i, i + 1) for i in range(rows)]


def test_constraint_checks_find_planted_violations(spark):
    store = load_store(spark, data_dir("sf0.01"))
    clean = {(r.Table, r.Constraint): r.Violations for r in check_constraints(store).collect()}
    assert len(clean) == 28
    region = store.region.unionByName(store.region.limit(1))  # a duplicated key
    country = store.country.unionByName(
        store.country.limit(1).select("CountryID", F.lit(None).cast("string").alias("Country"), "RegionID")
        .withColumn("CountryID", F.lit(10_000).cast("bigint"))
    )  # a null name
    product = store.product.unionByName(
        store.product.limit(1).withColumn("ProductID", F.lit(10_000).cast("bigint"))
        .withColumn("ProductCategoryID", F.lit(-1).cast("bigint"))
    )  # an orphan category
    planted = StoreTables(region=region, country=country, category=store.category, customer=store.customer,
                          product=product, order_detail=store.order_detail)
    found = {(r.Table, r.Constraint): r.Violations for r in check_constraints(planted).collect()}
    assert found[("dim_region", "primary key")] == clean[("dim_region", "primary key")] + 2
    assert found[("dim_country", "not null Country")] == clean[("dim_country", "not null Country")] + 1
    assert found[("dim_product", "foreign key ProductCategoryID")] == clean[("dim_product", "foreign key ProductCategoryID")] + 1


def test_copy_replaces_and_reads_back(spark):
    store = load_store(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="salesmart-copy-")
    counts = {r.Table: r.Rows for r in copy_store(spark, store, folder, passes=2).collect()}
    assert counts == {name: df.count() for name, df in store.as_dict().items()}


def test_merge_adds_new_keys_above_maximum_and_reruns_add_nothing(spark):
    folder = data_dir("sf0.01")
    store = load_store(spark, folder)
    exports = read_export_table(spark, f"{folder}/order_exports.parquet")
    root = tempfile.mkdtemp(prefix="salesmart-merge-")
    first = {r.Table: r.Rows for r in merge_export_batch(spark, folder, exports, f"{root}/one").collect()}
    merged = load_store(spark, f"{root}/one")

    # Existing rows are untouched and new IDs start above the old maximum.
    for name, before in store.as_dict().items():
        after = merged.as_dict()[name]
        key = before.columns[0]
        assert before.exceptAll(after).isEmpty()
        top = before.agg(F.max(key)).first()[0]
        new = after.join(before.select(key), key, "left_anti")
        assert new.where(F.col(key) <= top).isEmpty()
        assert after.select(key).distinct().count() == after.count()
    # Every accepted order line of the exports became one new order line.
    accepted = NormalizedLoad(exports).order_positions.where(F.col("Reason").isNull()).count()
    assert first["order_detail"] == store.order_detail.count() + accepted
    # Natural keys of the merged dimensions are unique.
    assert merged.region.select("Region").distinct().count() == merged.region.count()
    assert merged.country.select("Country", "RegionID").distinct().count() == merged.country.count()

    second = {r.Table: r.Rows for r in merge_export_batch(spark, f"{root}/one", exports, f"{root}/two").collect()}
    assert second == first


def test_a_merge_that_stops_before_its_last_step_can_be_run_again(spark, monkeypatch):
    exports = read_export_table(spark, f"{data_dir('sf0.001')}/order_exports.parquet")
    root = tempfile.mkdtemp(prefix="salesmart-merge-")
    copy_store(spark, load_store(spark, data_dir("sf0.001")), root, passes=1)
    before = load_store(spark, root).order_detail.count()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(merge, "publish_version", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_export_batch(spark, root, exports, root)
    assert load_store(spark, root).order_detail.count() == before

    accepted = NormalizedLoad(exports).order_positions.where(F.col("Reason").isNull()).count()
    for _ in range(2):  # the second run finds all lines merged
        merge_export_batch(spark, root, exports, root)
        assert load_store(spark, root).order_detail.count() == before + accepted
    with pytest.raises(ValueError):  # plain tables beside versions would never be read
        copy_store(spark, load_store(spark, root), root)
