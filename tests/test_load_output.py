"""The whole load: written tables, counts, rejects policy and clean-up of its own scratch tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesmart.plans import normalize as N
from salesmart.plans import normalize_sql as Q
from salesmart.schema import EXPORT_SCHEMA
from salesmart.session import checkpoint_root
from salesmart.sources.exports import read_export_table
from salesmart.sources.store import load_store

from .conftest import data_dir
from .helpers import assert_matches_sql, assert_same_rows


def _scratch_tables(spark):
    root = checkpoint_root(spark).replace("file:", "")
    return {name for name in os.listdir(root) if name.startswith("salesmart-table-")}


def test_load_writes_checked_tables_and_removes_its_scratch(spark):
    folder = data_dir("sf0.01")
    exports = read_export_table(spark, f"{folder}/order_exports.parquet")
    out = tempfile.mkdtemp(prefix="salesmart-load-")
    before = _scratch_tables(spark)
    counts = N.normalize_exports(spark, exports, out, keep_rejects=True)
    assert_matches_sql(counts, Q.NORMALIZE_COUNTS, folder)
    assert _scratch_tables(spark) == before
    store = load_store(spark, out)
    assert_same_rows([tuple(r) for r in store.order_detail.collect()], [
        tuple(r) for r in N.NormalizedLoad(exports).order_detail.collect()])
    # A rerun into the same folder replaces the tables.
    again = N.normalize_exports(spark, exports, out, keep_rejects=True)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts.collect()))


def test_load_stops_before_writing_when_rejects_exist(spark):
    folder = data_dir("odd")
    exports = read_export_table(spark, f"{folder}/order_exports.parquet")
    out = tempfile.mkdtemp(prefix="salesmart-load-")
    with pytest.raises(N.RejectsFound):
        N.normalize_exports(spark, exports, out)
    assert sorted(os.listdir(out)) == ["rejects.parquet"]


def test_name_key_is_computed_once_per_line(spark, monkeypatch):
    monkeypatch.setattr(N, "materialize", lambda df, created=None: df)
    line = ("a.tsv", 2, None, "Ann Lee", "Road 1", "Oslo", "Norway", "North", "Pen;Ink", "Desk;Desk", "D;D", "1.5;2", "3;4", "20240101;20240102")
    positions = N.NormalizedLoad(spark.createDataFrame([line], EXPORT_SCHEMA)).positions
    assert [(r._name_key, r.Position, r.ProductName) for r in positions.collect()] == [("Ann Lee", 1, "Pen"), ("Ann Lee", 2, "Ink")]
    after, before = positions._jdf.queryExecution().optimizedPlan().toString().split("Generate", 1)
    assert "regexp_extract_all" in before and "regexp_extract_all" not in after
