"""Monitoring jobs against their plain-SQL statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from salesmart.plans import monitoring as M
from salesmart.plans import monitoring_sql as Q
from salesmart.plans.normalize import NormalizedLoad
from salesmart.sources.exports import read_export_table, read_wide_orders
from salesmart.sources.store import load_store

from .conftest import data_dir
from .helpers import assert_matches_sql


def _exports(spark, folder):
    return read_export_table(spark, f"{folder}/order_exports.parquet")


CASES = {
    "duplicate_deliveries": (lambda s, f: M.duplicate_deliveries(_exports(s, f)), Q.DUPLICATE_DELIVERIES),
    "ragged_export_rows": (lambda s, f: M.ragged_export_rows(read_wide_orders(_exports(s, f))), Q.RAGGED_EXPORT_ROWS),
    "late_export_files": (lambda s, f: M.late_export_files(_exports(s, f)), Q.LATE_EXPORT_FILES),
    "new_customers_in_exports": (
        lambda s, f: M.new_customers_in_exports(read_wide_orders(_exports(s, f)), load_store(s, f)),
        Q.NEW_CUSTOMERS_IN_EXPORTS,
    ),
    "customer_name_variants": (
        lambda s, f: M.customer_name_variants(read_wide_orders(_exports(s, f))), Q.CUSTOMER_NAME_VARIANTS,
    ),
    "export_price_drift": (
        lambda s, f: M.export_price_drift(NormalizedLoad(_exports(s, f)), load_store(s, f)), Q.EXPORT_PRICE_DRIFT,
    ),
    "export_file_summary": (lambda s, f: M.export_file_summary(NormalizedLoad(_exports(s, f))), Q.EXPORT_FILE_SUMMARY),
    "duplicate_customer_names": (lambda s, f: M.duplicate_customer_names(load_store(s, f)), Q.DUPLICATE_CUSTOMER_NAMES),
    "product_price_variants": (lambda s, f: M.product_price_variants(load_store(s, f)), Q.PRODUCT_PRICE_VARIANTS),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_monitoring_matches_sql(spark, name, tables):
    build, sql = CASES[name]
    folder = data_dir(tables)
    df = build(spark, folder)
    assert df.count() > 0 or name in {"product_price_variants"}
    assert_matches_sql(df, sql, folder)
