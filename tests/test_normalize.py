"""The normalizing load against plain-SQL statements of each rule, on clean and odd exports."""

from __future__ import annotations

import pytest

from salesmart.plans import normalize as N
from salesmart.plans import normalize_sql as Q
from salesmart.plans import reports as R
from salesmart.sources.exports import read_export_table, read_wide_orders

from .conftest import data_dir
from .helpers import assert_matches_sql


def _exports(spark, folder):
    return read_export_table(spark, f"{folder}/order_exports.parquet")


def _load(spark, folder):
    return N.NormalizedLoad(_exports(spark, folder))


CASES = {
    "read_wide_orders": (lambda s, f: read_wide_orders(_exports(s, f)), Q.READ_WIDE_ORDERS),
    "unnest_order_lines": (lambda s, f: N.unnest_order_lines(read_wide_orders(_exports(s, f))), Q.UNNEST_ORDER_LINES),
    "parse_typed_fields": (lambda s, f: N.parse_typed_fields(read_wide_orders(_exports(s, f))), Q.PARSE_TYPED_FIELDS),
    "split_person_name": (lambda s, f: N.split_person_name(_exports(s, f)), Q.SPLIT_PERSON_NAME),
    "region_table": (lambda s, f: _load(s, f).region, Q.REGION_TABLE),
    "region_lookup": (lambda s, f: _load(s, f).region_lookup, Q.REGION_LOOKUP),
    "country_table": (lambda s, f: _load(s, f).country, Q.COUNTRY_TABLE),
    "country_lookup": (lambda s, f: _load(s, f).country_lookup, Q.COUNTRY_LOOKUP),
    "customer_table": (lambda s, f: _load(s, f).customer, Q.CUSTOMER_TABLE),
    "customer_lookup": (lambda s, f: _load(s, f).customer_lookup, Q.CUSTOMER_LOOKUP),
    "product_category_table": (lambda s, f: _load(s, f).category, Q.PRODUCT_CATEGORY_TABLE),
    "product_category_lookup": (lambda s, f: _load(s, f).category_lookup, Q.PRODUCT_CATEGORY_LOOKUP),
    "product_table": (lambda s, f: _load(s, f).product, Q.PRODUCT_TABLE),
    "product_lookup": (lambda s, f: _load(s, f).product_lookup, Q.PRODUCT_LOOKUP),
    "order_detail_table": (lambda s, f: _load(s, f).order_detail, Q.ORDER_DETAIL_TABLE),
    "export_rejects": (lambda s, f: _load(s, f).rejects, Q.EXPORT_REJECTS),
    "exports_region_totals": (lambda s, f: R.region_totals(_load(s, f).tables()), Q.EXPORTS_REGION_TOTALS),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_load_step_matches_sql(spark, name, tables):
    build, sql = CASES[name]
    folder = data_dir(tables)
    assert_matches_sql(build(spark, folder), sql, folder)
