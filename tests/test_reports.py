"""Store reports against their plain-SQL statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from salesmart.plans import reports as R
from salesmart.plans import reports_sql as Q
from salesmart.sources.store import load_store

from .conftest import data_dir
from .helpers import assert_matches_sql

NAME = "Quillmere Harbour Supply Co"

# (report, its SQL statement, whether row order is part of the result)
CASES = {
    "customer_order_lines": (lambda s: R.customer_order_lines(s, NAME), Q.CUSTOMER_ORDER_LINES, False),
    "customer_total": (lambda s: R.customer_total(s, NAME), Q.CUSTOMER_TOTAL, False),
    "customer_totals": (R.customer_totals, Q.CUSTOMER_TOTALS, True),
    "region_totals": (R.region_totals, Q.REGION_TOTALS, True),
    "country_totals": (R.country_totals, Q.COUNTRY_TOTALS, True),
    "country_rank_in_region": (R.country_rank_in_region, Q.COUNTRY_RANK_IN_REGION, True),
    "top_country_per_region": (R.top_country_per_region, Q.TOP_COUNTRY_PER_REGION, True),
    "customer_quarterly_sales": (R.customer_quarterly_sales, Q.CUSTOMER_QUARTERLY_SALES, True),
    "top_customers_per_quarter": (R.top_customers_per_quarter, Q.TOP_CUSTOMERS_PER_QUARTER, True),
    "monthly_sales_rank": (R.monthly_sales_rank, Q.MONTHLY_SALES_RANK, True),
    "max_days_without_order": (R.max_days_without_order, Q.MAX_DAYS_WITHOUT_ORDER, True),
    "product_sales_totals": (R.product_sales_totals, Q.PRODUCT_SALES_TOTALS, False),
    "category_sales_totals": (R.category_sales_totals, Q.CATEGORY_SALES_TOTALS, False),
    "region_category_sales": (R.region_category_sales, Q.REGION_CATEGORY_SALES, False),
    "yearly_region_sales": (R.yearly_region_sales, Q.YEARLY_REGION_SALES, False),
    "country_quarterly_sales": (R.country_quarterly_sales, Q.COUNTRY_QUARTERLY_SALES, False),
    "customer_monthly_sales": (R.customer_monthly_sales, Q.CUSTOMER_MONTHLY_SALES, False),
    "top_products_per_category": (R.top_products_per_category, Q.TOP_PRODUCTS_PER_CATEGORY, False),
    "top_customers_per_region": (R.top_customers_per_region, Q.TOP_CUSTOMERS_PER_REGION, False),
    "daily_sales": (R.daily_sales, Q.DAILY_SALES, False),
    "category_share_by_region": (R.category_share_by_region, Q.CATEGORY_SHARE_BY_REGION, False),
    "product_first_sale": (R.product_first_sale, Q.PRODUCT_FIRST_SALE, False),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, tables):
    report, sql, ordered = CASES[name]
    folder = data_dir(tables)
    assert_matches_sql(report(load_store(spark, folder)), sql, folder, ordered=ordered)
