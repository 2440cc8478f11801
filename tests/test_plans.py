"""Physical plan checks: no per-row Python, filters and columns reach the scan,
and single-partition exchanges only over rows with a fixed bound."""

from __future__ import annotations

import pytest

from salesmart import jobs

from .conftest import data_dir

# Jobs whose plans are inspected (jobs that write files are checked by their tests).
JOBS = [
    "customer_order_lines", "customer_total", "customer_totals", "region_totals", "country_totals",
    "country_rank_in_region", "top_country_per_region", "customer_quarterly_sales",
    "top_customers_per_quarter", "monthly_sales_rank", "max_days_without_order", "product_sales_totals",
    "category_sales_totals", "region_category_sales", "yearly_region_sales", "country_quarterly_sales",
    "customer_monthly_sales", "top_products_per_category", "top_customers_per_region", "daily_sales",
    "category_share_by_region", "product_first_sale", "customer_order_span", "customer_order_gaps", "running_customer_total",
    "customer_rfm", "quarter_over_quarter_growth", "yearly_customer_retention", "product_pair_counts",
    "approx_distinct_customers_by_month", "approx_line_amount_quantiles", "approx_top_products",
    "read_wide_orders", "unnest_order_lines", "parse_typed_fields", "duplicate_deliveries",
    "ragged_export_rows", "late_export_files", "new_customers_in_exports", "customer_name_variants",
    "check_constraints", "resolve_keys", "resolve_product_keys",
]

# A single partition is used only for the twelve months of the year.
BOUNDED_SINGLE_PARTITION = {"monthly_sales_rank"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unbounded_single_partitions(plan: str) -> list[str]:
    """Single-partition exchanges, except those fed by a partial global aggregate (one row per task)."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate(keys=[], functions=[partial_" not in child:
                found.append(line.strip())
    return found


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    if name not in BOUNDED_SINGLE_PARTITION:
        assert not _unbounded_single_partitions(plan), plan


def test_statement_filter_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.customer_order_lines(spark, data_dir("sf0.001")))
    assert "EqualTo(CustomerID,ScalarSubquery" in plan.replace(" ", "")
    scan = [line for line in plan.splitlines() if "order_detail" in line and "FileScan" in line][0]
    assert "OrderID" not in scan.split("ReadSchema")[1]


@pytest.mark.parametrize(
    "name", ["top_customers_per_region", "top_products_per_category", "top_customers_per_quarter", "top_country_per_region"]
)
def test_top_k_limits_each_group_before_the_shuffle(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
