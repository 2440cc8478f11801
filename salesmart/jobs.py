"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed export lines
(``order_exports.parquet``) and the store tables (``dim_region.parquet``,
``dim_country.parquet``, ``dim_category.parquet``, ``dim_customer.parquet``,
``dim_product.parquet``, ``order_detail.parquet``). Jobs that write (loads,
table copies, streams) write into a new folder under the session's
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.constraints import check_constraints as _check_constraints
from salesmart.operators.dense_keys import assign_dense_keys as _assign_dense_keys
from salesmart.plans import history as H
from salesmart.plans import normalize as N
from salesmart.plans import reports as R
from salesmart.schema import StoreTables
from salesmart.session import scratch_dir
from salesmart.sources import exports as X
from salesmart.sources import store as S

# The account the standard customer statement jobs report on.
STATEMENT_CUSTOMER = "Quillmere Harbour Supply Co"


def store_tables(spark: SparkSession, data_dir: str) -> StoreTables:
    return S.load_store(spark, data_dir)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.read_export_table(spark, f"{data_dir.rstrip('/')}/order_exports.parquet")


def _load(spark: SparkSession, data_dir: str) -> N.NormalizedLoad:
    return N.NormalizedLoad(export_lines(spark, data_dir))


# ------------------------------------------------------------ reading exports


def read_wide_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide records of the export lines, each delivered line once."""
    return X.read_wide_orders(export_lines(spark, data_dir))


def unnest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per packed order line: raw product, quantity and date pieces."""
    return N.unnest_order_lines(read_wide_orders(spark, data_dir))


def parse_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price, quantity and date per packed order line, with the first failure."""
    return N.parse_typed_fields(read_wide_orders(spark, data_dir))


def split_person_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last name of every distinct customer name in the exports."""
    return N.split_person_name(export_lines(spark, data_dir))


# ---------------------------------------------------------- normalizing load


def region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).region


def region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).region_lookup


def country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).country


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).country_lookup


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).customer


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).customer_lookup


def product_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).category


def product_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).category_lookup


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).product


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).product_lookup


def order_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).order_detail


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).rejects


def normalize_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load into a new folder, rejects quarantined and kept; row counts per table."""
    return N.normalize_exports(
        spark, export_lines(spark, data_dir), scratch_dir(spark, "load"), keep_rejects=True
    )


def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load from raw export files; row counts per table, and of the rejects."""
    files, out_dir = scratch_dir(spark, "files"), scratch_dir(spark, "load")
    X.write_export_files(spark.read.parquet(f"{data_dir.rstrip('/')}/export_files.parquet"), files)
    counts = N.normalize_exports(spark, X.read_export_files(spark, files), out_dir, keep_rejects=True)
    rejects = spark.read.parquet(f"{out_dir}/rejects.parquet")
    return counts.unionByName(rejects.agg(F.count(F.lit(1)).alias("Rows")).withColumn("Table", F.lit("Rejects")))


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each customer was, and from when until when."""
    return H.customer_location_history(read_wide_orders(spark, data_dir))


def sales_at_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales at stored prices and at the prices in force on the order dates."""
    return H.sales_at_dated_prices(read_wide_orders(spark, data_dir), store_tables(spark, data_dir))


def exports_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the exports, then total sales per region on the tables the load built."""
    return R.region_totals(_load(spark, data_dir).tables())


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store CustomerID of every export line, resolved by name."""
    return N.resolve_customer_keys(read_wide_orders(spark, data_dir), store_tables(spark, data_dir).customer)


def resolve_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ProductID of every packed order line, resolved by name."""
    return N.resolve_product_keys(unnest_order_lines(spark, data_dir), store_tables(spark, data_dir).product)


# --------------------------------------------------------------- store tools


def build_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as one wide table split by month, in a new folder."""
    from salesmart.plans.store_tools import build_sales_mart as build

    return build(spark, store_tables(spark, data_dir), scratch_dir(spark, "mart"))


def write_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the store to a new folder twice (overwrite), read back, verify, count."""
    from salesmart.plans.store_tools import copy_store

    return copy_store(spark, store_tables(spark, data_dir), scratch_dir(spark, "copy"))


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """A customized report written as SQL: sales per region and year."""
    from salesmart.plans.store_tools import REGION_YEAR_SQL

    return S.run_sql(spark, store_tables(spark, data_dir), REGION_YEAR_SQL)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check_constraints(store_tables(spark, data_dir))


def assign_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines numbered 1..n in (OrderDate, OrderID) order."""
    lines = store_tables(spark, data_dir).order_detail.select("OrderID", "OrderDate")
    return _assign_dense_keys(lines, ["OrderDate", "OrderID"], "LineNumber").select("OrderID", "LineNumber")


# ------------------------------------------------------------------- reports


def customer_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_order_lines(store_tables(spark, data_dir), STATEMENT_CUSTOMER)


def customer_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_total(store_tables(spark, data_dir), STATEMENT_CUSTOMER)


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_totals(store_tables(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_totals(store_tables(spark, data_dir))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.country_totals(store_tables(spark, data_dir))


def country_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.country_rank_in_region(store_tables(spark, data_dir))


def top_country_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_country_per_region(store_tables(spark, data_dir))


def customer_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_quarterly_sales(store_tables(spark, data_dir))


def top_customers_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_customers_per_quarter(store_tables(spark, data_dir))


def monthly_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_sales_rank(store_tables(spark, data_dir))


def max_days_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.max_days_without_order(store_tables(spark, data_dir))


def product_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_sales_totals(store_tables(spark, data_dir))


def category_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_sales_totals(store_tables(spark, data_dir))


def region_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_category_sales(store_tables(spark, data_dir))


def yearly_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.yearly_region_sales(store_tables(spark, data_dir))


def country_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.country_quarterly_sales(store_tables(spark, data_dir))


def customer_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_monthly_sales(store_tables(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products_per_category(store_tables(spark, data_dir))


def top_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_customers_per_region(store_tables(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_sales(store_tables(spark, data_dir))


# ---------------------------------------------------------------- monitoring


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import monitoring as M

    return M.duplicate_deliveries(export_lines(spark, data_dir))


def ragged_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import monitoring as M

    return M.ragged_export_rows(read_wide_orders(spark, data_dir))


def late_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import monitoring as M

    return M.late_export_files(export_lines(spark, data_dir))


def new_customers_in_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import monitoring as M

    return M.new_customers_in_exports(read_wide_orders(spark, data_dir), store_tables(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import monitoring as M

    return M.customer_name_variants(read_wide_orders(spark, data_dir))


def export_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import monitoring as M

    return M.export_price_drift(_load(spark, data_dir), store_tables(spark, data_dir))


def duplicate_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import monitoring as M

    return M.duplicate_customer_names(store_tables(spark, data_dir))


def product_price_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import monitoring as M

    return M.product_price_variants(store_tables(spark, data_dir))


# ----------------------------------------------------------------- analytics


def customer_order_span(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics as A

    return A.customer_order_span(store_tables(spark, data_dir))


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics as A

    return A.customer_order_gaps(store_tables(spark, data_dir))


def running_customer_total(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics as A

    return A.running_customer_total(store_tables(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics as A

    return A.customer_rfm(store_tables(spark, data_dir))


def quarter_over_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics as A

    return A.quarter_over_quarter_growth(store_tables(spark, data_dir))


def yearly_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics as A

    return A.yearly_customer_retention(store_tables(spark, data_dir))


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics as A

    return A.product_pair_counts(store_tables(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics as A

    return A.monthly_sales_forecast(store_tables(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics as A

    return A.customer_segments(store_tables(spark, data_dir))


def customer_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans.entities import customer_entity_groups as groups

    return groups(store_tables(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import approx as P

    return P.approx_distinct_customers_by_month(store_tables(spark, data_dir))


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import approx as P

    return P.approx_line_amount_quantiles(store_tables(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import approx as P

    return P.approx_top_products(store_tables(spark, data_dir))


# ------------------------------------------------------------------- streams


def _stream_source(data_dir: str) -> str:
    # A glob, so the file source treats the landed table as files to pick up.
    return f"{data_dir.rstrip('/')}/order_exports*.parquet"


def stream_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.streaming import exports as STREAM

    return STREAM.export_load_stream(spark, _stream_source(data_dir), scratch_dir(spark, "stream-load"))


def stream_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.streaming import exports as STREAM

    return STREAM.region_totals_stream(spark, _stream_source(data_dir), scratch_dir(spark, "stream-regions"))


def stream_daily_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.streaming import exports as STREAM

    return STREAM.daily_quantities_stream(spark, _stream_source(data_dir), scratch_dir(spark, "stream-daily"))


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.streaming import exports as STREAM

    return STREAM.reject_counts_stream(spark, _stream_source(data_dir), scratch_dir(spark, "stream-rejects"))


def stream_late_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.streaming import exports as STREAM

    return STREAM.late_window_totals_stream(spark, _stream_source(data_dir), scratch_dir(spark, "stream-late"))


def merge_export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export lines into a copy of the store; row counts of the updated tables."""
    from salesmart.plans.merge import merge_export_batch as merge

    return merge(spark, data_dir, export_lines(spark, data_dir), scratch_dir(spark, "merge"))


# ------------------------------------------------------------- further jobs


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import monitoring as M

    return M.export_file_summary(_load(spark, data_dir))


def category_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_share_by_region(store_tables(spark, data_dir))


def product_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_first_sale(store_tables(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans import analytics as A

    return A.customer_cohort_retention(store_tables(spark, data_dir))


def match_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored names that customers new in the exports probably misspell."""
    from salesmart.plans.name_matching import match_new_customers as match

    return match(read_wide_orders(spark, data_dir), store_tables(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten new products for every customer, learned from the orders before July 2024."""
    from salesmart.plans.recommendations import product_recommendations as recommend

    return recommend(store_tables(spark, data_dir).order_detail, dt.date(2024, 7, 1))


def preview_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """What replacing the store by a full reload of the exports would change in each table."""
    from salesmart.plans.reload_preview import preview_reload as preview

    root = scratch_dir(spark, "preview")
    N.normalize_exports(spark, export_lines(spark, data_dir), f"{root}/rebuilt", keep_rejects=True)
    return preview(spark, store_tables(spark, data_dir), S.load_store(spark, f"{root}/rebuilt"), f"{root}/changes")


def erase_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of the exports, export files and store without one customer; rows erased and kept."""
    from salesmart.plans.erasure import erase_customer as erase

    store = store_tables(spark, data_dir)
    files = spark.read.parquet(f"{data_dir.rstrip('/')}/export_files.parquet")
    return erase(export_lines(spark, data_dir), files, store.customer, store.order_detail,
                 STATEMENT_CUSTOMER, scratch_dir(spark, "erased"))


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the store without dangling references and with one row per customer name; what changed."""
    from salesmart.plans.repair import repair_store as repair

    return repair(spark, store_tables(spark, data_dir), scratch_dir(spark, "repaired"))


def product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans.patterns import product_sets as sets

    return sets(store_tables(spark, data_dir).order_detail)


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans.patterns import category_paths as paths

    return paths(store_tables(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans.sales_cube import sales_cube as cube

    return cube(store_tables(spark, data_dir))


def distinct_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers of any span of months, from monthly sketches written first."""
    from salesmart.plans import sales_cube as C

    folder = scratch_dir(spark, "month-sketches")
    C.write_month_sketches(spark, store_tables(spark, data_dir).order_detail, folder)
    return C.distinct_customers_by_period(C.month_sketches(spark, folder))


def sales_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.plans.trend_breaks import sales_trend_breaks as breaks

    return breaks(store_tables(spark, data_dir))


def stream_silent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesmart.streaming.silent_customers import silent_customers_stream

    return silent_customers_stream(spark, _stream_source(data_dir), scratch_dir(spark, "stream-silent"))
