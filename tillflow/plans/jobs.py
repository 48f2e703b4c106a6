"""Runnable jobs: each takes a ``SparkSession`` and the folder of input tables.

These are the named entry points of the library.  Each reads the Parquet
inputs it needs (``order_lines_raw``, ``landing_files``, the stock sheet and
the two side sheets), builds its plan from the modules in ``tillflow.plans``
and returns a lazy DataFrame.  Jobs that store tables write under
``root`` (default: a ``tillflow`` folder in the catalog warehouse).
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import versions
from tillflow.operators.graph import ensure_checkpoint_dir
from tillflow.plans import addresses, analytics, arranged, history, medallion, models, monthly, nowcast, quality, repair, reports, sales, sheets, star, state_changes, stock, upsert
from tillflow.plans.silver import to_silver
from tillflow.sources.batches import feed_store
from tillflow.sources.catalog import replace_table, storage_root
from tillflow.sources.landing import landing_manifest as _manifest
from tillflow.sources.tables import order_lines, read_input

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- landing and layers


def landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder listing, flagging sales batches and empty files."""
    return _manifest(read_input(spark, tables_dir, "landing_files"))


silver_clean = medallion.silver_clean_job
gold_dim_orders = medallion.gold_dim_orders_job
gold_dim_itens = medallion.gold_dim_itens_job
gold_dim_shipments = medallion.gold_dim_shipments_job
gold_dim_delivery = medallion.gold_dim_delivery_job
gold_fact_transactions = medallion.gold_fact_transactions_job
gold_publish = medallion.gold_publish_job


def silver_merge_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge every landed batch into the id-keyed silver table; newest version wins.

    The merged table is kept per input feed (keyed by a hash of its
    location), so reruns over the same feed apply only new batches and a
    different feed never merges into another feed's lines.
    """
    feed = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    store = f"{storage_root(spark, root)}/sales_silver/merged/feed-{feed}"
    return upsert.merge_batches(spark, order_lines(spark, tables_dir), store)


def silver_line_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Add new batches to the stored history of order lines and return every version with its validity period."""
    store = feed_store(f"{storage_root(spark, root)}/sales_silver", "line_history", tables_dir)
    return history.add_to_history(order_lines(spark, tables_dir), store)


def silver_by_order_month(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Add new batches to silver divided by order month; returns rows, batches and last landing of each month."""
    store = feed_store(f"{storage_root(spark, root)}/sales_silver", "by_month", tables_dir)
    return arranged.month_overview(arranged.add_by_month(order_lines(spark, tables_dir), store))


def state_totals_by_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply new batches to the stored totals per state; returns what each batch changed in each state."""
    store = feed_store(f"{storage_root(spark, root)}/sales_gold", "state_changes", tables_dir)
    return state_changes.apply_changes(order_lines(spark, tables_dir), store)


def repair_quarantined_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Set invalid lines aside, repair dates and amounts that are merely written differently, and move whole lines to silver."""
    root = storage_root(spark, root)
    repair.store_split(spark, order_lines(spark, tables_dir), root)
    return repair.move_repaired(spark, root)


def gold_star_unique_keys(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the star schema with one row per key, and the proof that its joins count every line once."""
    return star.publish_star(spark, star.star_tables(sales.current_lines(spark, tables_dir)), storage_root(spark, root))


def gold_stored_by_join_key(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the gold fact and dimensions bucketed by their join keys."""
    return arranged.store_by_join_key(spark, to_silver(order_lines(spark, tables_dir)), storage_root(spark, root))


# ---------------------------------------------------------------- published reports (with fan-out)

sales_by_product = reports.sales_by_product_job
sales_by_category = reports.sales_by_category_job
shipments_by_region = reports.shipments_by_region_job
sales_by_segment = reports.sales_by_segment_job
sales_by_state = reports.sales_by_state_job
service_level_by_state = reports.service_level_by_state_job
segment_revenue_usd = reports.segment_revenue_usd_job
top_states_by_volume = reports.top_states_by_volume_job


# ---------------------------------------------------------------- line versions

def latest_line_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest delivered version of every order line."""
    return versions.latest_line_version(order_lines(spark, tables_dir))


def deduplicate_exact_rows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The landed feed without exact repeated rows.

    The number of copies dropped per landing batch is recorded in
    ``sales_bronze.tb_amz_sales_report_dropped_copies`` before the
    deduplicated rows are returned.
    """
    raw = order_lines(spark, tables_dir)
    replace_table(spark, versions.dropped_copies_by_file(raw), "sales_bronze",
                  "tb_amz_sales_report_dropped_copies", storage_root(spark, root), allow_empty=True)
    return versions.deduplicate_exact_rows(raw)


def dropped_copies_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many exact copies deduplication drops per landing batch."""
    return versions.dropped_copies_by_file(order_lines(spark, tables_dir))


# ---------------------------------------------------------------- sales over current lines

def _over_current(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(sales.current_lines(spark, tables_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


true_sales_by_product = _over_current(sales.true_sales_by_product)
true_sales_by_category = _over_current(sales.true_sales_by_category)
true_sales_by_state = _over_current(sales.true_sales_by_state)
true_sales_by_segment = _over_current(sales.true_sales_by_segment)
order_summary = _over_current(sales.order_summary)
daily_sales = _over_current(sales.daily_sales)
monthly_category_sales = _over_current(sales.monthly_category_sales)
weekly_revenue_growth = _over_current(sales.weekly_revenue_growth)
running_revenue_by_day = _over_current(sales.running_revenue_by_day)
status_breakdown = _over_current(sales.status_breakdown)
cancellation_rate_by_state = _over_current(sales.cancellation_rate_by_state)
fulfilment_channel_mix = _over_current(sales.fulfilment_channel_mix)
size_mix_by_style = _over_current(sales.size_mix_by_style)
top_cities_per_state = _over_current(sales.top_cities_per_state)
sku_rank_in_category = _over_current(sales.sku_rank_in_category)
revenue_rollup_state_city = _over_current(sales.revenue_rollup_state_city)
category_size_cube = _over_current(sales.category_size_cube)
promotion_usage = _over_current(sales.promotion_usage)
promo_vs_plain_by_category = _over_current(sales.promo_vs_plain_by_category)
basket_size_distribution = _over_current(sales.basket_size_distribution)
b2b_share_by_state = _over_current(sales.b2b_share_by_state)
courier_status_by_state = _over_current(sales.courier_status_by_state)
return_rate_by_category = _over_current(sales.return_rate_by_category)
service_level_by_state_orders = _over_current(sales.service_level_by_state_orders)
price_dispersion_by_sku = _over_current(sales.price_dispersion_by_sku)
postal_code_revenue = _over_current(sales.postal_code_revenue)
gold_dim_items_current = _over_current(sales.gold_dim_items_current)
sku_price_history = _over_current(sales.sku_price_history)
revenue_change_drivers = _over_current(monthly.revenue_change_drivers)


def month_close_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as known at month end, 30 days later and now."""
    return monthly.month_close_revenue(order_lines(spark, tables_dir))


def revenue_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the revenue of each recent week is expected to end."""
    return nowcast.revenue_nowcast(order_lines(spark, tables_dir))


def repair_states_by_postal_code(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the current lines with the state that their postal code names, and return what was repaired."""
    repaired = addresses.with_repaired_state(sales.current_lines(spark, tables_dir))
    replace_table(spark, repaired, "sales_silver", "tb_amz_sales_report_repaired_states", storage_root(spark, root), allow_empty=True)
    return addresses.state_repairs(spark.table("sales_silver.tb_amz_sales_report_repaired_states"))


# ---------------------------------------------------------------- stock sheet

def stock_report_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, deduplicated SKU stock sheet."""
    return stock.stock_report_clean(read_input(spark, tables_dir, "stock_report_raw"))


def _with_stock(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(stock_report_clean(spark, tables_dir), sales.current_lines(spark, tables_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


stock_cover_by_sku = _with_stock(stock.stock_cover_by_sku)
unsold_stock = _with_stock(stock.unsold_stock)
sales_missing_from_stock = _with_stock(stock.sales_missing_from_stock)
catalog_attribute_mismatch = _with_stock(stock.catalog_attribute_mismatch)
allocate_stock_to_pending_orders = _with_stock(stock.allocate_stock_to_pending_orders)


def sku_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU codes that do not start with their style or end with their size."""
    return stock.sku_code_check(order_lines(spark, tables_dir))


# ---------------------------------------------------------------- side sheets

def expense_sheet_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed receipt and expense entries of the cash sheet; a totals mismatch is logged as a warning."""
    raw = read_input(spark, tables_dir, "expense_sheet_raw")
    bad = sheets.expense_totals_check(raw).where(~F.col("matches")).collect()
    if bad:
        log.warning("cash sheet totals disagree with its Total row: %s", [r.asDict() for r in bad])
    return sheets.expense_sheet_clean(raw)


def expense_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cash sheet's computed sums against its own Total row."""
    return sheets.expense_totals_check(read_input(spark, tables_dir, "expense_sheet_raw"))


def warehouse_rates_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse price comparison, one typed row per service and provider."""
    return sheets.warehouse_rates_clean(read_input(spark, tables_dir, "warehouse_rates_raw"))


def warehouse_provider_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cost of the goods shipped and returned, under each warehouse provider's prices."""
    return monthly.warehouse_provider_cost(warehouse_rates_clean(spark, tables_dir), sales.current_lines(spark, tables_dir))


# ---------------------------------------------------------------- data quality

def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and unparseable values per raw report column."""
    return quality.data_quality_profile(order_lines(spark, tables_dir))


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Split the feed: clean rows to a silver table, failing rows with reasons to a quarantine table."""
    root = storage_root(spark, root)
    raw = order_lines(spark, tables_dir)
    clean, quarantined = quality.split_quarantine(raw)
    n_in, n_clean, n_bad = raw.count(), clean.count(), quarantined.count()
    if n_in != n_clean + n_bad:
        raise RuntimeError(f"quarantine split lost rows: {n_in} in, {n_clean} clean, {n_bad} quarantined")
    replace_table(spark, clean, "sales_silver", "tb_amz_sales_report_valid", root, allow_empty=True)
    replace_table(spark, quarantined, "sales_silver", "tb_amz_sales_report_quarantine", root, allow_empty=True)
    return spark.table("sales_silver.tb_amz_sales_report_quarantine")


def state_spelling_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw ship-state spelling and what silver turns it into."""
    return quality.state_spelling_audit(order_lines(spark, tables_dir))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw city spellings grouped into normalised city names per state."""
    return quality.city_name_variants(order_lines(spark, tables_dir))


def load_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing batch: rows, lines, repeats, restatements and late lines."""
    return quality.load_audit_by_file(read_input(spark, tables_dir, "landing_files"), order_lines(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and orders by days between order date and first landing."""
    return quality.late_arrival_report(order_lines(spark, tables_dir))


def restated_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between consecutive versions of order lines."""
    return quality.restated_status_transitions(order_lines(spark, tables_dir))


def order_restatement_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long order lines stay provisional: days until their final status has landed."""
    return quality.order_restatement_latency(order_lines(spark, tables_dir))


# ---------------------------------------------------------------- estimates, baskets, anomalies

approx_distinct_orders_by_state = _over_current(analytics.approx_distinct_orders_by_state)
approx_amount_quantiles_by_category = _over_current(analytics.approx_amount_quantiles_by_category)
approx_top_skus = _over_current(analytics.approx_top_skus)
stratified_line_sample = _over_current(analytics.stratified_line_sample)
frequent_sku_pairs = _over_current(analytics.frequent_sku_pairs)
sku_association_rules = _over_current(analytics.sku_association_rules)
revenue_anomaly_days = _over_current(analytics.revenue_anomaly_days)


def co_purchase_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of SKUs bought together repeatedly."""
    ensure_checkpoint_dir(spark, f"{storage_root(spark)}/checkpoints")
    return analytics.co_purchase_components(sales.current_lines(spark, tables_dir))


# ---------------------------------------------------------------- models

sku_segments_kmeans = _over_current(models.sku_segments_kmeans)
daily_demand_forecast = _over_current(models.daily_demand_forecast)
cancellation_risk_model = _over_current(models.cancellation_risk_model)
