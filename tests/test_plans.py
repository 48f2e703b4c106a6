"""Physical plans stay JVM-side and never pair rows without a key."""

import pytest

from tests.conftest import data_dir
from tillflow.plans import jobs

READ_ONLY = [
    "landing_manifest", "sales_by_product", "sales_by_category", "shipments_by_region", "sales_by_segment",
    "sales_by_state", "service_level_by_state", "segment_revenue_usd", "top_states_by_volume",
    "latest_line_version", "deduplicate_exact_rows", "dropped_copies_by_file", "true_sales_by_product",
    "true_sales_by_category", "true_sales_by_state", "true_sales_by_segment", "order_summary", "daily_sales",
    "monthly_category_sales", "weekly_revenue_growth", "running_revenue_by_day", "status_breakdown",
    "cancellation_rate_by_state", "fulfilment_channel_mix", "size_mix_by_style", "top_cities_per_state",
    "sku_rank_in_category", "revenue_rollup_state_city", "category_size_cube", "promotion_usage",
    "promo_vs_plain_by_category", "basket_size_distribution", "b2b_share_by_state", "return_rate_by_category",
    "service_level_by_state_orders", "price_dispersion_by_sku", "postal_code_revenue", "gold_dim_items_current",
    "sku_price_history", "stock_report_clean", "stock_cover_by_sku", "unsold_stock", "sales_missing_from_stock",
    "catalog_attribute_mismatch", "sku_code_check", "expense_sheet_clean", "expense_totals_check",
    "warehouse_rates_clean", "data_quality_profile", "state_spelling_audit", "city_name_variants",
    "load_audit_by_file", "late_arrival_report", "restated_status_transitions",
    "approx_distinct_orders_by_state", "approx_amount_quantiles_by_category", "approx_top_skus",
    "stratified_line_sample", "frequent_sku_pairs", "sku_association_rules", "revenue_anomaly_days",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_udf_or_cartesian(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


@pytest.mark.parametrize("name", ["sales_by_category", "true_sales_by_state", "status_breakdown"])
def test_scan_reads_only_needed_columns(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "promotion_ids" not in plan and "ship_postal_code" not in plan


@pytest.mark.parametrize("name", ["sales_by_category", "sales_by_segment", "true_sales_by_product",
                                  "data_quality_profile", "order_summary", "sku_price_history"])
def test_same_results_with_ansi_on_and_off(spark, name):
    d = data_dir("odd")
    results = []
    for ansi in ["true", "false"]:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(sorted(getattr(jobs, name)(spark, d).collect(), key=str))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]
