"""Check every job that has a SQL equivalent against its reference query on sample, messy and empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from tests.shops import generate_messy_shop, write_parquet
from tillworks.plans import (
    cross_selling,
    cross_selling_sql,
    customers,
    customers_sql,
    fulfilment,
    fulfilment_sql,
    inspection,
    inspection_sql,
    loading,
    loading_sql,
    sales,
    sales_sql,
    scoring,
    scoring_sql,
    segment_reporting,
    segment_reporting_sql,
    upkeep,
    upkeep_sql,
)
from tillworks.streaming import final_tables_sql
from tillworks.streaming import orders as order_streams
from tillworks.streaming import reviews as review_streams

TABLE_JOBS = {
    inspection.inspect_dataset: inspection_sql.MISSING_VALUES,
    inspection.validate_keys: inspection_sql.KEY_FINDINGS,
    inspection.validate_relationships: inspection_sql.RELATIONSHIP_FINDINGS,
    inspection.orphan_keys: inspection_sql.ORPHAN_KEYS,
    inspection.constraint_violations: inspection_sql.CONSTRAINT_VIOLATIONS,
    inspection.inspect_reviews: inspection_sql.REPEATED_REVIEW_IDS,
    inspection.duplicate_review_rows: inspection_sql.DUPLICATE_REVIEW_ROWS,
    inspection.zip_prefix_coverage: inspection_sql.ZIP_PREFIX_COVERAGE,
    fulfilment.validate_orders: fulfilment_sql.ORDER_REPORT,
    fulfilment.inspect_order_anomalies: fulfilment_sql.CARRIER_ANOMALIES,
    fulfilment.anomaly_summary: fulfilment_sql.ANOMALY_SUMMARY,
    fulfilment.earliest_anomalies: fulfilment_sql.EARLIEST_ANOMALIES,
    fulfilment.delivery_durations: fulfilment_sql.DELIVERY_DURATIONS,
    fulfilment.delivery_performance_by_state: fulfilment_sql.DELIVERY_PERFORMANCE_BY_STATE,
    fulfilment.seller_scorecard: fulfilment_sql.SELLER_SCORECARD,
    fulfilment.review_scores_by_lateness: fulfilment_sql.REVIEW_SCORES_BY_LATENESS,
    loading.load_dataset: loading_sql.STRICT_LOAD_STATUS,
    loading.load_with_quarantine: loading_sql.ROWS_BY_REJECTION_REASON,
    loading.conform_products: loading_sql.CONFORMED_PRODUCTS,
    upkeep.coerce_order_timestamps: upkeep_sql.PARSED_UPDATE_TIMESTAMPS,
    upkeep.upsert_orders: upkeep_sql.UPDATED_ORDERS,
    upkeep.refresh_monthly_revenue: upkeep_sql.REFRESHED_MONTHLY_REVENUE,
    upkeep.merge_customer_rfm: upkeep_sql.CHANGED_PURCHASE_HISTORIES,
    sales.sales_kpis: sales_sql.SALES_KPIS,
    sales.monthly_revenue: sales_sql.MONTHLY_REVENUE,
    sales.category_revenue: sales_sql.CATEGORY_REVENUE,
    sales.category_sales: sales_sql.CATEGORY_SALES,
    sales.top_categories: sales_sql.TOP_CATEGORIES,
    sales.sales_cube: sales_sql.SALES_CUBE,
    sales.revenue_reconciliation: sales_sql.REVENUE_RECONCILIATION,
    sales.payment_reconciliation: sales_sql.PAYMENT_RECONCILIATION,
    sales.sales_dashboard: sales_sql.SALES_DASHBOARD,
    sales.order_fact_table: sales_sql.ORDER_FACTS,
    customers.customer_rfm: customers_sql.CUSTOMER_RFM,
    customers.validate_rfm: customers_sql.RFM_CHECKS,
    customers.rfm_features: customers_sql.RFM_FEATURES,
    customers.rfm_distribution: customers_sql.RFM_DISTRIBUTION,
    customers.rfm_snapshots: customers_sql.RFM_SNAPSHOTS,
    customers.repeat_purchase_cohorts: customers_sql.REPEAT_PURCHASE_COHORTS,
    cross_selling.bought_together: cross_selling_sql.PRODUCT_PAIRS,
    cross_selling.product_recommendations: cross_selling_sql.RECOMMENDED_PRODUCTS,
    order_streams.stream_order_status: final_tables_sql.CURRENT_ORDER_STATUS,
    order_streams.stream_order_quality: final_tables_sql.DAILY_ORDER_QUALITY,
    order_streams.stream_monthly_revenue: final_tables_sql.MONTHLY_TOTALS,
    order_streams.stream_customer_rfm: final_tables_sql.RFM_WITH_LAST_PURCHASE,
    review_streams.stream_duplicate_reviews: final_tables_sql.DUPLICATE_REVIEW_IDS,
}

# These jobs require all four clusters to be non-empty, so they have no result on empty input.
SEGMENT_JOBS = {
    scoring.score_customers: scoring_sql.SCORED_CUSTOMERS,
    scoring.cluster_quality_scores: scoring_sql.CLUSTER_QUALITY_SCORES,
    scoring.adjusted_rand_index: scoring_sql.ADJUSTED_RAND_INDEX,
    scoring.segment_migration: scoring_sql.SEGMENT_MIGRATION,
    segment_reporting.business_recommendations: segment_reporting_sql.SEGMENT_STRATEGY,
    segment_reporting.segment_business_summary: segment_reporting_sql.BUSINESS_SUMMARY,
    segment_reporting.cluster_profile: segment_reporting_sql.CLUSTER_PROFILE,
    segment_reporting.segment_profile: segment_reporting_sql.SEGMENT_PROFILE,
    segment_reporting.segment_revenue: segment_reporting_sql.SEGMENT_REVENUE,
    segment_reporting.segment_dashboard: segment_reporting_sql.SEGMENT_SCORECARD,
    segment_reporting.executive_summary: segment_reporting_sql.EXECUTIVE_SUMMARY,
    segment_reporting.segment_chart_series: segment_reporting_sql.CHART_SERIES,
    segment_reporting.segment_scatter_sample: segment_reporting_sql.SCATTER_SAMPLE,
    segment_reporting.campaign_targets: segment_reporting_sql.CAMPAIGN_TARGETS,
    segment_reporting.segment_category_revenue: segment_reporting_sql.SEGMENT_CATEGORY_REVENUE,
    segment_reporting.reconcile_segment_profiles: segment_reporting_sql.RECONCILED_PROFILES,
}

ALL_JOBS = TABLE_JOBS | SEGMENT_JOBS


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def messy_data(tmp_path_factory):
    return write_parquet(tmp_path_factory.mktemp("messy"), generate_messy_shop())


@pytest.fixture(scope="module")
def no_data(tmp_path_factory):
    return write_parquet(tmp_path_factory.mktemp("empty"), {})


@parametrize_jobs(ALL_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_data, job):
    assert_matches_sql(job(spark, sample_data), sample_data, ALL_JOBS[job])


@parametrize_jobs(ALL_JOBS)
def test_matches_sql_on_messy_tables_with_large_table_plans(
    spark, messy_data, as_if_large, job
):
    assert_matches_sql(job(spark, messy_data), messy_data, ALL_JOBS[job])


@parametrize_jobs(TABLE_JOBS)
def test_matches_sql_on_empty_tables(spark, no_data, job):
    assert_matches_sql(job(spark, no_data), no_data, TABLE_JOBS[job])
