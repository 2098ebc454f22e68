"""Reports and checks computed from a snapshot folder of raw Parquet tables.

Each ``*_job(spark, folder)`` reads only the raw tables it needs and returns
the report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import dependencies, integrity, quality, totals
from tradelake.plans import allocation, estimates, insights, marts, quarantine, reports, review_risk, segments
from tradelake.session import fresh_folder
from tradelake.plans.price_history import previous_sale_price
from tradelake.sources.snapshot import SNAPSHOT_FILES, coerce_numeric, read_table, read_tables

REVIEW_SCORE_BOUNDS = (0, 5)
#: Orders bought from here on are scored for review risk by what was known before.
RISK_CUTOFF = dt.datetime(2023, 7, 1)


def _all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven raw tables keyed by the names they carry in the snapshot folder."""
    return {SNAPSHOT_FILES[t]: read_table(spark, folder, t) for t in SNAPSHOT_FILES}


def delivery_delay_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_delay_by_state(*read_tables(spark, folder, "orders", "customers"))


def seller_late_delivery_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_late_delivery_rate(*read_tables(spark, folder, "order_items", "orders"))


def order_fulfillment_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_fulfillment_times(read_table(spark, folder, "orders"))


def repeat_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_customers(*read_tables(spark, folder, "customers", "orders"))


def customer_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohort_retention(*read_tables(spark, folder, "customers", "orders"))


def order_status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_status_counts(read_table(spark, folder, "orders"))


def orphan_report_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = {t: read_table(spark, folder, t) for t in SNAPSHOT_FILES}
    return integrity.orphan_report(tables, display_names=SNAPSHOT_FILES)


def duplicate_rows_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.duplicate_rows_report(_all_raw(spark, folder))


def column_dependencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return dependencies.column_dependencies(_all_raw(spark, folder))


def review_score_by_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.review_score_by_delivery(*read_tables(spark, folder, "order_reviews", "orders"))


def freight_by_customer_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.freight_by_customer_state(*read_tables(spark, folder, "order_items", "orders", "customers"))


def seller_monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_monthly_revenue(*read_tables(spark, folder, "order_items", "orders"))


def monthly_gmv_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_gmv(*read_tables(spark, folder, "orders", "order_items", "order_payments"))


def category_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_sales(*read_tables(spark, folder, "order_items", "products"))


def payment_type_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_type_summary(read_table(spark, folder, "order_payments"))


def payment_allocation_job(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.payment_allocation(*read_tables(spark, folder, "order_payments", "order_items"))


def order_payment_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_payment_reconciliation(*read_tables(spark, folder, "order_items", "order_payments"))


def top_sellers_by_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_sellers_by_revenue(*read_tables(spark, folder, "order_items", "orders"))


def top_products_per_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_category(*read_tables(spark, folder, "order_items", "products"))


def seller_customer_state_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_customer_state_flows(
        *read_tables(spark, folder, "order_items", "sellers", "orders", "customers")
    )


def daily_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_orders(*read_tables(spark, folder, "orders", "customers", "order_items"))


def seller_activity_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_activity_by_state(*read_tables(spark, folder, "sellers", "order_items"))


def canceled_orders_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.canceled_orders_histogram(*read_tables(spark, folder, "sellers", "order_items", "orders"))


def order_seller_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return totals.order_seller_totals(read_table(spark, folder, "order_items"))


def seller_category_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return totals.seller_category_rank(*read_tables(spark, folder, "order_items", "products"))


def seller_top_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return totals.seller_top_category(*read_tables(spark, folder, "order_items", "products"))


def expect_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every column of the order headers."""
    return quality.expect_not_null(read_table(spark, folder, "orders"))


def expect_max_between_job(spark: SparkSession, folder: str) -> DataFrame:
    """The highest review score must lie between 0 and 5."""
    return quality.expect_max_between(read_table(spark, folder, "order_reviews"), "review_score", *REVIEW_SCORE_BOUNDS)


def expect_values_between_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every review score must lie between 0 and 5."""
    return quality.expect_values_between(
        read_table(spark, folder, "order_reviews"), "review_score", *REVIEW_SCORE_BOUNDS
    )


def validate_sellers_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """The publishing checks of the seller scorecard built from the snapshot."""
    sellers, items, orders, reviews, products = read_tables(
        spark, folder, "sellers", "order_items", "orders", "order_reviews", "products"
    )
    return quality.validate_sellers_performance(marts.sellers_performance(sellers, items, orders, reviews, products))


def profile_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_columns(_all_raw(spark, folder))


def table_preview(df: DataFrame, keys: list[str], n: int = 1000) -> DataFrame:
    """The first ``n`` rows in key order: each task keeps its best ``n``, then they are merged."""
    return df.orderBy(*keys).limit(n)


def table_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1000 order lines by (order_id, order_item_id)."""
    return table_preview(read_table(spark, folder, "order_items"), ["order_id", "order_item_id"], 1000)


def approx_distinct_buyers_per_seller_job(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_buyers_per_seller(
        *read_tables(spark, folder, "order_items", "orders", "customers")
    )


def approx_delivery_days_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_delivery_days_quantiles(*read_tables(spark, folder, "orders", "customers"))


def approx_price_percentiles_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_price_percentiles_by_category(*read_tables(spark, folder, "order_items", "products"))


def approx_top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_top_products(read_table(spark, folder, "order_items"))


def customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return segments.customer_segments(
        *read_tables(spark, folder, "customers", "orders", "order_items", "order_reviews")
    )


def seller_review_score_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_review_score_trend(*read_tables(spark, folder, "order_items", "orders", "order_reviews"))


def category_monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_monthly_revenue(*read_tables(spark, folder, "order_items", "orders", "products"))


def payment_installment_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_installment_profile(read_table(spark, folder, "order_payments"))


def top_seller_per_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_seller_per_state(*read_tables(spark, folder, "order_items", "orders", "sellers"))


def coerce_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw product measures parsed as numbers, unreadable text left null."""
    return coerce_numeric(read_table(spark, folder, "products"))


def late_delivery_by_seller_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.late_delivery_by_seller_state(*read_tables(spark, folder, "order_items", "orders", "sellers", "customers"))


def seller_payment_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.seller_payment_mix(*read_tables(spark, folder, "order_items", "order_payments"))


def open_orders_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.open_orders_per_day(read_table(spark, folder, "orders"))


def sales_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.sales_cube(*read_tables(spark, folder, "order_items", "orders", "customers", "products"))


def complaint_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.complaint_terms(read_table(spark, folder, "order_reviews"))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.products_bought_together(read_table(spark, folder, "order_items"))


def city_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    return insights.city_directory(*read_tables(spark, folder, "customers", "sellers"))


def previous_sale_price_job(spark: SparkSession, folder: str) -> DataFrame:
    return previous_sale_price(*read_tables(spark, folder, "order_items", "orders"))


def quarantine_invalid_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw tables into trusted and quarantined rows in a new folder, and list the quarantined ones."""
    tables = {t: read_table(spark, folder, t) for t in SNAPSHOT_FILES}
    split = quarantine.split_tables(tables, fresh_folder(spark, "checked"))
    return quarantine.quarantine_report({t: bad for t, (_, bad) in split.items()}, SNAPSHOT_FILES)


def low_review_risk_job(spark: SparkSession, folder: str, cutoff: dt.datetime = RISK_CUTOFF) -> DataFrame:
    return review_risk.low_review_risk(*read_tables(spark, folder, "orders", "order_items", "order_reviews"), cutoff)
