"""Warehouse-path jobs over the stored tables wh_categories, wh_products, wh_customers
and wh_sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salewise.operators import warehouse_reports as W
from salewise.sources.scratch import stage
from salewise.sources.tables import WAREHOUSE_TABLE_FILES, read_table


def stored_warehouse(spark: SparkSession, root: str) -> W.WarehouseFrames:
    """The four stored tables under ``root`` (each read once: one file listing each)."""
    t = {k: read_table(spark, root, v) for k, v in WAREHOUSE_TABLE_FILES.items()}
    return W.WarehouseFrames(t["categories"], t["products"], t["customers"], t["sales"])


def warehouse_scan(spark: SparkSession, root: str) -> DataFrame:
    return W.scan_sales(stored_warehouse(spark, root).sales)


def sales_products_join(spark: SparkSession, root: str) -> DataFrame:
    return W.sales_products_join(stored_warehouse(spark, root))


def sales_categories_join(spark: SparkSession, root: str) -> DataFrame:
    return W.sales_categories_join(stored_warehouse(spark, root))


def sales_customers_join(spark: SparkSession, root: str) -> DataFrame:
    return W.sales_customers_join(stored_warehouse(spark, root))


def wh_totals(spark: SparkSession, root: str) -> DataFrame:
    return W.wh_totals(stored_warehouse(spark, root))


def wh_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return W.wh_sales_by_category(stored_warehouse(spark, root))


def wh_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return W.wh_revenue_by_category(stored_warehouse(spark, root))


def wh_sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    return W.wh_sales_by_state(stored_warehouse(spark, root))


def state_code_lookup(spark: SparkSession, root: str) -> DataFrame:
    return W.state_code_lookup(W.wh_sales_by_state(stored_warehouse(spark, root)))


def wh_sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    return W.wh_sales_by_city(stored_warehouse(spark, root))


def wh_customer_insights(spark: SparkSession, root: str) -> DataFrame:
    return W.wh_customer_insights(stored_warehouse(spark, root))


def wh_card_usage(spark: SparkSession, root: str) -> DataFrame:
    return W.wh_card_usage(stored_warehouse(spark, root))


def wh_card_share(spark: SparkSession, root: str) -> DataFrame:
    return W.wh_card_share(W.wh_card_usage(stored_warehouse(spark, root)))


def wh_table_counts(spark: SparkSession, root: str) -> DataFrame:
    return W.wh_table_counts(stored_warehouse(spark, root))


def warehouse_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return W.warehouse_dashboard(stored_warehouse(spark, root), stage=stage)


def unused_categories(spark: SparkSession, root: str) -> DataFrame:
    return W.unused_categories(stored_warehouse(spark, root))


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    return W.orphan_facts(stored_warehouse(spark, root))


def shared_emails(spark: SparkSession, root: str) -> DataFrame:
    return W.shared_emails(stored_warehouse(spark, root).customers)
