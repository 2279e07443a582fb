"""Event-path jobs over the sale topic table ``sale_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewise.operators import event_reports as R
from salewise.operators import events as E
from salewise.sources.scratch import stage
from salewise.sources.tables import sale_messages


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return E.priced_events(sale_messages(spark, root))


def event_decode(spark: SparkSession, root: str) -> DataFrame:
    return E.decode(sale_messages(spark, root))


def price_cast(spark: SparkSession, root: str) -> DataFrame:
    return _priced(spark, root).select("offset", "sale_price", "cost_price")


def line_profit(spark: SparkSession, root: str) -> DataFrame:
    return E.line_profit(_priced(spark, root))


def event_validate(spark: SparkSession, root: str) -> DataFrame:
    """Judge every message; rejected ones are written, whole, to a quarantine folder below the
    session's checkpoint folder."""
    judged = stage(E.verdicts(sale_messages(spark, root)), "verdicts")
    stage(E.quarantined(judged), "quarantine")
    return judged.select("offset", F.col("reason").isNull().alias("accepted"), "reason")


def entity_project(spark: SparkSession, root: str) -> DataFrame:
    return E.entity_project(E.accepted_events(sale_messages(spark, root)))


def total_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.total_sales_summary(_priced(spark, root))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_category(_priced(spark, root))


def sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_state(_priced(spark, root))


def sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_city(_priced(spark, root))


def customer_insights(spark: SparkSession, root: str) -> DataFrame:
    return R.customer_insights(_priced(spark, root))


def credit_card_usage(spark: SparkSession, root: str) -> DataFrame:
    return R.credit_card_usage(_priced(spark, root))
