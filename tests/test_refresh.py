"""Dashboard refreshes, the whole refresh chain, and customer versions across offset ranges."""

import json

from pyspark.sql import functions as F
from salewise.operators import events as E
from salewise.operators.customer_versions import customer_history
from salewise.plans import files, reports
from salewise.plans.warehouse_path import stored_warehouse
from salewise.sources.tables import read_table, report_messages, sale_messages


def test_dashboard_refresh_equals_a_full_one(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    messages, wh, first, second = report_messages(spark, root), stored_warehouse(spark, root), scratch("one"), scratch("two")
    middle = messages.agg(F.max("offset") / 2).first()[0]
    reports.refresh_event_dashboard(messages.where(F.col("offset") <= middle), wh, first)
    got = reports.refresh_event_dashboard(messages, wh, second, previous=first)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, reports.report_latest(spark, root).collect()))
    assert spark.read.parquet(f"{second}/table_counts").first().sales_count == wh.sales.count()


def test_refresh_chain_counts_old_and_new_sales(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    total = files.sales_refresh_job(spark, root).where("report = 'wh_totals'").first().total_sales
    accepted = files.sale_file_check(spark, root).agg(F.sum("accepted")).first()[0]
    assert accepted and total == read_table(spark, root, "wh_sales").count() + accepted


def test_customer_versions_do_not_depend_on_the_ranges(spark, data_dir):
    accepted = E.accepted_events(sale_messages(spark, f"{data_dir}/sf0.001"))
    whole, cut = (sorted(map(repr, customer_history(accepted, width).collect())) for width in (1 << 20, 5))
    assert whole == cut
