"""Jobs that watch continuous loading and the running reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewise.functions import numbers as N
from salewise.operators import events as E
from salewise.operators import load_history as H
from salewise.operators import normalise as NM
from salewise.plans.warehouse_path import stored_warehouse
from salewise.schemas import REPORT_NAMES
from salewise.sources.scratch import stage
from salewise.sources.tables import read_table, report_messages, sale_messages


def report_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far the newest message of each report topic trails the newest sale message."""
    newest = report_messages(spark, root).groupBy("topic").agg(F.max("timestamp").alias("newest_report"))
    sale = sale_messages(spark, root).agg(F.max("timestamp").alias("newest_sale"))
    both = spark.createDataFrame([(t,) for t in REPORT_NAMES], "topic string").join(newest, "topic", "left").crossJoin(sale)
    behind = N.epoch_micros("newest_sale", both.schema["newest_sale"].dataType) - N.epoch_micros(
        "newest_report", both.schema["newest_report"].dataType)
    return both.withColumn("lag_seconds", F.floor(behind / 1_000_000))


def loads_history(spark: SparkSession, root: str) -> DataFrame:
    """What every committed load of ``load_log`` did with ``sale_messages_partitioned``."""
    return H.loads_history(read_table(spark, root, "sale_messages_partitioned"), read_table(spark, root, "load_log"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Value of every customer after all committed loads of ``sale_messages_partitioned``."""
    loaded = H.with_load(read_table(spark, root, "sale_messages_partitioned"), read_table(spark, root, "load_log"))
    arrived = stage(H.in_load_order(loaded), "arrived")
    return H.customer_lifetime_value(arrived, NM.Load(E.accepted_events(arrived), stored_warehouse(spark, root), stage=stage))
