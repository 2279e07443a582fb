"""Jobs over the six report topics (table ``report_messages``) and report encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewise.operators import event_reports as R
from salewise.operators import events as E
from salewise.operators import report_codec as C
from salewise.operators import warehouse_reports as W
from salewise.plans.warehouse_path import stored_warehouse
from salewise.schemas import REPORT_NAMES
from salewise.sources.scratch import new_run_folder, stage
from salewise.sources.tables import report_messages, sale_messages


def scan_reports(messages: DataFrame, starting_offsets: str = "earliest") -> DataFrame:
    """Report records flattened into one list: topic, partition, offset, timestamp, text."""
    if starting_offsets == "latest":
        messages = messages.limit(0)
    return messages.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def report_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_reports(report_messages(spark, root))


def report_decode(spark: SparkSession, root: str) -> DataFrame:
    return C.decode_reports(report_messages(spark, root))


def report_latest(spark: SparkSession, root: str) -> DataFrame:
    return C.latest_reports(C.decode_reports(report_messages(spark, root)))


def report_encode(spark: SparkSession, root: str) -> DataFrame:
    """All six reports, computed in one pass over the messages, as JSON arrays."""
    every = stage(R.all_reports_long(E.priced_events(sale_messages(spark, root))), "reports")
    out = None
    for name in REPORT_NAMES:
        part = C.encode_report(C.from_long(every, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def refresh_event_dashboard(messages: DataFrame, wh: W.WarehouseFrames, folder: str, previous: str | None = None) -> DataFrame:
    """Write one refresh of the event dashboard to the new ``folder`` and return its report rows.

    ``reports`` has the latest rows of all report topics, ``table_counts`` the warehouse's table
    counts. With the folder of a ``previous`` refresh, only messages after its newest row of each
    topic are decoded, and rows that they don't replace are kept.
    """
    spark = messages.sparkSession
    if previous is None:
        latest = C.latest_reports(C.decode_reports(messages))
    else:
        before = spark.read.parquet(f"{previous}/reports")
        seen = before.groupBy("topic").agg(F.max("offset").alias("_seen"))  # a row per report topic
        newer = messages.join(F.broadcast(seen), "topic", "left").where("_seen is null or offset > _seen")
        latest = C.merge_latest(before, C.decode_reports(newer))
    latest.write.parquet(f"{folder}/reports")
    W.wh_table_counts(wh).write.parquet(f"{folder}/table_counts")
    return spark.read.parquet(f"{folder}/reports")


def event_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    """One refresh of the event dashboard below the session's checkpoint folder."""
    return refresh_event_dashboard(report_messages(spark, root), stored_warehouse(spark, root), new_run_folder(spark, "dashboard"))
