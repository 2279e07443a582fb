"""Jobs over exported sale files (table ``sale_files``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewise.operators import warehouse_reports as W
from salewise.plans.warehouse_path import stored_warehouse
from salewise.schemas import SALE_TOPIC
from salewise.sources import files as FL
from salewise.sources.scratch import new_run_folder, stage
from salewise.sources.tables import sale_files
from salewise.sources.topics import FileTopics
from salewise.sources.warehouse import ParquetWarehouse

log = logging.getLogger(__name__)


def json_array_scan(spark: SparkSession, root: str) -> DataFrame:
    return FL.json_array_scan(sale_files(spark, root))


def exported_sales(spark: SparkSession, path: str) -> DataFrame:
    """Typed sale rows of the JSON array files under ``path``, where one file may be larger than a task can hold."""
    return FL.typed_rows(FL.split_array_elements(spark, path))


def sale_file_check(spark: SparkSession, root: str) -> DataFrame:
    return FL.sale_file_check(sale_files(spark, root))


def publish_event_rows(files: DataFrame, topics) -> DataFrame:
    """Publish the typed sale rows of exported files to the sale topic, in order of file
    modification time, path and array position. Returns the published messages."""
    typed = FL.event_messages(FL.json_array_scan(files))
    messages = stage(FL.with_element_starts(typed, files), "publish")
    topics.publish(messages.withColumn("offset", F.lit(topics.end(SALE_TOPIC)) + F.col("_start") + F.col("position")), SALE_TOPIC)
    return messages.select("path", "position", "key", "value")


def event_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the typed rows of ``sale_files`` to a new file-backed sale topic."""
    return publish_event_rows(sale_files(spark, root), FileTopics(spark, new_run_folder(spark, "topics")))


def replay_files(files: DataFrame, topics, warehouse) -> DataFrame:
    """Replay exported files into the sale topic, creating the warehouse tables first.

    Files that are not one JSON array are logged, each with its path, and skipped. Returns the
    published messages (seq, key, value, path, position).
    """
    warehouse.create()
    for bad in FL.bad_files(files).toLocalIterator():
        log.warning("replay: %s is not one JSON array and publishes nothing", bad.path)
    messages = stage(FL.replay_messages(files), "replay")
    topics.publish(messages.withColumn("offset", F.lit(topics.end(SALE_TOPIC)) + F.col("seq")), SALE_TOPIC)
    return messages


def sale_file_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay ``sale_files`` into a new file-backed sale topic and warehouse under the
    session's checkpoint folder."""
    out = new_run_folder(spark, "replay")
    return replay_files(
        sale_files(spark, root), FileTopics(spark, f"{out}/topics"), ParquetWarehouse(spark, f"{out}/warehouse")
    )


def sales_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain once: replay ``sale_files`` into a topic, load the topic into a warehouse that
    starts with the stored tables, and compute the warehouse dashboard from one snapshot after it."""
    out = new_run_folder(spark, "refresh")
    topics, warehouse = FileTopics(spark, f"{out}/topics"), ParquetWarehouse(spark, f"{out}/warehouse")
    warehouse.import_tables(stored_warehouse(spark, root))
    replay_files(sale_files(spark, root), topics, warehouse)
    warehouse.load_messages(topics.read([SALE_TOPIC]), "replay")
    return W.warehouse_dashboard(warehouse.snapshot(), stage)
