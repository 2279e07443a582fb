"""Jobs that write: loads into a new Parquet warehouse that starts with the stored tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewise.operators import events as E
from salewise.operators import warehouse_reports as W
from salewise.operators.customer_merge import merge_report, merged_warehouse, same_person
from salewise.operators.load_history import with_load
from salewise.plans.warehouse_path import stored_warehouse
from salewise.schemas import WAREHOUSE_TABLES
from salewise.sources.scratch import new_run_folder, stage
from salewise.sources.report_store import ReportStore
from salewise.sources.tables import read_table, sale_messages
from salewise.sources.warehouse import ParquetWarehouse


def seeded_store(spark: SparkSession, root: str) -> ParquetWarehouse:
    """A new warehouse below the checkpoint folder with the rows of the ``wh_`` tables."""
    store = ParquetWarehouse(spark, new_run_folder(spark, "warehouse"))
    store.import_tables(stored_warehouse(spark, root))
    return store


def _counts(store: ParquetWarehouse, col: str) -> DataFrame:
    snap = store.snapshot()
    parts = [
        getattr(snap, t).agg(F.count(F.lit(1)).alias(col)).select(F.lit(t).alias("table"), col)
        for t in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_create(spark: SparkSession, root: str) -> DataFrame:
    store = seeded_store(spark, root)
    store.create()
    store.create()
    return _counts(store, "rows")


def warehouse_append(spark: SparkSession, root: str) -> DataFrame:
    store = seeded_store(spark, root)
    before = _counts(store, "rows_before").collect()
    report = store.load_messages(sale_messages(spark, root), "batch-1")
    after = _counts(store, "rows_after")
    rows = [(r["table"], r["rows_before"], report.appended.get(r["table"], 0)) for r in before]
    b = spark.createDataFrame(rows, "table string, rows_before bigint, rows_appended bigint")
    return b.join(after, "table")


def warehouse_batch_load(spark: SparkSession, root: str) -> DataFrame:
    store = seeded_store(spark, root)
    store.load_messages(sale_messages(spark, root), "batch-1")
    return store.loaded_facts().drop("partition")


def customer_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the messages, then merge customers that are the same person into a new warehouse.

    The list of merged ids is kept beside the new warehouse's tables, in ``merged_customers``.
    """
    store = seeded_store(spark, root)
    store.load_messages(sale_messages(spark, root), "batch-1")
    before = store.snapshot()
    same = stage(same_person(before.customers), "same-person")
    merged = ParquetWarehouse(spark, new_run_folder(spark, "merged-warehouse"))
    merged.import_tables(merged_warehouse(before, same))
    same.where("customer_id <> kept_id").write.parquet(f"{merged.root}/merged_customers")
    return merge_report(before, same)


RELAXED = {"missing_field", "too_long"}


def quarantine_reload_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the messages, then load the rejected ones that only lack a field or have a long one."""
    store = seeded_store(spark, root)
    store.load_messages(sale_messages(spark, root), "batch-1")
    rejected = stage(store.quarantine().select("partition", "offset", "reason"), "rejected")
    store.reload_quarantine("reload-1", RELAXED)
    return rejected.join(store.loaded_facts(), ["partition", "offset"], "left").select(
        "offset", "reason", "sale_id", "customer_id", "product_id")


def load_partitions(messages: DataFrame, store: ParquetWarehouse, load_id: str) -> None:
    """Load a topic with one loader for each of its partitions, all at the same time.

    Each judges its messages on its own; the store gives them ids in turn. Called again with the same
    ``load_id``, it goes on with the partitions that were not loaded.
    """
    partitions = [r[0] for r in messages.select("partition").distinct().collect()]

    def load(partition: int) -> None:
        store.load_messages(messages.where(F.col("partition") == partition), f"{load_id}-{partition}")

    with ThreadPoolExecutor(max(1, len(partitions))) as pool:
        for done in [pool.submit(inheritable_thread_target(messages.sparkSession)(load), p) for p in partitions]:
            done.result()


def parallel_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all partitions of a topic at once into a warehouse that starts with the stored tables."""
    messages, store = read_table(spark, root, "sale_messages_partitioned"), seeded_store(spark, root)
    load_partitions(messages, store, "topic")
    names = E.accepted_events(messages, ["partition"]).select("partition", "offset", "first_name", "last_name", "email", "product_name")
    return names.join(store.loaded_facts(), ["partition", "offset"]).select(
        *names.columns, "sale_id", "customer_id", "product_id")


def _load_all(spark: SparkSession, root: str, store: ParquetWarehouse, apart: bool) -> None:
    """Make every completed load of ``load_log``, if asked each in files of its own."""
    log = read_table(spark, root, "load_log")
    load_ids = [str(r.load_id) for r in log.where("committed_at is not null").select("load_id").orderBy("load_id").collect()]
    store.load_backlog(with_load(read_table(spark, root, "sale_messages_partitioned"), log), load_ids, apart)


def _load_ids(store: ParquetWarehouse) -> DataFrame:
    return store.commits().select(F.col("number").alias("load"), F.col("load_id").try_cast("bigint").alias("load_id"))


def warehouse_compaction_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge what many loads have written, and read the facts with the load that added each."""
    store = seeded_store(spark, root)
    _load_all(spark, root, store, apart=True)
    store.remove_pieces(store.merge_pieces())
    facts = store.snapshot(with_loads=True).sales
    return W.scan_sales(facts, "load").join(_load_ids(store), "load").select("sale_id", "customer_id", "product_id", "load_id")


def warehouse_reports_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Store the reports of the stored tables, and bring them up to date with all loads: what each load changed."""
    store = seeded_store(spark, root)
    reports = ReportStore(store, new_run_folder(spark, "report-store"))
    reports.refresh()
    _load_all(spark, root, store, apart=False)
    reports.refresh()  # reads the facts of the loads and the stored counts
    return reports.changes().join(_load_ids(store).where("load_id is not null"), "load").select(
        "load_id", "report", "group_key", "total_sales", "total_cost_price", "total_profit")
