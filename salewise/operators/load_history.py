"""Which warehouse load took which message of a partitioned topic, and what the loads did.

``load_log`` has one row per load: ``load_id``, ``committed_at`` (null if it never completed) and
``end_offsets``, for each partition the offset after the last one that the load covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salewise.functions import numbers as N
from salewise.operators import events as E
from salewise.operators import normalise as NM
from salewise.operators import warehouse_reports as W
from salewise.operators.ordering import exclusive_prefix_sum

RANGE_WIDTH = 1 << 20


def covered_offsets(load_log: DataFrame) -> DataFrame:
    """``load_id, partition, first, end``: the offsets that each committed load was the first to cover."""
    ends = load_log.where("committed_at is not null").select("load_id", F.posexplode("end_offsets").alias("partition", "end"))
    earlier = Window.partitionBy("partition").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    return ends.withColumn("first", F.coalesce(F.max("end").over(earlier), F.lit(0))).where("end > first")


def with_load(messages: DataFrame, load_log: DataFrame) -> DataFrame:
    """Messages that a committed load covers, with its ``load_id``.

    Both sides are cut into ranges of offsets, so the join has many even keys and each message
    meets only the few loads of its range.
    """
    loads = covered_offsets(load_log).withColumn("_range", F.explode(F.sequence(
        F.floor(F.col("first") / RANGE_WIDTH), F.floor((F.col("end") - 1) / RANGE_WIDTH))))
    ranged = messages.withColumn("_range", F.floor(F.col("offset") / RANGE_WIDTH))
    return ranged.join(loads, ["partition", "_range"]).where("offset >= first and offset < end").select(*messages.columns, "load_id")


def loads_history(messages: DataFrame, load_log: DataFrame) -> DataFrame:
    """Messages, facts, rejections and offset ranges of every committed load."""
    judged = E.validate(with_load(messages, load_log), extra=["partition", "load_id"])
    per_partition = judged.groupBy("load_id", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("accepted").alias("accepted"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    per_load = per_partition.groupBy("load_id").agg(
        F.sum("n").alias("n"), F.sum("accepted").alias("accepted"),
        F.sort_array(F.collect_list(F.struct("partition", "first_offset", "last_offset"))).alias("ranges"))
    none = F.array().cast("array<struct<partition: int, first_offset: bigint, last_offset: bigint>>")
    return load_log.where("committed_at is not null").join(per_load, "load_id", "left").select(
        "load_id", "committed_at", F.coalesce("n", F.lit(0)).alias("messages"), F.coalesce("accepted", F.lit(0)).alias("facts"),
        F.coalesce(F.col("n") - F.col("accepted"), F.lit(0)).alias("rejections"), F.coalesce("ranges", none).alias("offset_ranges"))


def in_load_order(loaded: DataFrame) -> DataFrame:
    """Messages numbered by load, then timestamp, partition and offset: ``offset`` becomes that number."""
    minute = F.struct("load_id", F.date_trunc("minute", "timestamp").alias("minute"))
    ordered = exclusive_prefix_sum(loaded.withColumns({"_minute": minute, "_one": F.lit(1)}), "_minute",
                                   ["timestamp", "partition", "offset"], "_one", "_arrival")
    return ordered.select("key", "value", F.col("_arrival").alias("offset"), "load_id")


def customer_lifetime_value(arrived: DataFrame, load: NM.Load) -> DataFrame:
    """Per stored customer: purchases, their value at stored prices, and the loads that added some.

    ``load`` has loaded the messages ``arrived`` (see :func:`in_load_order`) into ``load.wh``. Facts
    are counted per customer, product and load side before any join, so hot keys stay small.
    """
    new = load.facts.join(arrived.select("offset", "load_id"), "offset").select("customer_id", "product_id", "load_id")
    old = W.scan_sales(load.wh.sales).select("customer_id", "product_id", F.lit(None).cast("bigint").alias("load_id"))
    facts = old.unionByName(new).groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("load_id").alias("first_load"), F.max("load_id").alias("last_load"))
    products = load.wh.products.unionByName(NM.product_rows(load.products)).select(
        "product_id", N.price(F.col("product_sale_price")).alias("price"))
    bought = facts.join(products, "product_id", "left").groupBy("customer_id").agg(
        F.sum("n").alias("total_purchases"), F.sum(F.col("price") * F.col("n")).cast("double").alias("total_sales_amount"),
        F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load"))
    customers = load.wh.customers.unionByName(NM.customer_rows(load.customers))
    return customers.join(bought, "customer_id", "left").select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_email",
        F.coalesce("total_purchases", F.lit(0)).alias("total_purchases"), "total_sales_amount", "first_load", "last_load")
