"""Other streaming aggregations: hourly windows, and results in which each sale counts once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salewise.functions import numbers as N
from salewise.operators import events as E
from salewise.streaming.changelog import ChangelogSink
from salewise.streaming.control import with_trigger
from salewise.streaming.corrections import CountedSales, Customers, RunningTable, first_copies

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hourly_sales(priced: DataFrame) -> DataFrame:
    """Sales per tumbling one-hour window of the message timestamp. No watermark: window
    state is kept for the life of the stream, so a late message still counts."""
    return priced.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("number_of_sales"),
        N.exact_sum_as_double(F.col("sale_price")).alias("total_sales_amount"),
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "number_of_sales",
        "total_sales_amount",
    )


def start_hourly_sales(messages: DataFrame, sink: ChangelogSink, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    priced = E.priced_events(messages, extra=["timestamp"])
    writer = (
        hourly_sales(priced).writeStream.outputMode("update").queryName("hourly_sales_windows")
        .option("checkpointLocation", checkpoint).foreachBatch(sink.write_batch)
    )
    return with_trigger(writer, trigger).start()


def start_dedup_summary(messages: DataFrame, sink: RunningTable, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Sum up sales, each sale id once: state and sums are kept across batches and restarts."""
    counted = CountedSales(sink.spark, f"{sink.path}-counted")

    def write(first: DataFrame, batch: int) -> None:
        new, old = counted.count(first, batch)
        steps = _sale_steps(new, 1)
        sink.write_batch(steps if old is None else steps.unionByName(_sale_steps(old, -1)), batch)

    return _start(messages, ["sale_price", "cost_price"], write, "stream_dedup_sales_summary", checkpoint, trigger)


def _sale_steps(sales: DataFrame, sign: int) -> DataFrame:
    """What sales add to the summary, or take from it."""
    sale, cost = F.col("sale_price"), F.col("cost_price")
    sums = [x for name, value in (("sale", sale), ("cost", cost), ("profit", N.profit(sale, cost))) for x in (
        (sign * value).cast("decimal(38,2)").alias(name), F.when(value.isNotNull(), sign).otherwise(0).cast("long").alias(f"{name}s"))]
    return sales.select(*sums, F.lit(sign).cast("long").alias("n"))


def start_customers_by_state(messages: DataFrame, sink: RunningTable, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Customers and all their spending by the state that each was last seen in."""
    counted, customers = (CountedSales(sink.spark, f"{sink.path}-counted"), Customers(sink.spark, f"{sink.path}-customers"))

    def write(first: DataFrame, batch: int) -> None:
        sink.write_batch(customers.steps(counted, first, batch), batch)

    return _start(messages, ["email", "state", "sale_price"], write, "stream_customers_by_current_state", checkpoint, trigger)


def _start(messages: DataFrame, values: list[str], write: Callable[[DataFrame, int], None], name: str, checkpoint: str,
           trigger: dict | None) -> StreamingQuery:
    # All sale ids are remembered, on disk rather than in memory; the setting is read when the stream starts.
    messages.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = (first_copies(E.priced_events(messages), values).writeStream.outputMode("update").queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return with_trigger(writer, trigger).start()


def dedup_summary(sink: RunningTable) -> DataFrame:
    """The sales summary over the first copy of every sale."""
    def total(name: str) -> Column:
        return F.when(F.sum(f"{name}s") > 0, F.sum(name)).cast("double")

    return sink.latest().agg(total("sale").alias("total_sales_amount"), total("cost").alias("total_cost_price"),
                             total("profit").alias("total_profit"), F.coalesce(F.sum("n"), F.lit(0)).alias("number_of_sales"))


def customers_by_state(sink: RunningTable) -> DataFrame:
    return sink.latest().select("state", "customers", F.col("purchases").alias("number_of_purchases"),
                                F.when(F.col("priced") > 0, F.col("amount")).cast("double").alias("total_sales_amount"))


def dedup_sink(spark: SparkSession, path: str) -> RunningTable:
    return RunningTable(spark, path, [])


def customers_sink(spark: SparkSession, path: str) -> RunningTable:
    return RunningTable(spark, path, ["state"], kept="customers > 0")


def windows_sink(spark: SparkSession, path: str) -> ChangelogSink:
    return ChangelogSink(spark, path, ["window_start", "window_end"])
