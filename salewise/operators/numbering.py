"""Dense surrogate keys in arrival order without a single-task global sort.

A global ``row_number()`` funnels every row through one task. Instead the ordering
column (an arrival position such as the topic offset) is cut into fixed-width ranges:
each range is counted (a grouped count, one row per non-empty range), a running sum over
those few counts gives each range its first id, and rows are numbered inside their range
only. Every step is partitioned; the widest window holds at most ``range_width`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE_WIDTH = 1 << 20


def max_id(table: DataFrame, id_col: str) -> DataFrame:
    """One-row frame ``_base``: the largest id in ``table`` (0 when empty)."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))


def assign_dense_ids(
    rows: DataFrame,
    order_col: str,
    base: DataFrame,
    id_col: str,
    range_width: int = DEFAULT_RANGE_WIDTH,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``id_col`` = base + 1, 2, ... following ascending, unique ``order_col``.

    ``base`` is a one-row frame with column ``_base`` (see ``max_id``). ``counted``, when
    given, is a cheaper frame with exactly the same ``order_col`` values to count ranges
    on (e.g. the staged offsets of events that each yield one row); otherwise ``rows`` is
    read twice, so it should be staged or cheap.
    """
    bucket: Column = F.floor(F.col(order_col) / F.lit(range_width)).cast("bigint")
    ranged = rows.withColumn("_range", bucket)
    source = ranged if counted is None else counted.select(bucket.alias("_range"))
    counts = source.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(order_col)
    numbered = (
        ranged.join(starts, "_range")
        .crossJoin(F.broadcast(base))
        .withColumn(id_col, (F.col("_base") + F.col("_start") + F.row_number().over(within)).cast("bigint"))
    )
    return numbered.drop("_range", "_start", "_base")
