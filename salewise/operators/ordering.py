"""Order-dependent computations over an arrival order without one-task windows.

Every function cuts a numeric ordering column into fixed-width ranges, aggregates each
range (one small row per range), combines those few rows in order, and finishes inside
each range only. No window ever spans the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE_WIDTH = 1 << 20


def _range(col: str, width: int) -> Column:
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       range_width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows with a smaller ``order_col``
    (NULL for the first row). ``order_col`` must be unique."""
    ranged = df.withColumn("_range", _range(order_col, range_width))
    per_range = ranged.groupBy("_range").agg(F.max(value_col).alias("_rmax"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_range", F.max("_rmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(carry, "_range").withColumn(
        out_col, F.greatest(F.col("_carry"), F.max(value_col).over(inside))
    )
    return out.drop("_range", "_carry")


def exclusive_prefix_sum(df: DataFrame, range_col: str, order_cols: list[str], weight_col: str,
                         out_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over all rows before this one in the order
    (``range_col``, *``order_cols``). ``range_col`` is a coarse numeric bucket that is
    monotone in the order (e.g. an hour or day of a timestamp). With ``within``, each group of
    these columns has an order and sums of its own."""
    totals = df.groupBy(*within, range_col).agg(F.sum(weight_col).alias("_rsum"))
    earlier = Window.partitionBy(*within).orderBy(range_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*within, range_col, F.coalesce(F.sum("_rsum").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy(*within, range_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = df.join(carry, [*within, range_col]).withColumn(
        out_col, (F.col("_carry") + F.coalesce(F.sum(weight_col).over(inside), F.lit(0))).cast("bigint")
    )
    return out.drop("_carry")
