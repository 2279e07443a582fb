"""Versions of each customer's job, card and address over the sale topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salewise.operators.normalise import CUSTOMER_EVENT_KEY
from salewise.operators.quality import first_copy_per_sale

ATTRIBUTES = ["job_title", "credit_card_number", "credit_card_expiration_date", "credit_card_company",
              "zipcode", "state", "city", "street"]
RANGE_WIDTH = 1 << 20


def customer_history(accepted: DataFrame, range_width: int = RANGE_WIDTH) -> DataFrame:
    """One row per version: a run of a customer's successive events with equal attributes.

    Events without a full name and e-mail are left out, and of a sale's messages the first counts.
    Windows cover one customer in one range of offsets; what a range starts with, the last attributes
    and the number of versions before it, comes from one small row per range. So a customer with very
    many events is not one task's work.
    """
    named = accepted.dropna(subset=CUSTOMER_EVENT_KEY)
    events = first_copy_per_sale(named, ["offset", *CUSTOMER_EVENT_KEY, *ATTRIBUTES]).select(
        "offset", *CUSTOMER_EVENT_KEY, F.struct(*ATTRIBUTES).alias("now"), F.floor(F.col("offset") / range_width).alias("_range"))
    inside = Window.partitionBy(*CUSTOMER_EVENT_KEY, "_range").orderBy("offset")
    # A range's own first event counts as a change here; whether it is one depends on the range before.
    runs = events.withColumn("changed", (~F.col("now").eqNullSafe(F.lag("now").over(inside))).cast("long"))
    runs = runs.withColumn("run", F.sum("changed").over(inside)).groupBy(*CUSTOMER_EVENT_KEY, "_range", "run").agg(
        F.first("now").alias("now"), F.count(F.lit(1)).alias("events"), F.min("offset").alias("first_offset"))

    ranges = Window.partitionBy(*CUSTOMER_EVENT_KEY).orderBy("_range")
    starts = runs.groupBy(*CUSTOMER_EVENT_KEY, "_range").agg(
        F.max("run").alias("runs"), F.min_by("now", "run").alias("opens"), F.max_by("now", "run").alias("closes"))
    goes_on = F.col("opens").eqNullSafe(F.lag("closes").over(ranges)).cast("long")
    starts = starts.withColumn("goes_on", goes_on).withColumn(
        "before", F.sum(F.col("runs") - F.col("goes_on")).over(ranges) - F.col("runs"))
    versions = runs.join(starts.select(*CUSTOMER_EVENT_KEY, "_range", "before"), [*CUSTOMER_EVENT_KEY, "_range"]).groupBy(
        *CUSTOMER_EVENT_KEY, (F.col("before") + F.col("run")).alias("version")).agg(
        F.first("now").alias("now"), F.sum("events").alias("events"), F.min("first_offset").alias("first_offset"))
    following = F.lead("first_offset").over(Window.partitionBy(*CUSTOMER_EVENT_KEY).orderBy("version"))
    return versions.select(*CUSTOMER_EVENT_KEY, "version", "now.*", "events", "first_offset", following.alias("next_offset"))
