"""What running reports have saved in their checkpoints, read from there without starting them.

A report goes on from these totals after a restart. Comparing them with a batch report over the same
messages tells whether a checkpoint can be trusted before a stream continues from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewise.operators import event_reports as R
from salewise.schemas import REPORT_COLUMNS, REPORT_KEYS, REPORT_NAMES

MEASURES = {name: [c for c, _ in REPORT_COLUMNS[name] if c != REPORT_KEYS[name]] for name in REPORT_NAMES}
#: A mean is saved as the number of values and their sum.
MEASURES["customer_insights"] = ["number_of_purchases", "priced", "amount"]


def saved_report(spark: SparkSession, checkpoint_root: str, report: str) -> DataFrame:
    """The groups of one report with their totals after the last completed batch, as the report itself gives them.

    Reads the state of the report's aggregation with Spark's state data source. A sum is saved with a flag
    that tells whether it has had a value yet; without one, the total is null.
    """
    state = spark.read.format("statestore").load(f"{checkpoint_root.rstrip('/')}/{report}")
    fields = state.schema["value"].dataType.fields
    # Sums share their names in the state, so they are told apart by place.
    places = T.StructType([T.StructField(f"at{i}", f.dataType) for i, f in enumerate(fields)])
    values = []
    for i, f in enumerate(fields):
        if f.name == "sum":
            values.append(F.when(~F.col(f"at{i + 1}"), F.col(f"at{i}").cast("double")))
        elif f.name == "count":
            values.append(F.col(f"at{i}"))
    key = REPORT_KEYS[report]
    rows = state.select(*([f"key.{key}"] if key else []), F.col("value").cast(places).alias("value")).select("*", "value.*")
    rows = rows.select(*([key] if key else []), *[v.alias(name) for v, name in zip(values, MEASURES[report], strict=True)])
    if report == "customer_insights":
        mean = F.when(F.col("priced") > 0, F.col("amount") / F.col("priced"))
        rows = rows.select(key, "number_of_purchases", mean.alias("average_purchase_amount"))
    return rows


def saved_reports(spark: SparkSession, checkpoint_root: str) -> DataFrame:
    """The saved totals of all six reports in the long layout."""
    return reduce(DataFrame.unionByName, [R.to_long(name, saved_report(spark, checkpoint_root, name)) for name in REPORT_NAMES])


def compare_saved(saved: DataFrame, expected: DataFrame) -> DataFrame:
    """Per report, how many groups are saved and expected, and how many of them are missing, surplus or have other totals.

    Both sides are in the long layout.
    """
    measures = F.struct(*[c for c in expected.columns if c not in ("report", "group_key")])
    sides = [df.select("report", "group_key", F.when(F.lit(i == 0), measures).alias("saved"), F.when(F.lit(i == 1), measures).alias("expected"))
             for i, df in enumerate((saved, expected))]
    groups = sides[0].unionByName(sides[1]).groupBy("report", "group_key").agg(F.max("saved").alias("saved"), F.max("expected").alias("expected"))
    return groups.groupBy("report").agg(
        F.count("saved").alias("saved_groups"), F.count("expected").alias("expected_groups"),
        F.count_if(~F.col("saved").eqNullSafe(F.col("expected"))).alias("differing_groups"))
