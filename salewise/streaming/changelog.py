"""A changelog sink for update-mode streaming aggregations.

Update mode emits, per micro-batch, the new values of the groups that changed. The sink
adds each batch to the folder ``_batch=<id>`` and reads back the newest value of every group,
so the equal rows of a retried batch change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangelogSink:
    def __init__(self, spark: SparkSession, path: str, key_cols: list[str]):
        self.spark, self.path, self.key_cols = spark, path.rstrip("/"), key_cols

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.path}/_batch={batch_id}")

    def latest(self) -> DataFrame:
        """The newest row of every group (the row of the highest batch id)."""
        rows = self.spark.read.parquet(self.path)
        values = [c for c in rows.columns if c not in self.key_cols and c != "_batch"]
        newest = F.max_by(F.struct(*values), F.col("_batch"))
        return rows.groupBy(*self.key_cols).agg(newest.alias("_v")).select(
            *self.key_cols, *[F.col(f"_v.{c}").alias(c) for c in values]
        )
