"""Warehouse reports that are kept up to date while loads arrive."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewise.operators import report_upkeep as U
from salewise.sources.scratch import at_once
from salewise.sources.warehouse import ParquetWarehouse


class ReportStore:
    """The stored figures of a warehouse's reports, and what each load has changed in them.

    ``<folder>/<number>-<run>/`` is one refresh, up to load ``number``: ``counts`` has the number of
    facts per product and customer, ``reports`` all figures, ``changes`` those that are new. A refresh
    counts once it is listed in ``<folder>/done``, so one that stops half-way is made again.
    """

    def __init__(self, store: ParquetWarehouse, folder: str) -> None:
        self.store, self.spark, self.folder = store, store.spark, folder.rstrip("/")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _refreshes(self) -> dict[int, str]:
        """Completed refreshes by the number of their last load. If two ran at once, they hold the same."""
        path, files = self._path("done")
        names = sorted((x.getPath().getName() for x in files.listStatus(path)), reverse=True) if files.exists(path) else []
        return dict(sorted((int(n.split("-")[0]), n) for n in names))

    def refresh(self) -> bool:
        """Bring the reports up to date with all loads since the last refresh; False if there are none.

        Reads the facts of these loads and the stored counts, never older facts.
        """
        done, last = self._refreshes(), self.store.last_number()
        before = max(done, default=0)
        if last <= before:
            return False
        warehouse = self.store.snapshot(with_loads=True)
        counts = U.counts_per_load(self.store.facts_after(before)).where(F.col("load") <= last)
        if done:
            counts = counts.unionByName(self.spark.read.parquet(f"{self.folder}/{done[before]}/counts").withColumn("load", F.lit(before)))
        name = f"{last}-{uuid.uuid4().hex[:8]}"
        steps = U.report_steps(counts, warehouse, before).where(F.col("load") <= last)
        steps.write.parquet(f"{self.folder}/{name}/steps")
        steps = self.spark.read.parquet(f"{self.folder}/{name}/steps")
        tables = {"changes": U.changed_figures(steps, before), "reports": U.figures(steps),
                  "counts": counts.groupBy("kind", "id").agg(F.sum("facts").alias("facts"))}
        at_once(self.spark, *[partial(df.write.parquet, f"{self.folder}/{name}/{table}") for table, df in tables.items()])
        mark, files = self._path(f"done/{name}")
        files.create(mark).close()
        return True

    def reports(self) -> DataFrame:
        """All current figures: ``report, group_key, total_sales, total_cost_price, total_profit``."""
        done = self._refreshes()
        return self.spark.read.parquet(f"{self.folder}/{done[max(done)]}/reports")

    def changes(self) -> DataFrame:
        """The figures that each load changed, as they were after it, with the load's number."""
        return self.spark.read.parquet(*[f"{self.folder}/{name}/changes" for name in self._refreshes().values()])
