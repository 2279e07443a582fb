"""Running results that take back what turns out to be wrong.

The stream's keyed state remembers the first copy of every sale. When a new message shows that something
else should have been counted, there is a correction: the old value with a minus, the new one with a plus. A
``RunningTable`` adds up the corrections of each batch, so a result costs the same to read however
many batches there were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALE_KEY = ["sale_id", "own"]
CUSTOMER_SUMS = ["purchases", "amount", "priced"]


def first_copies(priced: DataFrame, values: list[str]) -> DataFrame:
    """A stream of priced events as the sales whose first copy, that of the lowest offset, came with the batch.

    They have their ``offset`` and ``values``, columns of the events; nothing else is remembered.
    To be written in update mode. ``again`` tells that a copy of a higher offset came in an earlier batch.
    Messages without a sale id are sales of their own.
    """
    now = F.current_timestamp()  # one value for all rows of a batch, also when it is retried
    copy = F.struct("offset", now.alias("came"), *values)
    sales = priced.select("sale_id", F.when(F.col("sale_id").isNull(), F.col("offset")).alias("own"), copy.alias("copy"))
    kept = sales.groupBy(*SALE_KEY).agg(F.min("copy").alias("first"), F.min("copy.came").alias("since"), F.max("copy.came").alias("until"))
    return kept.where(F.col("first.came") == now).select(
        *SALE_KEY, *[F.col(f"first.{c}") for c in ("offset", *values)], ((F.col("since") != now) | (F.col("until") != now)).alias("again"))


class BatchFolder:
    """One table for each batch, in ``<path>/<batch>-<run>/table``; a retried batch writes another that holds the same."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path, self._own = spark, path.rstrip("/"), []

    def _at(self, name: str = ""):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> dict[int, str]:
        """Completed tables by batch."""
        path, files = self._at()
        names = sorted(x.getPath().getName() for x in files.listStatus(path)) if files.exists(path) else []
        return {int(n.split("-")[0]): n for n in names if files.exists(self._at(f"{n}/table/_SUCCESS")[0])}

    def _before(self, batch: int) -> list[str]:
        """Paths of the tables of earlier batches, in order."""
        return [f"{self.path}/{n}/table" for b, n in sorted(self._versions().items()) if b < batch]

    def _new(self, batch: int) -> str:
        return f"{batch:012d}-{uuid.uuid4().hex[:8]}"

    def _keep_two(self, name: str) -> None:
        """Remove tables before the last two, if this object has written them."""
        self._own.append(name)
        while len(self._own) > 2:
            old, files = self._at(self._own.pop(0))
            files.delete(old, True)


def _same_sale() -> Column:
    return F.col("sale_id").eqNullSafe(F.col("_id")) & F.col("own").eqNullSafe(F.col("_own"))


class CountedSales(BatchFolder):
    """The sales that each batch has counted, to look up what a correction takes back."""

    def count(self, first: DataFrame, batch: int) -> tuple[DataFrame, DataFrame | None]:
        """Write a batch of :func:`first_copies`; returns its sales, and the earlier copies that they replace, if any.

        Only a batch with such a copy reads what was counted before.
        """
        path = f"{self.path}/{self._new(batch)}/table"
        first.write.parquet(path)
        new = self.spark.read.schema(first.schema).parquet(path)
        again = new.where("again").select(F.col("sale_id").alias("_id"), F.col("own").alias("_own"))
        if again.isEmpty():
            return new, None
        old = self._first(self.spark.read.schema(first.schema).parquet(*self._before(batch)).join(again, _same_sale(), "left_semi"))
        return new, old

    def _first(self, copies: DataFrame) -> DataFrame:
        values = [c for c in copies.columns if c not in (*SALE_KEY, "offset", "again")]
        return copies.groupBy(*SALE_KEY).agg(F.min(F.struct("offset", *values)).alias("first")).select(*SALE_KEY, "first.*")

    def of_customers(self, emails: DataFrame, batch: int) -> DataFrame:
        """All sales that count after ``batch`` for the customers ``emails``."""
        counted = self.spark.read.parquet(*self._before(batch + 1))
        theirs = counted.join(emails, "email", "left_semi").select(F.col("sale_id").alias("_id"), F.col("own").alias("_own"))
        return self._first(counted.join(theirs, _same_sale(), "left_semi")).join(emails, "email", "left_semi")


class Customers(BatchFolder):
    """Each customer's purchases, all of which count for the state that the newest one names."""

    def steps(self, sales: CountedSales, first: DataFrame, batch: int) -> DataFrame:
        """Count a batch of :func:`first_copies`; returns the steps of the number and spending of each state's customers."""
        new, old = sales.count(first, batch)
        now, before = _customers(new), self._before(batch)
        if old is not None:  # customers who lose a sale are added up anew
            losing = old.where("email is not null").select("email").distinct()
            whole = _customers(sales.of_customers(losing, batch))
            now = now.join(losing, "email", "left_anti").withColumn("anew", F.lit(False)).unionByName(
                losing.join(whole, "email", "left").withColumn("anew", F.lit(True)))
        else:
            now = now.withColumn("anew", F.lit(False))
        values = ["newest", *CUSTOMER_SUMS]
        nothing = F.lit(None).cast(now.select(F.struct(*values)).schema[0].dataType)
        rows = now.select("email", F.struct(*values, "anew").alias("now"), nothing.alias("was"))
        if before:
            kept = self.spark.read.parquet(before[-1]).where("purchases > 0")
            rows = rows.unionByName(kept.select("email", F.lit(None).cast(rows.schema["now"].dataType).alias("now"), F.struct(*values).alias("was")))
        both = rows.groupBy("email").agg(F.max("now").alias("now"), F.max("was").alias("was"))
        anew = F.coalesce(F.col("now.anew"), F.lit(False))

        def total(c: str) -> Column:
            added = F.coalesce(F.col(f"now.{c}"), F.lit(0))
            return F.when(anew, added).otherwise(added + F.coalesce(F.col(f"was.{c}"), F.lit(0))).cast(now.schema[c].dataType).alias(c)

        newest = F.when(anew, F.col("now.newest")).otherwise(F.greatest("now.newest", "was.newest"))
        name = self._new(batch)
        both.select("email", newest.alias("newest"), *[total(c) for c in CUSTOMER_SUMS], F.col("now").isNotNull().alias("moved"), "was").write.parquet(
            f"{self.path}/{name}/table")
        self._keep_two(name)
        moved = self.spark.read.parquet(f"{self.path}/{name}/table").where("moved")
        after = moved.where("purchases > 0").select("newest.state", F.lit(1).cast("long").alias("customers"), *CUSTOMER_SUMS)
        return after.unionByName(moved.where("was is not null").select(
            "was.newest.state", F.lit(-1).cast("long").alias("customers"), *[(-F.col(f"was.{c}")).alias(c) for c in CUSTOMER_SUMS]))


def _customers(sales: DataFrame) -> DataFrame:
    return sales.where("email is not null").groupBy("email").agg(
        F.max(F.struct("offset", "state")).alias("newest"), F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("sale_price"), F.lit(0)).cast("decimal(38,2)").alias("amount"), F.count("sale_price").alias("priced"))


class RunningTable(BatchFolder):
    """Sums per key that each batch brings up to date, in ``<path>/<batch>-<run>/``.

    ``table`` has all rows after the batch, ``changes`` those that it changed. A retried batch starts from
    the same earlier one, so it changes nothing. Versions before the last two are removed, if this
    object has written them.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], kept: str = "true") -> None:
        super().__init__(spark, path)
        self.keys, self.kept = keys, kept

    def write_batch(self, steps: DataFrame, batch: int) -> None:
        """Add ``steps``: the key columns and any number of columns to sum."""
        spark, sums = steps.sparkSession, [c for c in steps.columns if c not in self.keys]
        before, name = self._before(batch), self._new(batch)

        def summed(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*self.keys).agg(*[F.sum(c).cast(steps.schema[c].dataType).alias(c) for c in sums])

        summed(steps).where(" or ".join(f"{c} <> 0" for c in sums)).write.parquet(f"{self.path}/{name}/steps")
        moved = spark.read.parquet(f"{self.path}/{name}/steps")
        rows = moved.withColumn("moved", F.lit(1))
        if before:
            rows = rows.unionByName(spark.read.parquet(before[-1]).withColumn("moved", F.lit(0)))
        after = rows.groupBy(*self.keys).agg(*[F.sum(c).cast(steps.schema[c].dataType).alias(c) for c in sums], F.max("moved").alias("moved"))
        after.where("moved = 1").drop("moved").write.parquet(f"{self.path}/{name}/changes")
        after.where(self.kept).drop("moved").write.parquet(f"{self.path}/{name}/table")
        self._keep_two(name)

    def latest(self) -> DataFrame:
        versions = self._versions()
        return self.spark.read.parquet(f"{self.path}/{versions[max(versions)]}/table")
