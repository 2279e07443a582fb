"""Jobs of the warehouse loader: what one load of the sale topic adds to the warehouse.

These jobs compute a load's new rows from ``sale_messages`` and the stored ``wh_`` tables
without writing anything; ``salewise.sources.warehouse`` persists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewise.operators import events as E
from salewise.operators import normalise as NM
from salewise.operators import warehouse_reports as W
from salewise.plans.warehouse_path import stored_warehouse
from salewise.sources.scratch import stage
from salewise.sources.tables import sale_messages


def _load(spark: SparkSession, root: str) -> NM.Load:
    wh = stored_warehouse(spark, root)
    accepted = E.accepted_events(sale_messages(spark, root))
    return NM.Load(accepted, wh, stage=stage)


def natural_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    wh = stored_warehouse(spark, root)
    return NM.natural_key_lookup(E.accepted_events(sale_messages(spark, root)), wh)


def dim_categories(spark: SparkSession, root: str) -> DataFrame:
    return NM.category_rows(_load(spark, root).categories)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return NM.product_rows(_load(spark, root).products)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return NM.customer_rows(_load(spark, root).customers)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root).facts


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Id range each table receives: dense, after the current largest id."""
    load = _load(spark, root)
    wh, new = load.wh, load.members()
    parts = []
    for table, old, added, id_col in [
        ("categories", wh.categories, new.categories, "category_id"),
        ("products", wh.products, new.products, "product_id"),
        ("customers", wh.customers, new.customers, "customer_id"),
        ("sales", wh.sales, new.facts, "sale_id"),
    ]:
        base = old.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("max_existing_id"))
        n = added.agg(F.count(F.lit(1)).alias("new_rows"))
        parts.append(
            base.crossJoin(n).select(
                F.lit(table).alias("table"),
                "max_existing_id",
                "new_rows",
                F.when(F.col("new_rows") > 0, F.col("max_existing_id") + 1).alias("first_id"),
                F.when(F.col("new_rows") > 0, F.col("max_existing_id") + F.col("new_rows")).alias("last_id"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def updated_warehouse(wh: W.WarehouseFrames, new: NM.NewMembers) -> W.WarehouseFrames:
    """The warehouse as it reads after appending a load's rows (old rows unchanged)."""
    rows = NM.as_table_rows(new)
    return W.WarehouseFrames(
        wh.categories.unionByName(rows["categories"]),
        wh.products.unionByName(rows["products"]),
        wh.customers.unionByName(rows["customers"]),
        wh.sales.unionByName(rows["sales"]),
    )


def post_load_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    load = _load(spark, root)
    return W.wh_sales_by_category(updated_warehouse(load.wh, load.members()))
