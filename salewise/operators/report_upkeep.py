"""What loads change in the warehouse reports, from counts of facts instead of the facts.

A fact moves a report's figure at its own load, or later, if the product, customer or category that
it names was created by a later load. Steps are such moves, summed per report, group and load;
adding them up in load order gives the figures after every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salewise.functions import numbers as N
from salewise.operators import warehouse_reports as W

CUSTOMER_REPORTS = {"wh_customer_insights": "customer_id", "wh_sales_by_state": "customer_state", "wh_sales_by_city": "customer_city",
                    "wh_card_usage": "customer_cc_company"}
MOVES = ["facts", "sale", "cost"]


def counts_per_load(sales: DataFrame) -> DataFrame:
    """``load, kind, id, facts``: the facts of each load per product and per customer (a null id too)."""
    both = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), N.id_text_to_long(F.col(f"{kind}_id")).alias("id"))
                               for kind in ("product", "customer")]))
    return sales.select("load", both.alias("of")).groupBy("load", "of.kind", "of.id").agg(F.count(F.lit(1)).alias("facts"))


def report_steps(counts: DataFrame, wh: W.WarehouseFrames, before: int) -> DataFrame:
    """``report, group_key, load, facts, sale, cost``: what each load adds. Loads up to ``before`` are one.

    ``wh`` has the four tables with the ``load`` that created each row.
    """
    products = wh.products.select(F.col("product_id").alias("id"), N.price(F.col("product_sale_price")).alias("sale_price"),
                                  N.price(F.col("product_cost_price")).alias("cost_price"),
                                  N.id_text_to_long(F.col("category_id")).alias("category_id"), F.col("load").alias("made"))
    categories = wh.categories.select("category_id", "category_name", F.col("load").alias("category_made"))
    sold = counts.where("kind = 'product'").join(products, "id", "left")
    no_money = [F.lit(None).cast("decimal(38,2)").alias(c) for c in ("sale", "cost")]
    value = [(F.col(f"{c}_price") * F.col("facts")).cast("decimal(38,2)").alias(c) for c in ("sale", "cost")]

    def steps_of(rows: DataFrame, report: str, key, load, facts=F.col("facts"), money=no_money) -> DataFrame:
        return rows.select(F.lit(report).alias("report"), key.cast("string").alias("group_key"), load.alias("load"),
                           facts.cast("bigint").alias("facts"), *money)

    priced, one = sold.where("made is not null"), F.lit(None)
    steps = steps_of(sold, "wh_totals", one, F.col("load"))  # facts without a product count, but have no value
    steps = steps.unionByName(steps_of(priced, "wh_totals", one, F.greatest("load", "made"), F.lit(0), value))
    steps = steps.unionByName(steps_of(priced.join(categories, "category_id"), "wh_sales_by_category", F.col("category_name"),
                                       F.greatest("load", "made", "category_made")))

    bought = counts.where("kind = 'customer'").join(
        wh.customers.select(F.col("customer_id").alias("id"), *list(CUSTOMER_REPORTS.values())[1:], F.col("load").alias("made")), "id")
    groups = F.explode(F.array(*[F.struct(F.lit(r).alias("report"), F.col("id" if c == "customer_id" else c).cast("string").alias("group_key"))
                                 for r, c in CUSTOMER_REPORTS.items()])).alias("of")
    steps = steps.unionByName(bought.select(groups, F.greatest("load", "made").alias("load"), "facts", *no_money).select("of.*", "load", *MOVES))
    return steps.groupBy("report", "group_key", F.greatest("load", F.lit(before)).alias("load")).agg(*[F.sum(c).alias(c) for c in MOVES])


def _measures() -> list:
    return [F.col("facts").cast("bigint").alias("total_sales"), F.round("cost", 2).cast("double").alias("total_cost_price"),
            F.round(F.col("sale") - F.col("cost"), 2).cast("double").alias("total_profit")]


def figures(steps: DataFrame) -> DataFrame:
    """Every report's figures after all steps."""
    return steps.groupBy("report", "group_key").agg(*[F.sum(c).alias(c) for c in MOVES]).select("report", "group_key", *_measures())


def changed_figures(steps: DataFrame, before: int) -> DataFrame:
    """The figures after each load later than ``before``, where they differ from those before it or are new."""
    group = Window.partitionBy("report", "group_key").orderBy("load")
    running = steps.select("report", "group_key", "load", *[F.sum(c).over(group).alias(c) for c in MOVES])
    after = running.select("report", "group_key", "load", F.struct(*_measures()).alias("now"))
    changed = after.withColumn("old", F.lag("now").over(group)).where((F.col("load") > before) & ~F.col("now").eqNullSafe(F.col("old")))
    return changed.select("load", "report", "group_key", "now.*")
