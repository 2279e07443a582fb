"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salewise.sources.scratch import stage

MOST = 10


def purchases(events: DataFrame) -> DataFrame:
    """Each customer's products, once each."""
    return events.select("email", "product_name").where("email is not null and product_name is not null").distinct()


def common_buyers(bought: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of :func:`purchases`, the number of ``common`` buyers of each pair of products, and the buyers of each product."""
    buyers = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("buyers"))
    one, other = bought.withColumnRenamed("product_name", "a"), bought.withColumnRenamed("product_name", "b")
    # Purchases look far smaller to the planner than they are; a broadcast would take all of them through the driver.
    common = one.hint("merge").join(other, "email").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    return common, buyers


def product_recommendations(events: DataFrame, most: int = MOST) -> DataFrame:
    """Per product the ``most`` others whose buyers overlap most with its own, by cosine of their sets of buyers.

    A customer is one exact e-mail and counts once per product; events without an e-mail or a product
    name are left out. Pairs of products are counted where a customer's purchases are, before the
    shuffle, so what is sent grows with the catalogue rather than with the purchases.
    """
    common, buyers = common_buyers(stage(purchases(events), "purchases"))
    both = common.join(buyers.toDF("a", "of_a"), "a").join(buyers.toDF("b", "of_b"), "b")
    directed = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"), "common", F.col("of_b").alias("of_a"), F.col("of_a").alias("of_b")))

    # For one product, similarity rises with common * common / of_b. Whole and remaining part in integers tell ties exactly.
    whole = F.expr("cast(common as decimal(18, 0)) * common div of_b")
    rest = F.expr("(cast(common as decimal(18, 0)) * common % of_b) * 1000000000000000000BD div of_b")
    order = Window.partitionBy("a").orderBy(whole.desc(), rest.desc(), "b")
    return directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        F.col("a").alias("product_name"), "rank", F.col("b").alias("recommended_product"), F.col("common").alias("common_customers"),
        (F.col("common") / F.sqrt(F.col("of_a").cast("double") * F.col("of_b"))).alias("similarity"))
