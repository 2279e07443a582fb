"""Customers that are one person under several ids."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewise.functions import numbers as N
from salewise.operators import warehouse_reports as W
from salewise.operators.components import connected_components
from salewise.schemas import CUSTOMER_KEY


def same_person(customers: DataFrame) -> DataFrame:
    """``customer_id, kept_id``: the lowest id of the same person, for every customer.

    Customers are the same person if they share a card number (not empty), or if first name, last name
    and e-mail are equal but for case and spaces (a null equals nothing); and so are customers
    that a chain of such pairs connects. An equal e-mail alone connects nobody.
    """
    def plain(name: str):
        return F.lower(F.replace(F.col(name), F.lit(" "), F.lit("")))

    whole_name = F.when(F.greatest(*[F.col(c).isNull() for c in CUSTOMER_KEY]), None).otherwise(F.to_json(F.array(*map(plain, CUSTOMER_KEY))))
    card = F.when(F.col("customer_cc_number") != "", F.col("customer_cc_number"))
    signs = customers.select("customer_id", F.explode(F.array(
        F.struct(F.lit("name").alias("kind"), whole_name.alias("sign")), F.struct(F.lit("card").alias("kind"), card.alias("sign")))).alias("of")).select(
        "customer_id", "of.*").where("sign is not null")
    # Each customer is tied to the lowest id with the same sign, so a common sign makes no pairs.
    lowest = signs.groupBy("kind", "sign").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(signs.join(lowest, ["kind", "sign"]).select(F.col("customer_id").alias("a"), "b"))
    return customers.select("customer_id").join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("kept_id"))


def merged_warehouse(wh: W.WarehouseFrames, same: DataFrame) -> W.WarehouseFrames:
    """The warehouse with the customers that stay, and facts that point to them. Facts without a stored customer stay as they are."""
    moved = same.where("customer_id <> kept_id")
    by_text = moved.select(F.col("customer_id").alias("_id"), F.col("kept_id").cast("string").alias("_kept"))
    facts = wh.sales.withColumn("_id", N.id_text_to_long(F.col("customer_id")))
    sales = facts.join(by_text, "_id", "left").withColumn("customer_id", F.coalesce("_kept", "customer_id")).select(wh.sales.columns)
    return replace(wh, customers=wh.customers.join(moved, "customer_id", "left_anti").select(wh.customers.columns), sales=sales, last_ids=None)


def merge_report(wh: W.WarehouseFrames, same: DataFrame) -> DataFrame:
    """Per customer: the id that stays, its own facts, and those of the whole person."""
    own = same.join(W.facts_per_customer(wh.sales), "customer_id", "left").select(
        "customer_id", "kept_id", F.coalesce("facts", F.lit(0)).alias("purchases"))
    whole = own.groupBy("kept_id").agg(F.sum("purchases").alias("kept_purchases"))
    return own.join(whole, "kept_id").select("customer_id", "kept_id", "purchases", "kept_purchases")
