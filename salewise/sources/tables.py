"""Reading the input tables of a job from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def sale_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_messages")


def report_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_messages")


def sale_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_files")


WAREHOUSE_TABLE_FILES = {
    "categories": "wh_categories",
    "products": "wh_products",
    "customers": "wh_customers",
    "sales": "wh_sales",
}
