"""Warehouse scans, joins and reports (sales, products, categories, customers).

Reports count facts, so each one first reduces the fact table to one count per product
or customer id (a partial aggregate on the map side), then joins that much smaller table
to the dimension. A hot customer or product therefore never skews a join, and the only
wide join left is facts-per-customer against customers, which Spark plans as a
sort-merge or, when adaptive execution sees a small side, a broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewise.functions import numbers as N
from salewise.schemas import STATE_CODES


@dataclass(frozen=True)
class WarehouseFrames:
    """The four warehouse tables as stored (ids bigint, everything else text).

    ``last_ids`` is one row with the largest id of each table, null for an empty one, where the
    store knows them; otherwise a load looks them up.
    """

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    sales: DataFrame
    last_ids: DataFrame | None = None


# ---------------------------------------------------------------- scans


def scan_sales(sales: DataFrame, *extra: str) -> DataFrame:
    """Facts with their text foreign keys read as 64-bit integers (non-integers -> NULL), and ``extra`` columns."""
    return sales.select(
        *extra,
        "sale_id",
        N.id_text_to_long(F.col("customer_id")).alias("customer_id"),
        N.id_text_to_long(F.col("product_id")).alias("product_id"),
    )


def scan_products(products: DataFrame) -> DataFrame:
    """Products with decimal prices and an integer category id."""
    return products.select(
        "product_id",
        "product_name",
        N.price(F.col("product_cost_price")).alias("product_cost_price"),
        N.price(F.col("product_sale_price")).alias("product_sale_price"),
        N.id_text_to_long(F.col("category_id")).alias("category_id"),
    )


def scan_categories(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", "category_name")


def scan_customers(customers: DataFrame) -> DataFrame:
    return customers


# ---------------------------------------------------------------- joins


def sales_products_join(wh: WarehouseFrames) -> DataFrame:
    return scan_sales(wh.sales).join(scan_products(wh.products), "product_id", "inner").select(
        "sale_id",
        "customer_id",
        "product_id",
        "product_name",
        "product_cost_price",
        "product_sale_price",
        "category_id",
    )


def sales_categories_join(wh: WarehouseFrames) -> DataFrame:
    sp = scan_sales(wh.sales).join(scan_products(wh.products).select("product_id", "category_id"), "product_id")
    return sp.join(scan_categories(wh.categories), "category_id").select(
        "sale_id", "product_id", "category_id", "category_name"
    )


def sales_customers_join(wh: WarehouseFrames) -> DataFrame:
    facts = scan_sales(wh.sales)
    return facts.join(scan_customers(wh.customers), "customer_id").select(
        "sale_id", "customer_id", "product_id", *[c for c in wh.customers.columns if c != "customer_id"]
    )


# ---------------------------------------------------------------- per-id fact counts


def facts_per_product(sales: DataFrame) -> DataFrame:
    return scan_sales(sales).groupBy("product_id").agg(F.count(F.lit(1)).alias("facts"))


def facts_per_customer(sales: DataFrame) -> DataFrame:
    return scan_sales(sales).groupBy("customer_id").agg(F.count(F.lit(1)).alias("facts"))


def facts_per_id(sales: DataFrame) -> DataFrame:
    """Both fact counts in one pass over the facts: one row per product id (``_gid`` 1)
    and one per customer id (``_gid`` 2), via grouping sets."""
    return scan_sales(sales).groupingSets([["product_id"], ["customer_id"]], "product_id", "customer_id").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("facts")
    )


@dataclass(frozen=True)
class FactCounts:
    """Facts per product id and per customer id (NULL ids form their own row)."""

    per_product: DataFrame
    per_customer: DataFrame

    @staticmethod
    def of(sales: DataFrame, stage=None) -> "FactCounts":
        both = facts_per_id(sales)
        if stage is not None:
            both = stage(both)
        return FactCounts(
            both.where(F.col("_gid") == 1).select("product_id", "facts"),
            both.where(F.col("_gid") == 2).select("customer_id", "facts"),
        )


def _counts(wh: WarehouseFrames, counts: FactCounts | None) -> FactCounts:
    return counts if counts is not None else FactCounts(facts_per_product(wh.sales), facts_per_customer(wh.sales))


def _per_customer_attribute(wh: WarehouseFrames, attribute: str, counts: FactCounts | None = None) -> DataFrame:
    joined = _counts(wh, counts).per_customer.join(wh.customers.select("customer_id", attribute), "customer_id")
    return joined.groupBy(attribute).agg(F.sum("facts").cast("bigint").alias("total_sales"))


# ---------------------------------------------------------------- reports


def wh_totals(wh: WarehouseFrames, counts: FactCounts | None = None) -> DataFrame:
    """Fact count, and cost and profit valued at each product's stored prices.

    One pass: facts left-join products so unmatched facts still count; the sums skip them.
    Profit is the difference of the two sums, rounded half up to cents.
    """
    per_product = _counts(wh, counts).per_product
    priced = per_product.join(
        scan_products(wh.products).select("product_id", "product_sale_price", "product_cost_price"),
        "product_id",
        "left",
    )
    sums = priced.agg(
        F.sum("facts").alias("n"),
        F.sum(F.col("product_sale_price") * F.col("facts")).alias("s"),
        F.sum(F.col("product_cost_price") * F.col("facts")).alias("k"),
    )
    return sums.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.round(F.col("k"), 2).cast("double").alias("total_cost_price"),
        F.round(F.col("s") - F.col("k"), 2).cast("double").alias("total_profit"),
    )


def _per_category(wh: WarehouseFrames, counts: FactCounts | None = None) -> DataFrame:
    """Facts per product joined to the product's category (both joins inner)."""
    per_product = _counts(wh, counts).per_product.join(
        scan_products(wh.products).select("product_id", "category_id", "product_sale_price"), "product_id"
    )
    return per_product.join(scan_categories(wh.categories), "category_id")


def wh_sales_by_category(wh: WarehouseFrames, counts: FactCounts | None = None) -> DataFrame:
    return _per_category(wh, counts).groupBy("category_name").agg(F.sum("facts").cast("bigint").alias("total_sales"))


def wh_revenue_by_category(wh: WarehouseFrames) -> DataFrame:
    return _per_category(wh).groupBy("category_name").agg(
        F.sum("facts").cast("bigint").alias("total_sales"),
        F.sum(F.col("product_sale_price") * F.col("facts")).cast("double").alias("total_sales_amount"),
    )


def wh_sales_by_state(wh: WarehouseFrames, counts: FactCounts | None = None) -> DataFrame:
    return _per_customer_attribute(wh, "customer_state", counts)


def wh_sales_by_city(wh: WarehouseFrames, counts: FactCounts | None = None) -> DataFrame:
    return _per_customer_attribute(wh, "customer_city", counts)


def wh_card_usage(wh: WarehouseFrames, counts: FactCounts | None = None) -> DataFrame:
    return _per_customer_attribute(wh, "customer_cc_company", counts)


def wh_customer_insights(wh: WarehouseFrames, counts: FactCounts | None = None) -> DataFrame:
    cust = wh.customers.select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_email", "customer_job"
    )
    return _counts(wh, counts).per_customer.join(cust, "customer_id").select(
        "customer_id",
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_job",
        F.col("facts").cast("bigint").alias("total_purchases"),
    )


def state_code(state_col) -> F.Column:
    """Two-letter postal code of an exact US state name, else NULL."""
    pairs = []
    for name, code in STATE_CODES.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), state_col)


def state_code_lookup(by_state: DataFrame) -> DataFrame:
    return by_state.select("customer_state", "total_sales", state_code(F.col("customer_state")).alias("state_abbrev"))


def share_pct(part: str, whole: str) -> F.Column:
    """100 * part / whole rounded half up to one decimal, in exact integer arithmetic."""
    tenths = F.expr(f"(2000 * {part} + {whole}) div (2 * {whole})")
    return F.when(F.col(whole) > 0, tenths.cast("double") / 10.0)


def wh_card_share(card_usage: DataFrame) -> DataFrame:
    """Each card company's share of all facts. The total is a one-row aggregate, so the
    cross join broadcasts exactly one row."""
    total = card_usage.agg(F.sum("total_sales").alias("_all"))
    return card_usage.crossJoin(F.broadcast(total)).select(
        "customer_cc_company", "total_sales", share_pct("total_sales", "_all").alias("share_pct")
    )


def wh_table_counts(wh: WarehouseFrames) -> DataFrame:
    s = wh.sales.agg(F.count(F.lit(1)).alias("sales_count"))
    p = wh.products.agg(F.count(F.lit(1)).alias("products_count"))
    c = wh.categories.agg(F.count(F.lit(1)).alias("categories_count"))
    return s.crossJoin(p).crossJoin(c)


DASHBOARD_COLUMNS = [
    ("report", "string"),
    ("group_key", "string"),
    ("total_sales", "bigint"),
    ("total_cost_price", "double"),
    ("total_profit", "double"),
    ("state_abbrev", "string"),
    ("share_pct", "double"),
]


def _dash(df: DataFrame, report: str, key, **cols) -> DataFrame:
    out = [F.lit(report).alias("report"), (key if key is not None else F.lit(None)).cast("string").alias("group_key")]
    for name, typ in DASHBOARD_COLUMNS[2:]:
        out.append((cols[name] if name in cols else F.lit(None)).cast(typ).alias(name))
    return df.select(*out)


def warehouse_dashboard(wh: WarehouseFrames, stage=None) -> DataFrame:
    """Every warehouse dashboard figure in one long table.

    All figures come from one set of table DataFrames (one listing of their files), so
    they share a snapshot. The facts are read once: their counts per product and per
    customer id are computed in one pass and, with ``stage``, materialised once; the
    six reports then only join those counts to the dimensions.
    """
    counts = FactCounts.of(wh.sales, stage)
    totals = wh_totals(wh, counts)
    # one join of the per-customer counts to customers serves four reports
    attrs = ["customer_state", "customer_city", "customer_cc_company"]
    per_customer = counts.per_customer.join(
        wh.customers.select("customer_id", "customer_first_name", "customer_last_name", "customer_email",
                            "customer_job", *attrs),
        "customer_id",
    )
    if stage is not None:
        per_customer = stage(per_customer)
    by_attr = per_customer.groupingSets([[a] for a in attrs], *attrs).agg(
        F.grouping_id().alias("_gid"), F.sum("facts").cast("bigint").alias("total_sales")
    )

    def by(attribute: str) -> DataFrame:
        gid = ((1 << len(attrs)) - 1) ^ (1 << (len(attrs) - 1 - attrs.index(attribute)))
        return by_attr.where(F.col("_gid") == gid).select(attribute, "total_sales")

    by_state = state_code_lookup(by("customer_state"))
    share = wh_card_share(by("customer_cc_company"))
    insights = per_customer.select(
        "customer_id", "customer_first_name", "customer_last_name", "customer_email", "customer_job",
        F.col("facts").cast("bigint").alias("total_purchases"),
    )
    parts = [
        _dash(totals, "wh_totals", None, total_sales=F.col("total_sales"),
              total_cost_price=F.col("total_cost_price"), total_profit=F.col("total_profit")),
        _dash(wh_sales_by_category(wh, counts), "wh_sales_by_category", F.col("category_name"), total_sales=F.col("total_sales")),
        _dash(by_state, "wh_sales_by_state", F.col("customer_state"), total_sales=F.col("total_sales"),
              state_abbrev=F.col("state_abbrev")),
        _dash(by("customer_city"), "wh_sales_by_city", F.col("customer_city"), total_sales=F.col("total_sales")),
        _dash(insights, "wh_customer_insights", F.col("customer_id"),
              total_sales=F.col("total_purchases")),
        _dash(share, "wh_card_share", F.col("customer_cc_company"), total_sales=F.col("total_sales"),
              share_pct=F.col("share_pct")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- integrity reports


def unused_categories(wh: WarehouseFrames) -> DataFrame:
    """Categories no stored product points to (counted by the table count, absent from
    sales by category)."""
    used = scan_products(wh.products).select("category_id").where(F.col("category_id").isNotNull()).distinct()
    return scan_categories(wh.categories).join(used, "category_id", "left_anti")


def orphan_facts(wh: WarehouseFrames) -> DataFrame:
    """Facts whose product or customer id is null or finds no stored row.

    The dangling ids are found on the distinct ids first (bounded by the dimension
    sizes), so the final pass over the facts only joins that small set of ids.
    """
    facts = scan_sales(wh.sales)

    def missing(id_col: str, dim: DataFrame, flag: str) -> DataFrame:
        ids = facts.select(id_col).where(F.col(id_col).isNotNull()).distinct()
        return ids.join(dim.select(id_col), id_col, "left_anti").withColumn(flag, F.lit(True))

    mp = missing("product_id", wh.products, "_pm")
    mc = missing("customer_id", wh.customers, "_cm")
    flagged = facts.join(mp, "product_id", "left").join(mc, "customer_id", "left").select(
        "sale_id",
        (F.col("product_id").isNull() | F.coalesce(F.col("_pm"), F.lit(False))).alias("product_missing"),
        (F.col("customer_id").isNull() | F.coalesce(F.col("_cm"), F.lit(False))).alias("customer_missing"),
    )
    return flagged.where(F.col("product_missing") | F.col("customer_missing"))


def shared_emails(customers: DataFrame) -> DataFrame:
    """E-mails held by more than one stored customer, with how many distinct names hold them."""
    return (
        customers.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_distinct(F.struct("customer_first_name", "customer_last_name")).alias("names"),
        )
        .where(F.col("customers") > 1)
    )
