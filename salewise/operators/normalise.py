"""Get-or-create normalisation of accepted sale events into the warehouse.

Restates the one-event-at-a-time loader as set operations over a whole batch:

* a member (category, product, customer) is identified by its exact natural key; a key
  with a null part never matches, so each such event creates its own member (its key is
  extended with the event's offset);
* existing members are looked up by key (lowest id when several rows share a key);
* the first event (lowest offset) of a new member fixes all of its attributes (only the
  offset is aggregated; the attributes of first events are joined afterwards);
* new ids continue after the current largest id, densely, in first-event order;
* a category is created from the events themselves, before and independently of the
  product lookup, so a known product under a new category still adds a category.

All inputs are DataFrames; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salewise.operators.numbering import DEFAULT_RANGE_WIDTH, assign_dense_ids, max_id
from salewise.operators.warehouse_reports import WarehouseFrames
from salewise.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY, EVENT_TO_CUSTOMER

CUSTOMER_EVENT_KEY = ["first_name", "last_name", "email"]
_CUSTOMER_EVENT_ATTRS = [e for e, c in EVENT_TO_CUSTOMER.items() if c in CUSTOMER_ATTRIBUTES]


def _all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` with null-safe equality; the right side's copies are dropped."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def _seq(key_cols: list[str]) -> Column:
    """Member-key extension: the event's offset when a key part is null, else NULL."""
    return F.when(~_all_not_null(key_cols), F.col("offset")).cast("bigint")


# ---------------------------------------------------------------- existing members


def existing_categories(categories: DataFrame) -> DataFrame:
    return (
        categories.where(F.col("category_name").isNotNull())
        .groupBy(F.col("category_name").alias("category"))
        .agg(F.min("category_id").alias("category_id"))
    )


def _among(members: DataFrame, key_cols: list[str], events: DataFrame | None) -> DataFrame:
    """Only members that ``events`` name, if given: what follows then grows with the events, not with the table."""
    return members if events is None else members.join(events.select(*key_cols).distinct(), key_cols, "left_semi")


def existing_products(products: DataFrame, events: DataFrame | None = None) -> DataFrame:
    named = products.where(F.col("product_name").isNotNull()).select("product_name", "product_id")
    return _among(named, ["product_name"], events).groupBy("product_name").agg(F.min("product_id").alias("product_id"))


def existing_customers(customers: DataFrame, events: DataFrame | None = None) -> DataFrame:
    keyed = customers.where(_all_not_null(CUSTOMER_KEY)).select(
        *[F.col(c).alias(e) for c, e in zip(CUSTOMER_KEY, CUSTOMER_EVENT_KEY)], "customer_id"
    )
    return _among(keyed, CUSTOMER_EVENT_KEY, events).groupBy(*CUSTOMER_EVENT_KEY).agg(F.min("customer_id").alias("customer_id"))


def natural_key_lookup(accepted: DataFrame, wh: WarehouseFrames) -> DataFrame:
    """Existing category, product and customer id of each accepted event (NULL on a miss)."""
    ev = accepted.select("offset", "category", "product_name", *CUSTOMER_EVENT_KEY)
    out = (
        ev.join(existing_categories(wh.categories), "category", "left")
        .join(existing_products(wh.products), "product_name", "left")
        .join(existing_customers(wh.customers), CUSTOMER_EVENT_KEY, "left")
    )
    return out.select("offset", "category_id", "product_id", "customer_id")


# ---------------------------------------------------------------- new members


def _last_id(wh: WarehouseFrames, table: str, id_col: str) -> DataFrame:
    if wh.last_ids is None:
        return max_id(getattr(wh, table), id_col)
    return wh.last_ids.select(F.coalesce(table, F.lit(0)).cast("bigint").alias("_base"))


def _first_events(accepted: DataFrame, key_cols: list[str], known: DataFrame, attrs: list[str]) -> DataFrame:
    """One row per member that isn't ``known``: key columns, ``_seq`` and the first event's offset and attrs.

    One aggregation serves both kinds of member: ``_seq`` is NULL for a complete key and
    the event's own offset when a key part is null, so such events group alone.
    """
    members = accepted.withColumn("_seq", _seq(key_cols)).groupBy(*key_cols, "_seq").agg(F.min("offset").alias("_first_offset"))
    unseen = members.join(known, key_cols, "left_anti")
    if not attrs:
        return unseen
    return unseen.join(accepted.select(F.col("offset").alias("_first_offset"), *attrs), "_first_offset")


@dataclass(frozen=True)
class NewMembers:
    """New warehouse rows of one load, each with ``_first_offset`` (its first event)."""

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    facts: DataFrame


def _identity(df: DataFrame) -> DataFrame:
    return df


def new_categories(accepted: DataFrame, wh: WarehouseFrames, range_width: int = DEFAULT_RANGE_WIDTH,
                   stage: Callable[[DataFrame], DataFrame] = _identity) -> DataFrame:
    unseen = stage(_first_events(accepted, ["category"], existing_categories(wh.categories), []))
    numbered = assign_dense_ids(unseen, "_first_offset", _last_id(wh, "categories", "category_id"), "category_id", range_width)
    return numbered.select("category_id", F.col("category").alias("category_name"), "category", "_seq", "_first_offset")


def category_refs(wh: WarehouseFrames, new_cats: DataFrame) -> DataFrame:
    """(category, _seq) -> category_id for every category an event can resolve to."""
    old = existing_categories(wh.categories).select("category", F.lit(None).cast("bigint").alias("_seq"), "category_id")
    return old.unionByName(new_cats.select("category", "_seq", "category_id"))


def new_products(
    accepted: DataFrame,
    wh: WarehouseFrames,
    new_cats: DataFrame,
    range_width: int = DEFAULT_RANGE_WIDTH,
    stage: Callable[[DataFrame], DataFrame] = _identity,
    known: DataFrame | None = None,
) -> DataFrame:
    known = existing_products(wh.products) if known is None else known
    unseen = _first_events(accepted, ["product_name"], known, ["cost_price", "sale_price", "category"])
    # The first event's own category id: by name, or the row its null category created.
    with_cat = unseen.withColumn(
        "_cseq", F.when(F.col("category").isNull(), F.col("_first_offset")).cast("bigint")
    )
    refs = category_refs(wh, new_cats).withColumnRenamed("_seq", "_cseq")
    resolved = stage(_null_safe_join(with_cat, refs, ["category", "_cseq"], "left"))
    numbered = assign_dense_ids(resolved, "_first_offset", _last_id(wh, "products", "product_id"), "product_id", range_width)
    return numbered.select(
        "product_id",
        "product_name",
        F.col("cost_price").alias("product_cost_price"),
        F.col("sale_price").alias("product_sale_price"),
        F.col("category_id").cast("string").alias("category_id"),
        "_seq",
        "_first_offset",
    )


def new_customers(accepted: DataFrame, wh: WarehouseFrames, range_width: int = DEFAULT_RANGE_WIDTH,
                  stage: Callable[[DataFrame], DataFrame] = _identity,
                  known: DataFrame | None = None) -> DataFrame:
    known = existing_customers(wh.customers) if known is None else known
    unseen = stage(_first_events(accepted, CUSTOMER_EVENT_KEY, known, _CUSTOMER_EVENT_ATTRS))
    numbered = assign_dense_ids(unseen, "_first_offset", _last_id(wh, "customers", "customer_id"), "customer_id", range_width)
    return numbered.select(
        "customer_id",
        *[F.col(e).alias(EVENT_TO_CUSTOMER[e]) for e in CUSTOMER_EVENT_KEY],
        *[F.col(e).alias(EVENT_TO_CUSTOMER[e]) for e in _CUSTOMER_EVENT_ATTRS],
        *CUSTOMER_EVENT_KEY,
        "_seq",
        "_first_offset",
    )


def new_facts(
    accepted: DataFrame,
    wh: WarehouseFrames,
    new_prods: DataFrame,
    new_custs: DataFrame,
    range_width: int = DEFAULT_RANGE_WIDTH,
    known_customers: DataFrame | None = None,
    known_products: DataFrame | None = None,
) -> DataFrame:
    """One fact per accepted event, numbered after the largest sale id in offset order.

    Every accepted event yields one fact, so the per-range counts of the numbering are
    taken from the events' offsets instead of re-running the id resolution joins.
    """
    ev = accepted.select(
        "offset",
        "product_name",
        *CUSTOMER_EVENT_KEY,
        _seq(["product_name"]).alias("_pseq"),
        _seq(CUSTOMER_EVENT_KEY).alias("_cseq"),
    )
    prod_refs = (
        (existing_products(wh.products) if known_products is None else known_products)
        .select("product_name", F.lit(None).cast("bigint").alias("_pseq"), "product_id")
        .unionByName(new_prods.select("product_name", F.col("_seq").alias("_pseq"), "product_id"))
    )
    known = existing_customers(wh.customers) if known_customers is None else known_customers
    cust_refs = (
        known
        .select(*CUSTOMER_EVENT_KEY, F.lit(None).cast("bigint").alias("_cseq"), "customer_id")
        .unionByName(new_custs.select(*CUSTOMER_EVENT_KEY, F.col("_seq").alias("_cseq"), "customer_id"))
    )
    resolved = _null_safe_join(ev, prod_refs, ["product_name", "_pseq"], "left")
    resolved = _null_safe_join(resolved, cust_refs, [*CUSTOMER_EVENT_KEY, "_cseq"], "left")
    numbered = assign_dense_ids(
        resolved.select("offset", "customer_id", "product_id"),
        "offset",
        _last_id(wh, "sales", "sale_id"),
        "sale_id",
        range_width,
        counted=accepted.select("offset"),
    )
    return numbered.select("sale_id", "customer_id", "product_id", "offset")


LOAD_COLUMNS = [
    "offset",
    "category",
    "product_name",
    "sale_price",
    "cost_price",
    *CUSTOMER_EVENT_KEY,
    *_CUSTOMER_EVENT_ATTRS,
]


class Load:
    """The steps of one load, each computed on first use and staged once.

    ``stage`` materialises a step before later steps read it (a written scratch table,
    or the warehouse write itself), which keeps every step's plan small and lets a
    failed step restart from the previous one. Steps follow the warehouse's write
    order: categories, products, customers, then facts (returned unstaged).
    """

    def __init__(
        self,
        accepted: DataFrame,
        wh: WarehouseFrames,
        stage: Callable[[DataFrame], DataFrame] = lambda df: df,
        range_width: int = DEFAULT_RANGE_WIDTH,
    ) -> None:
        self._raw, self.wh, self._stage, self._width = accepted, wh, stage, range_width
        self._steps: dict[str, DataFrame] = {}

    def _step(self, name: str, make: Callable[[], DataFrame], staged: bool = True) -> DataFrame:
        if name not in self._steps:
            df = make()
            self._steps[name] = self._stage(df) if staged else df
        return self._steps[name]

    @property
    def accepted(self) -> DataFrame:
        return self._step("accepted", lambda: self._raw.select(*LOAD_COLUMNS))

    @property
    def categories(self) -> DataFrame:
        return self._step(
            "categories", lambda: new_categories(self.accepted, self.wh, self._width, self._stage)
        )

    @property
    def known_products(self) -> DataFrame:
        """Existing products that the events name (lowest id per name), read by two steps."""
        return self._step("known_products", lambda: existing_products(self.wh.products, self.accepted))

    @property
    def products(self) -> DataFrame:
        return self._step(
            "products",
            lambda: new_products(self.accepted, self.wh, self.categories, self._width, self._stage,
                                 self.known_products),
        )

    @property
    def known_customers(self) -> DataFrame:
        """Existing customers that the events name (lowest id per key), read by two steps."""
        return self._step("known_customers", lambda: existing_customers(self.wh.customers, self.accepted))

    @property
    def customers(self) -> DataFrame:
        return self._step(
            "customers",
            lambda: new_customers(self.accepted, self.wh, self._width, self._stage, self.known_customers),
        )

    @property
    def facts(self) -> DataFrame:
        return self._step(
            "facts",
            lambda: new_facts(self.accepted, self.wh, self.products, self.customers, self._width,
                              self.known_customers, self.known_products),
            staged=False,
        )

    def members(self) -> NewMembers:
        return NewMembers(self.categories, self.products, self.customers, self.facts)


def normalise(
    accepted: DataFrame,
    wh: WarehouseFrames,
    stage: Callable[[DataFrame], DataFrame] = lambda df: df,
    range_width: int = DEFAULT_RANGE_WIDTH,
) -> NewMembers:
    """New categories, products, customers and facts of one load of accepted events."""
    return Load(accepted, wh, stage, range_width).members()


def category_rows(df: DataFrame) -> DataFrame:
    return df.select("category_id", "category_name")


def product_rows(df: DataFrame) -> DataFrame:
    return df.select("product_id", "product_name", "product_cost_price", "product_sale_price", "category_id")


def customer_rows(df: DataFrame) -> DataFrame:
    return df.select("customer_id", *CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES)


def sale_rows(df: DataFrame) -> DataFrame:
    return df.select("sale_id", F.col("customer_id").cast("string"), F.col("product_id").cast("string"))


def as_table_rows(members: NewMembers) -> dict[str, DataFrame]:
    """The new rows with exactly the warehouse table columns (ids bigint, rest text)."""
    return {
        "categories": category_rows(members.categories),
        "products": product_rows(members.products),
        "customers": customer_rows(members.customers),
        "sales": sale_rows(members.facts),
    }
