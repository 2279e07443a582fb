"""The seven-message edge fixture: nulls, bad input, repeats and first-event-wins."""

from pyspark.sql import functions as F
from salewise.operators import events as E
from salewise.operators import normalise as NM
from salewise.operators import warehouse_reports as W
from salewise.plans.loading import updated_warehouse
from salewise.sources.scratch import stage

from .fixtures import edge_values, empty_warehouse, messages


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_validation_rejects_only_the_bad_message(spark):
    v = E.validate(messages(spark, edge_values()))
    assert _rows(v, "offset", "accepted", "reason") == [(i, True, None) for i in range(6)] + [(6, False, "not_json")]


def _load(spark):
    msgs = messages(spark, edge_values())
    return NM.normalise(E.accepted_events(msgs), empty_warehouse(spark), stage=stage)


def test_new_members_and_facts(spark):
    new = _load(spark)
    assert _rows(new.categories, "category_id", "category_name") == [(1, "Toys"), (2, "Outdoor"), (3, "Books")]
    assert _rows(new.products, "product_id", "product_name", "product_cost_price", "product_sale_price",
                 "category_id") == [(1, "Kite", "6.00", "10.00", "1"), (2, "Atlas", "25.00", "20.50", "3"),
                                    (3, "Pen", "1.00", "$3", "3")]
    cust = _rows(new.customers, "customer_id", "customer_first_name", "customer_last_name", "customer_state",
                 "customer_cc_company")
    assert cust == [(1, "Ann", "Lee", "Oregon", "Visa"), (2, "Bo", "Lee", "Maine", "Visa"),
                    (3, "Cy", "Ng", "District of Columbia", "JCB"), (4, "Cy", "Ng", "District of Columbia", "JCB")]
    assert _rows(new.facts, "sale_id", "customer_id", "product_id") == [
        (1, 1, 1), (2, 1, 1), (3, 2, 2), (4, 2, 2), (5, 3, 3), (6, 4, 1)]


def test_warehouse_reports_after_load(spark):
    wh = updated_warehouse(empty_warehouse(spark), _load(spark))
    assert _rows(W.wh_totals(wh), "total_sales", "total_cost_price", "total_profit") == [(6, 69.0, 2.0)]
    assert _rows(W.wh_sales_by_category(wh), "category_name", "total_sales") == [("Books", 3), ("Toys", 3)]
    assert _rows(W.state_code_lookup(W.wh_sales_by_state(wh)), "customer_state", "total_sales", "state_abbrev") == sorted(
        [("Oregon", 2, "OR"), ("Maine", 2, "ME"), ("District of Columbia", 2, None)], key=repr)
    assert _rows(W.wh_sales_by_city(wh), "customer_city", "total_sales") == [("Portland", 4), ("Washington", 2)]
    assert _rows(W.wh_customer_insights(wh), "customer_id", "total_purchases") == [(1, 2), (2, 2), (3, 1), (4, 1)]
    assert _rows(W.wh_card_share(W.wh_card_usage(wh)), "customer_cc_company", "total_sales", "share_pct") == [
        ("JCB", 2, 33.3), ("Visa", 4, 66.7)]
    assert _rows(W.wh_table_counts(wh), "sales_count", "products_count", "categories_count") == [(6, 3, 3)]


def test_empty_warehouse_totals(spark):
    assert _rows(W.wh_totals(empty_warehouse(spark)), "total_sales", "total_cost_price", "total_profit") == [
        (0, None, None)]


def test_missing_key_and_overlong_field_are_rejected(spark):
    from .fixtures import event_json

    long_name = "x" * 256
    missing = '{"first_name": "Di"}'
    pairs = [("1", event_json(1, long_name, "Lee", "d@example.com", "Visa", "Toys", "Kite", "1", "1", "Ohio", "A")),
             ("2", missing), ("3", event_json(3, "y" * 255, "Lee", "d@example.com", "Visa", "Toys", "Kite", 5.5, 2,
                                             "Ohio", "A"))]
    v = E.validate(messages(spark, pairs))
    assert _rows(v, "offset", "reason") == [(0, "too_long"), (1, "missing_field"), (2, None)]
    priced = E.priced_events(messages(spark, pairs)).where(F.col("offset") == 2)
    assert _rows(priced, "sale_price", "cost_price")[0] == (5.5, 2)
