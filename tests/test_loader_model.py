"""The set-based loader against a short sequential model of the get-or-create rules."""

import random

from salewise.operators import events as E
from salewise.operators import normalise as NM
from salewise.plans.loading import updated_warehouse
from salewise.sources.scratch import stage

from .fixtures import empty_warehouse, event_json, messages


def sequential_load(events):
    """One event at a time, as the rules read: exact keys, null never matches, first wins."""
    cats, prods, custs, facts = [], [], [], []

    def find(table, key):
        if any(k is None for k in key):
            return None
        for row_id, row_key, *_ in table:
            if row_key == key:
                return row_id
        return None

    for e in events:
        cat = find(cats, (e["category"],))
        if cat is None:
            cats.append((len(cats) + 1, (e["category"],)))
            cat = len(cats)
        prod = find(prods, (e["product_name"],))
        if prod is None:
            prods.append((len(prods) + 1, (e["product_name"],), e["sale_price"], str(cat)))
            prod = len(prods)
        key = (e["first_name"], e["last_name"], e["email"])
        cust = find(custs, key)
        if cust is None:
            custs.append((len(custs) + 1, key, e["state"]))
            cust = len(custs)
        facts.append((len(facts) + 1, cust, prod))
    return cats, prods, custs, facts


def random_events(seed, n=40):
    rnd = random.Random(seed)

    def pick(*choices):
        return rnd.choice(choices)

    out = []
    for i in range(n):
        out.append(dict(
            sale_id=i, first_name=pick("Ann", "Bo", None), last_name=pick("Lee", "Ng"),
            email=pick("a@example.com", "b@example.com", None), credit_card_company=pick("Visa", "JCB"),
            category=pick("Toys", "Books", "toys", None), product_name=pick("Kite", "Pen", "Atlas", None),
            sale_price=pick("1.00", "2.50", "x"), cost_price="1.00", state=pick("Ohio", "Utah", None),
            city=pick("A", "B"),
        ))
    return out


def _as_json(e):
    return event_json(e["sale_id"], e["first_name"], e["last_name"], e["email"], e["credit_card_company"],
                      e["category"], e["product_name"], e["sale_price"], e["cost_price"], e["state"], e["city"])


def test_loader_matches_sequential_model(spark):
    for seed in (1, 2):
        evs = random_events(seed)
        msgs = messages(spark, [(str(e["sale_id"]), _as_json(e)) for e in evs])
        new = NM.normalise(E.accepted_events(msgs), empty_warehouse(spark), stage=stage)
        cats, prods, custs, facts = sequential_load(evs)
        assert sorted((r.category_id, r.category_name) for r in new.categories.collect()) == [
            (i, k[0]) for i, k in cats]
        assert sorted((r.product_id, r.product_name, r.product_sale_price, r.category_id)
                      for r in new.products.collect()) == [(i, k[0], p, c) for i, k, p, c in prods]
        assert sorted((r.customer_id, r.customer_first_name, r.customer_last_name, r.customer_email, r.customer_state)
                      for r in new.customers.collect()) == [(i, *k, s) for i, k, s in custs]
        assert sorted((r.sale_id, r.customer_id, r.product_id) for r in new.facts.collect()) == facts


def test_two_loads_equal_one(spark):
    evs = random_events(3, 30)
    pairs = [(str(e["sale_id"]), _as_json(e)) for e in evs]
    whole = NM.normalise(E.accepted_events(messages(spark, pairs)), empty_warehouse(spark), stage=stage)
    first = NM.normalise(E.accepted_events(messages(spark, pairs[:12])), empty_warehouse(spark), stage=stage)
    wh1 = updated_warehouse(empty_warehouse(spark), first)
    second = NM.normalise(E.accepted_events(messages(spark, pairs[12:], first_offset=12)), wh1, stage=stage)
    facts = sorted((r.sale_id, r.customer_id, r.product_id) for r in first.facts.union(second.facts).collect())
    assert facts == sorted((r.sale_id, r.customer_id, r.product_id) for r in whole.facts.collect())
    cats = sorted((r.category_id, r.category_name) for r in first.categories.select("category_id", "category_name")
                  .union(second.categories.select("category_id", "category_name")).collect())
    assert cats == sorted((r.category_id, r.category_name) for r in whole.categories.collect())
