"""Merging customers, against pairwise comparison."""

from itertools import combinations

from salewise.operators.customer_merge import merge_report, merged_warehouse, same_person
from salewise.operators.warehouse_reports import WarehouseFrames
from salewise.schemas import WAREHOUSE_SCHEMAS

# Made up for the test: (id, first name, last name, e-mail, card number).
PEOPLE = [(9, "Ann", "Lee", "a@example.com", "1"), (2, "ann ", "LEE", "A@example.com", "2"), (3, "Bo", "Lee", "a@example.com", None),
          (4, None, "Lee", "a@example.com", "2"), (5, None, "Lee", "a@example.com", ""), (6, "B", "oLee", "a@example.com", ""),
          (7, "Cy", "Ng", None, "7"), (8, "Cy", "Ng", None, "7 "), (1, "Di", "Oh", "d", "7")]


def alike(a, b):
    names = [[x and x.lower().replace(" ", "") for x in p[1:4]] for p in (a, b)]
    return bool(a[4] and a[4] == b[4]) or (None not in names[0] and names[0] == names[1])


def test_same_persons_are_merged_and_keep_their_sales(spark):
    kept = {p[0]: p[0] for p in PEOPLE}
    for _ in PEOPLE:
        for a, b in combinations(PEOPLE, 2):
            if alike(a, b):
                kept[a[0]] = kept[b[0]] = min(kept[a[0]], kept[b[0]])
    sales = [(1, "9", "1"), (2, " 4", "1"), (3, "4", "2"), (4, "99", "1"), (5, None, "1"), (6, "7", "x"), (7, "2", "1")]
    frames = {"categories": [], "products": [], "sales": sales, "customers": [(i, f, n, e, "job", c, *["x"] * 6) for i, f, n, e, c in PEOPLE]}
    wh = WarehouseFrames(**{t: spark.createDataFrame(r, WAREHOUSE_SCHEMAS[t]) for t, r in frames.items()})
    same = same_person(wh.customers)
    own = {9: 1, 4: 2, 7: 1, 2: 1}
    assert sorted(map(tuple, merge_report(wh, same).collect())) == sorted(
        (i, k, own.get(i, 0), sum(own.get(j, 0) for j in kept if kept[j] == k)) for i, k in kept.items())
    merged = merged_warehouse(wh, same)
    assert {r.customer_id for r in merged.customers.collect()} == set(kept.values())
    assert sorted(map(tuple, merged.sales.collect())) == [
        (1, "2", "1"), (2, "2", "1"), (3, "2", "2"), (4, "99", "1"), (5, None, "1"), (6, "1", "x"), (7, "2", "1")]
