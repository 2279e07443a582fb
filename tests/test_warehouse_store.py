"""Loads at the same time, merged pieces, quarantined messages that load later, and reports kept up to date."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from salewise.operators import events as E
from salewise.operators import warehouse_reports as W
from salewise.schemas import WAREHOUSE_SCHEMAS
from salewise.sources.report_store import ReportStore
from salewise.sources.warehouse import ParquetWarehouse

from .fixtures import edge_values, event_json, messages


def made_up(spark, names, first_offset=0, partition=0):
    """Messages of made-up customers and products, one for each of ``names``."""
    pairs = [(str(i), event_json(i, n, "b", "c", f"card {n}", f"cat {n}", f"product {n}", "2.50", "1", f"state {n}", "g"))
             for i, n in enumerate(names)]
    return messages(spark, pairs, first_offset).withColumn("partition", F.lit(partition).cast("int"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loads_at_the_same_time_share_members_and_ids(spark, scratch):
    root = scratch("warehouse")
    # Objects of their own with locks of their own: as if they ran in different processes.
    stores = [ParquetWarehouse(spark, root + "/" * i) for i in range(3)]
    stores[0].create()
    loads = [made_up(spark, ["x", "y", f"own {p}", "x"], partition=p) for p in range(3)]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda i: stores[i].load_messages(loads[i], f"part-{i}"), range(3)))
    facts = stores[0].loaded_facts().collect()
    assert sorted(f.sale_id for f in facts) == list(range(1, 13))
    for table, key in (("customers", "customer_first_name"), ("products", "product_name")):
        found = stores[0].table(table).collect()
        assert sorted(r[0] for r in found) == [1, 2, 3, 4, 5] and len({r[key] for r in found}) == 5
    for p in range(3):
        own = sorted((f for f in facts if f.partition == p), key=lambda f: f.offset)
        assert [f.sale_id for f in own] == sorted(f.sale_id for f in own) and own[0].customer_id == own[3].customer_id


def test_a_taken_number_makes_a_load_start_anew(spark, scratch, monkeypatch):
    store, other = (ParquetWarehouse(spark, root) for root in [scratch("warehouse")] * 2)
    take, calls = store._take_number, []

    def late(number, loads, merge=False):
        calls.append(number)
        if len(calls) == 1:  # another process commits first
            store._turn.release()
            other.load_messages(made_up(spark, ["x"], partition=1), "other")
            store._turn.acquire()
        return take(number, loads, merge)

    monkeypatch.setattr(store, "_take_number", late)
    store.load_messages(made_up(spark, ["x", "y"]), "own")
    assert calls == [1, 2]
    assert rows(store.loaded_facts()) == [(1, 1, 1, 0, 1), (2, 1, 1, 0, 0), (3, 2, 2, 1, 0)]
    assert len(store._names("sales")) == 3  # the empty piece and one for each load


def test_merged_pieces_read_as_before(spark, scratch):
    store = ParquetWarehouse(spark, scratch("warehouse"))
    for i in range(4):
        store.load_messages(made_up(spark, ["x", f"n{i}"], first_offset=10 * i), f"l{i}")
    store.load_messages(messages(spark, [(None, "not JSON")], first_offset=99), "bad")
    before, tables = store.snapshot(with_loads=True), ["categories", "products", "customers", "sales"]
    want = {t: rows(getattr(before, t)) for t in tables}
    commits = rows(store.commits())

    merged = store.merge_pieces()
    assert len(merged) == 5 and store.merge_pieces() == []
    assert {t: rows(getattr(before, t)) for t in tables} == want  # a reader that began before the merge
    assert ParquetWarehouse(spark, store.root).remove_pieces(merged) == merged  # another object has not written them
    assert store.remove_pieces(merged) == []
    assert {t: rows(getattr(store.snapshot(with_loads=True), t)) for t in tables} == want
    assert rows(store.commits()) == commits and store.quarantine().count() == 1

    assert store.load_messages(made_up(spark, ["x"], first_offset=0), "l0").skipped
    assert store.load_messages(made_up(spark, ["x", "n0"], first_offset=0), "again").appended["sales"] == 0
    store.load_messages(made_up(spark, ["n2", "new"], first_offset=100), "later")
    assert rows(store.loaded_facts().where("sale_id > 8").select("sale_id", "customer_id")) == [(10, 6), (9, 4)]


def test_a_load_reads_only_the_slots_that_its_events_name(spark, scratch):
    store = ParquetWarehouse(spark, scratch("warehouse"), members_per_slot=2)
    names = [f"n{i}" for i in range(40)]
    nobody = event_json(50, None, None, None, "card", "cat", None, "1", "1", "state", "g")  # made up: a sale without names
    store.load_messages(made_up(spark, names), "first")
    store.load_messages(messages(spark, [("50", nobody)] * 9, first_offset=40), "without names")
    store.merge_pieces()
    everything = store.snapshot()
    for wanted in (["n3"], ["n3", "n17", "unknown"], names):
        events = E.accepted_events(made_up(spark, wanted, first_offset=100))
        found = store.members_named(events)
        assert {(r.customer_first_name) for r in found["customers"].collect()} >= set(wanted) - {"unknown"}
        assert {r.product_name for r in found["products"].collect()} >= {f"product {n}" for n in wanted if n != "unknown"}
        if len(wanted) < 4:
            assert all(len(found[t].inputFiles()) <= len(wanted) < len(getattr(everything, t).inputFiles()) / 2 for t in found)
    store.load_messages(made_up(spark, ["n3", "new", "n17"], first_offset=100), "later")
    facts = store.loaded_facts().where("offset >= 100").orderBy("offset")
    assert [(r.sale_id, r.customer_id, r.product_id) for r in facts.collect()] == [(50, 4, 4), (51, 50, 50), (52, 18, 18)]
    copied = ParquetWarehouse(spark, scratch("copy"), members_per_slot=2)
    copied.import_tables(store.snapshot())
    assert rows(copied.snapshot().customers) == rows(store.snapshot().customers)
    assert len(copied.members_named(events.limit(1))["customers"].inputFiles()) == 1


def test_waiting_loads_write_what_single_loads_would(spark, scratch):
    # Made up for the test: members without names, members and rejected messages of several loads, and a load without any.
    nobody = event_json(50, None, None, None, "card", None, None, "1", "1", "state", "g")
    batches = {"a": made_up(spark, ["x", "y", "x"]), "b": made_up(spark, ["z", "y"], partition=1), "c": made_up(spark, []),
               "d": messages(spark, [("50", nobody), (None, "not JSON"), ("50", nobody)], first_offset=4),
               "e": made_up(spark, ["x", "w"], first_offset=2)}  # its first message is the last one of load a
    one, many = (ParquetWarehouse(spark, scratch("warehouse")) for _ in range(2))
    for load_id, batch in batches.items():
        one.load_messages(batch, load_id, by_time=True)
    many.load_messages(batches["a"], "a", by_time=True)
    together = [batch.withColumn("load_id", F.lit(load_id)) for load_id, batch in batches.items()]
    everything = together[0]
    for batch in together[1:]:
        everything = everything.unionByName(batch)
    commits = []
    take = many._take_number
    many._take_number = lambda number, loads, merge=False: commits.append(number) or take(number, loads, merge)
    assert many.load_backlog(everything, list(batches)) == 4 and many.load_backlog(everything, list(batches)) == 0
    assert commits == [2]
    for store in (one, many):
        store.load_messages(made_up(spark, ["w", "v"], first_offset=20), "after")
    for when in ("loaded", "merged"):
        got, want = many.snapshot(with_loads=True), one.snapshot(with_loads=True)
        for table in ("categories", "products", "customers", "sales"):
            assert rows(getattr(got, table)) == rows(getattr(want, table)), (when, table)
        assert rows(many.commits().drop("committed_at")) == rows(one.commits().drop("committed_at"))
        assert rows(many.quarantine()) == rows(one.quarantine()) and rows(many.loaded_facts()) == rows(one.loaded_facts())
        if when == "loaded":
            assert len({f.split("part=")[1].split("/")[0] for f in got.sales.inputFiles() if "part=" in f}) == 3
            many.remove_pieces(many.merge_pieces())


def test_waiting_loads_can_share_files(spark, scratch):
    names = [f"n{i % 7}" for i in range(40)]
    waiting = made_up(spark, names).withColumn("load_id", F.concat(F.lit("l"), F.col("offset").cast("string")))
    shared, own = (ParquetWarehouse(spark, scratch("warehouse")) for _ in range(2))
    for store in (shared, own):
        assert store.load_backlog(waiting, [f"l{i}" for i in range(40)], apart=store is own) == 40
    got, want = (store.snapshot(with_loads=True) for store in (shared, own))
    for table in ("categories", "products", "customers", "sales"):
        assert rows(getattr(got, table)) == rows(getattr(want, table)), table
    assert len(want.sales.inputFiles()) >= 40 > 10 > len(got.sales.inputFiles())
    assert shared.facts_after(30).count() == 10


def test_quarantined_messages_load_once(spark, scratch):
    store = ParquetWarehouse(spark, scratch("warehouse"))
    long = event_json(8, "Ann", "Lee", "a@example.com", "Visa", "Toys", "Kite", "1", "1", "Ohio", "x" * 300)
    lacking = long.replace('"state"', '"other"').replace("x" * 300, "x")
    store.load_messages(messages(spark, [*edge_values(), ("8", long), ("9", lacking)]), "first")
    assert sorted(r.reason for r in store.quarantine().collect()) == ["missing_field", "not_json", "too_long"]
    for i, loaded in enumerate([1, 1, 0]):
        allowed = {"too_long"} if i == 0 else {"too_long", "missing_field"}
        assert store.reload_quarantine(f"again-{i}", allowed).appended["sales"] == loaded
    assert [r.reason for r in store.quarantine().collect()] == ["not_json"]
    assert [(r.sale_id, r.customer_id, r.offset) for r in store.loaded_facts().where("sale_id > 6").orderBy("sale_id").collect()] == [(7, 1, 7), (8, 1, 8)]


def full_reports(wh):
    """All figures from all facts, by the plain reports."""
    out = {("wh_totals", None): tuple(W.wh_totals(wh).first())}
    for report in (W.wh_sales_by_category, W.wh_sales_by_state, W.wh_sales_by_city, W.wh_card_usage):
        out |= {(report.__name__, r[0]): (r[1], None, None) for r in report(wh).collect()}
    return out | {("wh_customer_insights", str(r.customer_id)): (r.total_purchases, None, None) for r in W.wh_customer_insights(wh).collect()}


def test_reports_follow_the_loads(spark, scratch):
    # Made up for the test: facts that name a customer, products and a category which later loads create.
    stored = {
        "categories": [(1, "cat x")], "products": [(1, "product x", "1.00", "$3", "1"), (2, "product z", "1", "4", "2")],
        "customers": [(1, "x", "b", "c", *["old"] * 8)],
        "sales": [(1, "1", "1"), (2, "1", "2"), (3, "2", "3"), (4, "3", "4"), (5, None, "x"), (6, "99", "99")]}
    frames = W.WarehouseFrames(**{t: spark.createDataFrame(r, WAREHOUSE_SCHEMAS[t]) for t, r in stored.items()})
    store = ParquetWarehouse(spark, scratch("warehouse"))
    store.import_tables(frames)
    each, late = ReportStore(store, scratch("each")), ReportStore(store, scratch("late"))
    assert each.refresh() and late.refresh() and not each.refresh()
    before, changes = full_reports(store.snapshot()), set()
    assert {r[:2]: r[2:] for r in rows(each.reports())} == before
    for i, names in enumerate((["x", "y"], [], ["y", "z", "w", "x"])):
        store.load_messages(made_up(spark, names, first_offset=10 * i), f"l{i}")
        each.refresh()
        now = full_reports(store.snapshot())
        assert {r[:2]: r[2:] for r in rows(each.reports())} == now
        changes |= {(i + 2, *k, *v) for k, v in now.items() if before.get(k) != v}
        before = now
        if i == 1:
            store.merge_pieces()
    late.refresh()
    for reports in (each, late):
        assert {r for r in rows(reports.changes()) if r[0] > 1} == {(n + (n > 3), *r) for n, *r in changes}


def test_reports_show_what_each_waiting_load_changed(spark, scratch):
    store = ParquetWarehouse(spark, scratch("warehouse"))
    waiting = [made_up(spark, names, first_offset=i * 10).withColumn("load_id", F.lit(f"l{i}")) for i, names in enumerate((["x", "y"], ["x"]))]
    assert store.load_backlog(waiting[0].unionByName(waiting[1]), ["l0", "l1"]) == 2
    reports = ReportStore(store, scratch("reports"))
    reports.refresh()
    changes = reports.changes().where("report in ('wh_totals', 'wh_sales_by_category')").drop("report")
    assert rows(changes) == [(1, "cat x", 1, None, None), (1, "cat y", 1, None, None), (1, None, 2, 2.0, 3.0),
                             (2, "cat x", 2, None, None), (2, None, 3, 3.0, 4.5)]
