"""Streams equal batch, however split and across a restart."""

from decimal import Decimal
from salewise.schemas import SALE_TOPIC
from salewise.sources.warehouse import ParquetWarehouse
from salewise.streaming import aggregates as A
from salewise.streaming.corrections import CountedSales, Customers

from .fixtures import edge_values, messages

NOW = {"availableNow": True}
BATCHES = [[0], [1, 2], [3, 4], [5, 6]]


def _publish(log, spark, batches):
    """Files for each batch of message indexes."""
    pairs = edge_values()
    for batch in batches:
        log.write_records(messages(spark, [pairs[i] for i in batch], first_offset=batch[0]), SALE_TOPIC)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batch_load_is_idempotent_per_load_id(spark, scratch):
    store = ParquetWarehouse(spark, scratch("wh"))
    first = store.load_messages(messages(spark, edge_values()), "l1")
    assert first.appended == {"categories": 3, "products": 3, "customers": 4, "sales": 6}
    assert store.load_messages(messages(spark, edge_values()), "l1").skipped
    counts = {t: store.table(t).count() for t in ("categories", "products", "customers", "sales")}
    assert counts == {"categories": 3, "products": 3, "customers": 4, "sales": 6}


def test_a_retried_batch_counts_customers_once(spark, scratch):
    run = scratch("retried")
    schema = "sale_id long, own long, offset long, email string, state string, sale_price decimal(18,2), again boolean"
    counted, customers = CountedSales(spark, f"{run}/counted"), Customers(spark, f"{run}/customers")
    # Made up for the test: in the second batch, sale 1 turns out to be another customer's.
    batches = [[(1, None, 5, "x", "Ohio", 1, False), (2, None, 6, "x", "Utah", 2, False)], [(1, None, 3, "y", "Iowa", 4, True)]]
    want = [[("Utah", 1, 2, 3, 2)], [("Iowa", 1, 1, 4, 1), ("Utah", -1, -2, -3, -2), ("Utah", 1, 1, 2, 1)]]
    for batch, sales in enumerate(batches):
        first = spark.createDataFrame([(*s[:5], Decimal(s[5]), s[6]) for s in sales], schema)
        for _ in range(2):
            assert _rows(customers.steps(counted, first, batch)) == want[batch]
