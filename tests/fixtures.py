"""Small inputs built by the tests. All names, e-mails and card numbers are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from salewise.schemas import EVENT_FIELDS, MESSAGE_SCHEMA, SALE_TOPIC

# Fields the edge cases do not vary hold this constant text.
_FILLER = {
    "credit_card_number": "4000000000000000",
    "credit_card_expiration_date": "01/30",
    "job_title": "Tester",
    "zipcode": "00001",
    "street": "1 Test St",
}

# The seven edge messages: (sale_id, first, last, email, card, category, product, sale, cost, state, city).
EDGE_EVENTS = [
    (101, "Ann", "Lee", "a@example.com", "Visa", "Toys", "Kite", "10.00", "6.00", "Oregon", "Portland"),
    (102, "Ann", "Lee", "a@example.com", "Amex", "Outdoor", "Kite", "14.00", "7.00", "Maine", "Portland"),
    (103, "Bo", "Lee", "a@example.com", "Visa", "Books", "Atlas", "20.50", "25.00", "Maine", "Portland"),
    (103, "Bo", "Lee", "a@example.com", "Visa", "Books", "Atlas", "20.50", "25.00", "Maine", "Portland"),
    (104, "Cy", "Ng", None, "JCB", "Books", "Pen", "$3", "1.00", "District of Columbia", "Washington"),
    (105, "Cy", "Ng", None, "JCB", "Toys", "Kite", "10.00", "6.00", "District of Columbia", "Washington"),
]


def event_json(sale_id, first, last, email, card, category, product, sale, cost, state, city, **extra) -> str:
    obj = {
        "sale_id": sale_id, "first_name": first, "last_name": last, "email": email,
        "credit_card_company": card, "category": category, "product_name": product,
        "sale_price": sale, "cost_price": cost, "state": state, "city": city, **_FILLER, **extra,
    }
    return json.dumps(obj)


def edge_values() -> list[tuple[str | None, str | None]]:
    """(key, value) of the seven messages in arrival order; the last is not JSON."""
    out = [(str(e[0]), event_json(*e)) for e in EDGE_EVENTS]
    out.append((None, "oops!"))
    return out


def messages(spark: SparkSession, pairs, first_offset: int = 0, topic: str = SALE_TOPIC) -> DataFrame:
    """Kafka-shaped records for (key, value) text pairs, offsets rising from ``first_offset``."""
    base = dt.datetime(2026, 4, 1)
    rows = []
    for i, (k, v) in enumerate(pairs):
        rows.append((
            None if k is None else k.encode(), None if v is None else v.encode(), topic, 0,
            first_offset + i, base + dt.timedelta(minutes=first_offset + i), 0,
        ))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def empty_warehouse(spark: SparkSession):
    from salewise.operators.warehouse_reports import WarehouseFrames
    from salewise.schemas import WAREHOUSE_SCHEMAS

    t = {n: spark.createDataFrame([], WAREHOUSE_SCHEMAS[n]) for n in WAREHOUSE_SCHEMAS}
    return WarehouseFrames(t["categories"], t["products"], t["customers"], t["sales"])


__all__ = ["EDGE_EVENTS", "EVENT_FIELDS", "edge_values", "event_json", "messages", "empty_warehouse"]
