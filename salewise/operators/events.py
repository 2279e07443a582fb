"""Decoding, validation and projection of sale messages.

A sale message has Kafka's record columns (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``). Everything here is a narrow, per-row
transformation: no shuffle, fully inside whole-stage codegen, and usable on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewise.functions import json_text as J
from salewise.functions import numbers as N
from salewise.schemas import EVENT_FIELDS, EVENT_TO_CUSTOMER


VALUE = "$[0]"  # where the parsed variant holds the message's JSON value


def parsed(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each message once: ``keep`` and ``_v``, which is null unless the value is valid JSON.

    The variant comes from an ``explode``: Catalyst cannot push an expression on it below the
    generator, so later steps read the variant instead of parsing the payload once per field.
    """
    return messages.select(*keep, F.explode_outer(J.whole_value(J.utf8_text(F.col("value")))).alias("_v"))


def checked(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Parse and check each message once: ``keep``, the loader's ``reason`` to reject it, and
    ``_f``, a struct of the 15 event fields as text."""
    v = F.col("_v")
    fields = F.struct(*[J.field_text(v, f, VALUE).alias(f) for f in EVENT_FIELDS])
    read = parsed(messages, keep).select(*keep, "_v", F.explode(F.array(fields)).alias("_f"))
    return read.select(*keep, J.rejection(v, {f: F.col("_f")[f] for f in EVENT_FIELDS}, VALUE).alias("reason"), "_f")


def sale_id_from_key(key_col="key"):
    """The message key's UTF-8 text as a 64-bit integer when it is all digits."""
    return N.digits_to_long(J.utf8_text(F.col(key_col)))


def decode(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per message: offset, sale_id and the 15 event fields as text.

    A null value, invalid JSON or a JSON value that is not an object gives NULL in all
    15 fields; the row is kept so that it still counts as a sale on the event path.
    """
    extra = extra or []
    return parsed(messages, ["key", "offset", *extra]).select(
        "offset",
        sale_id_from_key().alias("sale_id"),
        *[J.field_text(F.col("_v"), f, VALUE).alias(f) for f in EVENT_FIELDS],
        *extra,
    )


def with_prices(events: DataFrame) -> DataFrame:
    """Replace sale_price / cost_price text with exact decimal(18,2) values."""
    return events.withColumn("sale_price", N.price(F.col("sale_price"))).withColumn(
        "cost_price", N.price(F.col("cost_price"))
    )


def priced_events(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Decoded events with decimal prices: the input of every event-path report."""
    return with_prices(decode(messages, extra))


def line_profit(priced: DataFrame) -> DataFrame:
    return priced.select("offset", N.profit(F.col("sale_price"), F.col("cost_price")).alias("profit"))


def validate(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Classify every message for the warehouse loader.

    Adds ``accepted`` (boolean, never null) and ``reason`` (not_json, missing_field,
    too_long or NULL) next to the decoded fields, so callers can split the stream into an
    accepted set and a quarantine without parsing twice.
    """
    extra = extra or []
    return checked(messages, list(dict.fromkeys(["key", "offset", *extra]))).select(
        "offset",
        sale_id_from_key().alias("sale_id"),
        F.col("reason").isNull().alias("accepted"),
        "reason",
        *[F.col("_f")[f].alias(f) for f in EVENT_FIELDS],
        *[c for c in extra if c not in ("key", "offset")],
    )


def accepted_events(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Events the loader accepts, with their 15 text fields verbatim."""
    return validate(messages, extra).where("accepted").drop("accepted", "reason")


def verdicts(messages: DataFrame) -> DataFrame:
    """``offset, reason`` of every message and, where there is a reason to reject it, the whole ``message``.

    Written once, this serves both the list of verdicts and the quarantine from one parse.
    """
    whole = F.when(F.col("reason").isNotNull(), F.struct(*messages.columns))
    return checked(messages, messages.columns).select("offset", "reason", whole.alias("message"))


def quarantined(judged: DataFrame) -> DataFrame:
    """Whole rejected messages of :func:`verdicts` with their reason."""
    return judged.where(F.col("reason").isNotNull()).select("message.*", "reason")


def entity_project(accepted: DataFrame) -> DataFrame:
    """Rename accepted event fields to the warehouse's category, product and customer columns."""
    cust = [F.col(src).alias(dst) for src, dst in EVENT_TO_CUSTOMER.items()]
    order = [
        "customer_first_name",
        "customer_last_name",
        "customer_email",
        "customer_job",
        "customer_cc_number",
        "customer_cc_expiration",
        "customer_cc_company",
        "customer_zip_code",
        "customer_state",
        "customer_city",
        "customer_street",
    ]
    projected = accepted.select(
        "offset",
        F.col("category").alias("category_name"),
        "product_name",
        F.col("cost_price").alias("product_cost_price"),
        F.col("sale_price").alias("product_sale_price"),
        *cust,
    )
    return projected.select("offset", "category_name", "product_name", "product_cost_price", "product_sale_price", *order)
