"""Malformed JSON, and messages of several partitions and streams."""

import time

import pytest
from pyspark.sql import functions as F

from salewise.functions import json_text as J
from salewise.functions import numbers as N
from salewise.operators import events as E
from salewise.sources.files import json_array_scan
from salewise.sources.warehouse import ParquetWarehouse
from salewise.streaming.warehouse_load import start_warehouse_load

from .fixtures import event_json, messages


@pytest.mark.parametrize("text,valid", [
    ('{"a": 1}', True), (' {"a": 1, "a": 2} ', True), ("[1, 2]", True), ("null", True), ('{"a": 1} xyz', False), ("{} {}", False),
    ("1, 2", False), ("1,", False), ("[1]]", False), ("1] [2", False), ("", False), ("{", False), (None, False)])
def test_only_one_whole_value_is_json(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(J.parse(F.col("t")).isNotNull()).first()[0] == valid


def test_bytes_that_are_not_utf8_are_rejected(spark):
    good = event_json(1, "a", "b", "c", "d", "e", "f", "1", "1", "g", "h").encode()
    rows = messages(spark, [("1", "x"), ("2", "y")]).drop("value").join(
        spark.createDataFrame([(0, good), (1, good.replace(b'"a"', b'"\xff"'))], "offset long, value binary"), "offset")
    assert {r.offset: r.accepted for r in E.validate(rows).collect()} == {0: True, 1: False}


def test_negative_sale_ids_are_kept(spark):
    files = spark.createDataFrame([("p", '[{"sale_id": -5}, {"sale_id": "7"}, {"sale_id": "x"}]')], "path string, body string")
    assert [r.sale_id for r in json_array_scan(files.withColumn("modified_at", F.current_timestamp())).orderBy("position").collect()] == [-5, 7, None]


def made_up_messages(spark, n):
    return messages(spark, [(str(i), event_json(i, f"a{i}", "b", "c", "d", "e", f"p{i}", "1", "1", "g", "h")) for i in range(n)])


def test_equal_offsets_of_two_partitions_are_two_messages(spark, scratch):
    first = made_up_messages(spark, 3)
    second = first.withColumn("partition", F.lit(1).cast("int"))
    for loads in ([first.unionByName(second)], [first, second]):
        store = ParquetWarehouse(spark, scratch("warehouse"))
        for i, batch in enumerate(loads):
            store.load_messages(batch, f"load-{i}")
        assert [r.sale_id for r in store.loaded_facts().orderBy("sale_id").collect()] == list(range(1, 7))


def test_a_new_checkpoint_adds_only_new_messages(spark, scratch):
    store, folder = ParquetWarehouse(spark, scratch("warehouse")), scratch("topic")
    rows = made_up_messages(spark, 6)
    for part, checkpoint in ((rows.where("offset < 3"), scratch("one")), (rows.where("offset >= 3"), scratch("two"))):
        part.write.mode("append").parquet(folder)
        source = spark.readStream.schema(rows.schema).parquet(folder)
        start_warehouse_load(source, store, checkpoint, {"availableNow": True}).awaitTermination()
    assert sorted(r.offset for r in store.loaded_facts().collect()) == list(range(6))


# Made up for the test: texts whose exact value or whose mismatch takes long to find the plain way.
LONG_NUMBERS = [("1e-999999999", 0), ("1e999999999", None), ("0e999999999", 0), ("9" * 1_000_000 + "x", None), ("9" * 1_000_000, None),
                ("1.005" + "0" * 1_000_000, 1.01), ("0" * 1_000_000 + "1.5", 1.5), (" " * 100_000 + "x", None), (" 12.5\n", 12.5), ("-2.675", -2.68)]


@pytest.mark.parametrize("text,value", LONG_NUMBERS, ids=range(len(LONG_NUMBERS)))
def test_prices_of_any_text_are_read_quickly(spark, text, value):
    start = time.monotonic()
    got = spark.createDataFrame([(text,)], "t string").select(N.price(F.col("t"))).first()[0]
    assert (got if got is None else float(got)) == value and time.monotonic() - start < 12


def test_ids_end_with_their_last_digit(spark):
    rows = spark.createDataFrame([("123\n",), ("123",), (" 5\n",), ("1" * 1_000_000 + "x",)], "t string")
    assert [tuple(r) for r in rows.select(N.digits_to_long(F.col("t")), N.id_text_to_long(F.col("t"))).collect()] == [
        (None, 123), (123, 123), (None, 5), (None, None)]


@pytest.mark.parametrize("text,n", [("[1, 2]", 2), (" [ ] ", 0), ("[1] x", None), ("[1] x]", None), ("[1][2]", None), ("[1,]", None), ("[,1]", None),
                                    ('{"a": 1}', None), ("['a']", None), ("[NaN]", None), ('["]", {"a": 1, "a": 2}, null]', 3), ("[", None), (None, None)])
def test_only_one_whole_array_is_an_array(spark, text, n):
    got = spark.createDataFrame([(text,)], "t string").select(J.parse_array(F.col("t")).alias("a")).select("a", F.size("a").alias("n")).first()
    assert (None if got.a is None else got.n) == n


def test_large_arrays(spark):
    big = spark.range(1).select(F.lit("p").alias("path"), F.current_timestamp().alias("modified_at"), F.concat(
        F.lit('[{"sale_id": 1}'), F.repeat(F.lit(', {"sale_id": 2, "x": "' + "y" * 1000 + '"}'), 20_000), F.lit("]")).alias("body"))
    assert json_array_scan(big).agg(F.count("*"), F.sum("sale_id"), F.max("position")).first()[:] == (20_001, 40_001, 20_000)
