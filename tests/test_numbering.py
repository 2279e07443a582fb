"""Dense arrival-order ids and the range-wise ordered helpers, against sequential models."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salewise.operators.numbering import assign_dense_ids, max_id
from salewise.operators.ordering import exclusive_prefix_sum, running_max_before


@settings(max_examples=8, deadline=None)
@given(st.sets(st.integers(0, 5000), min_size=0, max_size=60), st.integers(0, 100), st.sampled_from([1, 7, 64, 1 << 20]))
def test_dense_ids_follow_order(spark, offsets, base, width):
    df = spark.createDataFrame([(o,) for o in offsets], "o bigint")
    b = spark.createDataFrame([(base,)], "_base bigint")
    got = sorted((r.o, r.id) for r in assign_dense_ids(df, "o", b, "id", width).collect())
    assert got == [(o, base + i + 1) for i, o in enumerate(sorted(offsets))]


def test_max_id_of_empty_table_is_zero(spark):
    empty = spark.createDataFrame([], "id bigint")
    assert max_id(empty, "id").first()["_base"] == 0


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=50), st.sampled_from([1, 5, 1 << 20]))
def test_running_max_before(spark, values, width):
    df = spark.createDataFrame(list(enumerate(values)), "o bigint, v bigint")
    got = dict((r.o, r.h) for r in running_max_before(df, "o", "v", "h", width).collect())
    for i in range(len(values)):
        assert got[i] == (max(values[:i]) if i else None)


def test_exclusive_prefix_sum(spark):
    rows = [(0, "b", 3), (0, "a", 2), (1, "c", 0), (2, "d", 5), (2, "e", 1)]
    df = spark.createDataFrame(rows, "r bigint, k string, w bigint")
    got = {r.k: r.s for r in exclusive_prefix_sum(df, "r", ["k"], "w", "s").collect()}
    assert got == {"a": 0, "b": 2, "c": 5, "d": 5, "e": 10}


def test_row_numbers_are_partitioned_by_range(spark):
    df = spark.range(1000).withColumnRenamed("id", "o")
    b = spark.createDataFrame([(0,)], "_base bigint")
    numbered = assign_dense_ids(df, "o", b, "id").select(F.col("id"))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    row_number_windows = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert row_number_windows and all(re.search(r"\], \[_range#\d+L?\]", w) for w in row_number_windows)
