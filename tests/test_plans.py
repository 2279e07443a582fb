"""Plan checks: built-in operators only, pruned scans, no global windows over events."""

import contextlib
import io
import re

import pytest

from salewise.plans import event_path, loading, warehouse_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [event_path.sales_by_category, event_path.total_sales_summary,
                                 warehouse_path.warehouse_dashboard_job,
                                 loading.natural_key_lookup])
def test_no_python_in_plans(spark, data_dir, job):
    plan = _physical(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_scan_reads_only_the_payload(spark, data_dir):
    text = _formatted(event_path.sales_by_category(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", text)
    assert len(schemas) == 1
    columns = {c.split(":")[0] for c in schemas[0].split(",")}
    # the payload, plus the offset when a small input is spread over all cores
    assert "value" in columns and columns <= {"value", "offset"}


def test_report_aggregates_partially_before_the_shuffle(spark, data_dir):
    text = _formatted(event_path.sales_by_category(spark, f"{data_dir}/sf0.001"))
    assert "partial_sum" in text and "Exchange" in text


def test_warehouse_reports_count_facts_before_joining(spark, data_dir):
    text = _formatted(warehouse_path.wh_sales_by_state(spark, f"{data_dir}/sf0.001"))
    tree = text.split("\n\n")[0]
    assert "HashAggregate" in tree.split("Join")[-1]



def test_dashboard_reads_the_facts_once(spark, data_dir):
    df = warehouse_path.warehouse_dashboard_job(spark, f"{data_dir}/sf0.001")
    text = _formatted(df)
    assert "wh_sales.parquet" not in text  # the facts were read once, into the staged counts


def test_purchases_are_not_broadcast(spark, data_dir):
    from salewise.operators import events as E
    from salewise.operators.recommendations import common_buyers, purchases
    from salewise.sources.tables import sale_messages

    common, _ = common_buyers(purchases(E.decode(sale_messages(spark, f"{data_dir}/sf0.001"))))
    assert "SortMergeJoin [email" in _physical(common) and "Broadcast" not in _physical(common)


def test_exported_events_are_not_broadcast(spark, data_dir):
    from salewise.sources import files as FL
    from salewise.sources.tables import sale_files

    files = sale_files(spark, f"{data_dir}/sf0.001")
    for placed in (FL.with_element_starts(FL.event_messages(FL.json_array_scan(files)), files), FL.replay_messages(files)):
        assert "SortMergeJoin [path" in _physical(placed)
