"""Report encode/decode round trips, latest-value merging, and exported-file handling."""

import json

from pyspark.sql import functions as F
from salewise.sources import files as FL

from .fixtures import event_json


def _report_messages(spark, texts):
    """Report topic records (topic, text) in order, offsets per topic."""
    rows, seen = [], {}
    for topic, text in texts:
        seen[topic] = seen.get(topic, -1) + 1
        rows.append((None, text, topic, seen[topic]))
    df = spark.createDataFrame(rows, "k string, v string, topic string, offset bigint")
    return df.select(F.col("k").cast("binary").alias("key"), F.col("v").cast("binary").alias("value"), "topic",
                     F.lit(0).alias("partition"), "offset")


def _files(spark, bodies):
    rows = [(f"f{i}.json", f"2026-04-0{i + 1} 00:00:00", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, m string, body string").select(
        "path", F.col("m").cast("timestamp_ntz").alias("modified_at"), "body")


def _bodies():
    a = event_json(1, "Ann", "Lee", "a@example.com", "Visa", "Toys", "Kite", "1.00", "0.50", "Ohio", "A")
    b = event_json("2", "Bo", "Ng", "b@example.com", "JCB", "Toys", "Pen", 2.5, 1, "Utah", "B", extra_field=[1])
    return [f"[{a}, null, 3, {b}]", "[]", f"[{a}", "[\n  " + a + "\n]"]


def test_json_array_scan_and_check(spark):
    files = _files(spark, _bodies())
    rows = sorted((r.path, r.position, r.sale_id, r.sale_price) for r in FL.json_array_scan(files).collect())
    assert rows == [("f0.json", 0, 1, "1.00"), ("f0.json", 3, 2, "2.5"), ("f3.json", 0, 1, "1.00")]
    check = {r.path: (r.is_array, r.elements, r.objects, r.accepted, r.rejected)
             for r in FL.sale_file_check(files).collect()}
    assert check == {"f0.json": (True, 4, 2, 2, 2), "f1.json": (True, 0, 0, 0, 0),
                     "f2.json": (False, None, None, None, None), "f3.json": (True, 1, 1, 1, 0)}


def test_event_messages_write_all_fields(spark):
    files = _files(spark, _bodies())
    msgs = FL.event_messages(FL.json_array_scan(files)).collect()
    for m in msgs:
        obj = json.loads(m.value)
        assert len(obj) == 16 and m.key == str(obj["sale_id"])


def test_one_array_is_read_by_several_tasks(spark, data_dir, tmp_path):
    # Made up for the test: braces, quotes and backslashes in strings, nested values, and elements that are not objects.
    tricky = ['[1, {"a": "}{\\\\\\"}"}, null, {"b": {"c": [{"d": 1}, {}]}}, [{"x": 1}], "}]", {"e": "\\\\"}, 2 ]', "[]", " [ 5 ]\n", '[{"a": 1}', '[{"a": 1}}]',
              '[{"a": 1},]', '[{"a": 1} {"b": 2}]', '{"a": [1]}', '[{"a": [1]', "", '[{"a": 1}, x]', '[\n{"a": "é"}\n,\n{"a": 2}\n]\n', '[{"a": 1}] 2']
    real = [r.body for r in spark.read.parquet(f"{data_dir}/sf0.001/sale_files.parquet").collect()]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}

    def rows(elements):
        return sorted(map(repr, elements.select("path", "position", F.col("_e").cast("string")).collect()))

    try:
        for bodies, split in ((tricky, "37"), (real, "4000")):
            folder = tmp_path / split
            folder.mkdir()
            for i, body in enumerate(bodies):
                (folder / f"{i}.json").write_text(body)
            want = rows(FL.array_elements(FL.read_json_files(spark, str(folder))))
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            spark.conf.set("spark.sql.files.openCostInBytes", "0")
            got = FL.split_array_elements(spark, str(folder))
            assert rows(got) == want and len(want) > 10
            for k, v in before.items():
                spark.conf.set(k, v)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
