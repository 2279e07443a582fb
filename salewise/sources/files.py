"""Exported sale files: JSON arrays of sale events.

A file is one row ``(path, modified_at, body)``; ``read_json_files`` builds such rows from
a folder (each file read whole, as one task). Parsing uses the strict VARIANT parser; the
array is parsed once per file and unnested with a generator, so per-element work never
re-parses the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salewise.functions import json_text as J
from salewise.functions import numbers as N
from salewise.operators.ordering import exclusive_prefix_sum
from salewise.schemas import EVENT_FIELDS
from salewise.sources.scratch import stage

_ELEMENT_STRUCT = "struct<sale_id: variant, " + ", ".join(f"{f}: variant" for f in EVENT_FIELDS) + ">"
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as (path, modified_at, body), each read whole."""
    return (
        spark.read.format("text").option("wholetext", "true").load(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("value").alias("body"),
        )
    )


def _array(body: Column) -> Column:
    return J.parse_array(body)


def parsed_arrays(files: DataFrame) -> DataFrame:
    """Adds ``_arr``: the body as an array of variants (NULL unless one JSON array)."""
    return files.select("path", "modified_at", F.explode(F.array(_array(F.col("body")))).alias("_arr"))


def sale_id_of(v: Column) -> Column:
    """A JSON integer, or a string of digits, as bigint; anything else NULL."""
    text = J.variant_text(v)
    is_int = F.schema_of_variant(v).isin(_INTEGER_TYPES)
    is_str = F.schema_of_variant(v) == "STRING"
    return F.when(is_int, F.try_variant_get(v, "$", "bigint")).when(is_str, N.digits_to_long(text))


def array_elements(files: DataFrame) -> DataFrame:
    """One row per element of every body that is a JSON array: path, modified_at,
    position (0-based) and ``_e`` (the element as a variant)."""
    return parsed_arrays(files).select("path", "modified_at", F.posexplode("_arr").alias("position", "_e"))


def split_array_elements(spark: SparkSession, path: str) -> DataFrame:
    """The elements of every JSON array file under ``path``, each file read by as many tasks as it has splits.

    Same rows as :func:`array_elements` of :func:`read_json_files`, also for files far beyond the size of
    one string. Files are read in fragments that end with a closing brace. Whether a fragment begins inside a
    string, and how deep, follows from the quotes and brackets before it, which are summed up per split
    first. Fragments up to a brace that leads back to the outer array then make up an element.
    """
    fragments = spark.read.format("text").option("lineSep", "}").load(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("text"))
    between = F.split(F.regexp_replace("text", r"(?s)\\.", ""), '"')  # every other part lies in a string

    def depth(odd: int) -> Column:
        part = F.array_join(F.filter(between, lambda x, i: i % 2 == odd), "")
        ends_outside = (F.size(between) - 1 + odd) % 2 == 0
        opened, closed = (F.length(part) - F.length(F.translate(part, marks, "")) for marks in ("[{", "]}"))
        return opened - closed - ends_outside.cast("int")  # the brace that ended the fragment

    own = Window.partitionBy("path", "split").orderBy("id")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    read = fragments.withColumns({"quotes": F.size(between) - 1, "outside": depth(0), "inside": depth(1)})
    read = read.withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    read = read.withColumns({"if_outside": F.when(F.col("odd") == 0, F.col("outside")).otherwise(F.col("inside")),
                             "if_inside": F.when(F.col("odd") == 1, F.col("outside")).otherwise(F.col("inside"))}).drop("outside", "inside")

    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = read.groupBy("path", "split").agg(*[F.sum(c).alias(c) for c in ("quotes", "if_outside", "if_inside")])
    splits = splits.withColumn("in_string", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    moved = F.when(F.col("in_string") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    splits = splits.select("path", "split", "in_string", F.coalesce(F.sum(moved).over(earlier), F.lit(0)).alias("start_depth"))
    placed = read.join(splits, ["path", "split"]).withColumn("depth", F.col("start_depth") + F.sum(moved).over(own))
    ends = (F.col("depth") == 1) & ((F.col("in_string") + F.col("odd") + F.col("quotes")) % 2 == 0)
    placed = placed.select("path", "modified_at", "split", "id", "text", ends.cast("int").alias("ends"))
    numbered = exclusive_prefix_sum(placed, "split", ["id"], "ends", "element", within=["path"])

    pieces = F.transform(F.sort_array(F.collect_list(F.struct("split", "id", "text"))), lambda x: x.text)
    whole = numbered.groupBy("path", "modified_at", "element").agg(F.array_join(pieces, "}").alias("text"), F.max("ends").alias("closed"))
    # After the first element, a comma takes the place of the bracket; the end of the file has the closing one.
    tail, space = F.col("closed") == 0, r"[ \t\r\n]*"
    text = F.when(F.col("element") == 0, F.col("text")).when(tail & F.col("text").rlike(rf"^{space}\]{space}$"), "[]").when(
        F.col("text").rlike(rf"^{space},") & ~(tail & F.col("text").rlike(rf"^{space},{space}\]")), F.regexp_replace("text", rf"^{space},", "["))
    arrays = whole.select("path", "modified_at", "element", "closed", F.explode(F.array(J.parse_array(
        F.when(F.col("closed") == 1, F.concat(text, F.lit("}]"))).otherwise(text)))).alias("_arr"))
    arrays = stage(arrays.withColumns({"n": F.coalesce(F.size("_arr"), F.lit(0)), "range": F.floor(F.col("element") / (1 << 16))}), "elements")
    # A file is an array if all parts are, and the last one has the closing bracket.
    valid = arrays.groupBy("path").agg(F.bool_and(F.col("_arr").isNotNull()).alias("parsed"), F.min("closed").alias("open")).where("parsed and open = 0")
    started = exclusive_prefix_sum(arrays.drop("_arr"), "range", ["element"], "n", "start", within=["path"]).select("path", "element", "start")
    return arrays.join(valid, "path", "left_semi").join(started, ["path", "element"]).select(
        "path", "modified_at", "start", F.posexplode("_arr").alias("_k", "_e")).select(
        "path", "modified_at", (F.col("start") + F.col("_k")).cast("int").alias("position"), "_e")


def json_array_scan(files: DataFrame) -> DataFrame:
    """Typed sale rows of every object element: path, position, sale_id, 15 text fields."""
    return typed_rows(array_elements(files))


def typed_rows(elements: DataFrame) -> DataFrame:
    """The sale rows among array elements."""
    el = elements.withColumn("_s", F.try_variant_get(F.col("_e"), "$", _ELEMENT_STRUCT))
    objects = el.where(F.col("_s").isNotNull())
    return objects.select(
        "path",
        F.col("position").cast("int").alias("position"),
        sale_id_of(F.col("_s.sale_id")).alias("sale_id"),
        *[J.variant_text(F.col("_s")[f]).alias(f) for f in EVENT_FIELDS],
    )


def sale_file_check(files: DataFrame) -> DataFrame:
    """Per file: is_array, elements, objects, accepted (objects the loader would accept)
    and rejected = elements - accepted; counts NULL when the body is not one array."""
    arrays = parsed_arrays(files).select(
        "path", F.when(F.col("_arr").isNotNull(), F.size("_arr")).cast("bigint").alias("elements"), "_arr"
    )
    el = arrays.select("path", "elements", F.explode_outer("_arr").alias("_e"))
    e = F.col("_e")
    checked = el.select("path", "elements", J.is_object(e).alias("_obj"),
                        J.rejection(e, {f: J.field_text(e, f) for f in EVENT_FIELDS}).alias("_reason"))
    per_file = checked.groupBy("path", "elements").agg(
        F.sum(F.col("_obj").cast("int")).alias("_objects"),
        F.sum((F.col("_obj") & F.col("_reason").isNull()).cast("int")).alias("_accepted"),
    )
    return per_file.select(
        "path",
        F.col("elements").isNotNull().alias("is_array"),
        "elements",
        F.when(F.col("elements").isNotNull(), F.coalesce(F.col("_objects"), F.lit(0))).cast("bigint").alias("objects"),
        F.when(F.col("elements").isNotNull(), F.coalesce(F.col("_accepted"), F.lit(0))).cast("bigint").alias("accepted"),
        F.when(F.col("elements").isNotNull(), F.col("elements") - F.coalesce(F.col("_accepted"), F.lit(0)))
        .cast("bigint").alias("rejected"),
    )


def with_starts(files: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``_start`` to ``files``: the sum of ``sizes`` (``path, modified_at, _n``) over all earlier files.

    Files are ordered by ``modified_at``, then path. Only those small columns are sorted; what the
    files hold stays out of the window. It looks far smaller to the planner than it is, so ``files`` are
    never broadcast, which would take them whole through the driver.
    """
    day = F.datediff(F.to_date("modified_at"), F.lit("1970-01-01")).cast("bigint")
    starts = exclusive_prefix_sum(sizes.select("path", "modified_at", F.col("_n").cast("bigint").alias("_n"), day.alias("_day")),
                                  "_day", ["modified_at", "path"], "_n", "_start")
    return files.hint("merge").join(starts.select("path", "_start"), "path")


def element_positions(files: DataFrame) -> DataFrame:
    """``path, _start``: how many array elements all earlier files hold."""
    arrays = parsed_arrays(files).where(F.col("_arr").isNotNull())
    return with_starts(files.select("path"), arrays.select("path", "modified_at", F.size("_arr").alias("_n")))


def with_element_starts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``_start`` of :func:`element_positions` to ``rows`` that were read from ``files``."""
    return rows.hint("merge").join(element_positions(files), "path")


def event_messages(rows: DataFrame) -> DataFrame:
    """Typed sale rows -> (path, position, key, value): key is the sale id as text, value
    the event as one JSON object with all 16 fields, nulls written out."""
    event = F.struct(F.col("sale_id"), *[F.col(f) for f in EVENT_FIELDS])
    return rows.select(
        "path",
        "position",
        F.col("sale_id").cast("string").alias("key"),
        F.to_json(event, {"ignoreNullFields": "false"}).alias("value"),
    )


def replay_messages(files: DataFrame) -> DataFrame:
    """Messages a replay publishes, numbered in publish order.

    Files are taken by (modified_at, path), elements in array order; every object
    element becomes one message (key: its sale_id as text, a JSON integer as digits and
    a string verbatim; value: the element as JSON, unknown fields and nulls included).
    ``seq`` is the 0-based publish position: each file's first seq is the number of
    objects in all earlier files, plus the element's rank among the file's objects.
    """
    arrays = parsed_arrays(files)
    indexed = F.transform("_arr", lambda e, i: F.struct(i.alias("position"), e.alias("e")))
    objects = F.filter(indexed, lambda x: F.try_variant_get(x["e"], "$", "map<string, variant>").isNotNull())
    per_file = arrays.where(F.col("_arr").isNotNull()).select("path", "modified_at", objects.alias("_objs"))
    started = with_starts(per_file, per_file.select("path", "modified_at", F.size("_objs").alias("_n")))
    out = started.select("path", "_start", F.posexplode("_objs").alias("_k", "_o"))
    key_v = F.try_variant_get(F.col("_o.e"), "$.sale_id", "variant")
    key = F.when(F.schema_of_variant(key_v).isin(_INTEGER_TYPES + ["STRING"]), J.variant_text(key_v)).when(
        key_v.isNotNull() & (F.schema_of_variant(key_v) != "VOID"), F.to_json(key_v)
    )
    return out.select(
        (F.col("_start") + F.col("_k")).cast("bigint").alias("seq"),
        key.alias("key"),
        F.to_json(F.col("_o.e")).alias("value"),
        "path",
        F.col("_o.position").cast("int").alias("position"),
    )


def bad_files(files: DataFrame) -> DataFrame:
    """Files whose body is not one JSON array (reported by a replay, which goes on)."""
    return parsed_arrays(files).where(F.col("_arr").isNull()).select("path", "modified_at")
