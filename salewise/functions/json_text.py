"""Column functions for strict JSON handling.

All JSON in this library is parsed with Spark's VARIANT parser (``try_parse_json``): it is
strict RFC 8259 (no single quotes, no NaN, no unquoted names), keeps numbers exactly, and
distinguishes an absent field (SQL NULL) from an explicit JSON null (a variant null).

A message is parsed once into a variant, and each field that a job uses is read from it by
path (see ``salewise.operators.events.parsed`` for how the parse is kept to one per message).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from salewise.schemas import EVENT_FIELDS, MAX_FIELD_CHARS

MAX_JSON_BYTES = 128 << 20  # the largest VARIANT
END_MARK = "end of the JSON text"


def utf8_text(col: Column) -> Column:
    """Binary message payload -> text; a null payload or one that isn't UTF-8 gives null."""
    return F.try_validate_utf8(col.cast("string"))


def whole_value(text: Column) -> Column:
    """An array of one VARIANT with the text's JSON value at ``$[0]``; empty when the text is not one valid JSON value.

    The parser ignores what follows a value, so the text is read as the first of two array
    elements; nothing but one whole value leaves the second in its place. Of a repeated field
    name the last value holds. Text too long for a VARIANT stops the job rather than count as
    invalid.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    whole = F.when(F.octet_length(text) < MAX_JSON_BYTES, text).otherwise(F.when(text.isNotNull(), F.raise_error(
        F.lit(f"JSON text of {MAX_JSON_BYTES} bytes or more can't be read; split the file"))))
    pair = F.try_parse_json(F.concat(F.lit("["), whole, F.lit(f',"{END_MARK}"]')))
    return F.filter(F.array(pair), lambda p: F.try_variant_get(p, "$[1]", "string") == END_MARK)


def parse(text: Column) -> Column:
    """Text -> VARIANT, or NULL when the text is not one valid JSON value."""
    return F.try_variant_get(F.get(whole_value(text), F.lit(0)), "$[0]", "variant")


def parse_array(text: Column) -> Column:
    """Text -> array of one VARIANT per element, or NULL when the text is not one valid JSON array.

    Only a single element must fit in a VARIANT, so the text may be as long as a string can be. The
    parser ignores what follows an array; so a last element is added, which is missing if the array
    ended before the text did.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.btrim(text, F.lit(" \t\n\r"))
    marked = F.when(body.endswith("]"), F.concat(F.substring(body, F.lit(1), F.length(body) - 1), F.lit(f',"{END_MARK}"]')))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(marked, "array<variant>", strict)
    none = F.array().cast("array<variant>")
    whole = F.filter(F.array(elements), lambda a: F.try_variant_get(F.try_element_at(a, F.lit(-1)), "$", "string") == END_MARK)
    cut = F.get(F.transform(whole, lambda a: F.slice(a, F.lit(1), F.size(a) - 1)), F.lit(0))
    return F.when(body.rlike(r"^\[[ \t\n\r]*+\]\z"), none).otherwise(cut)


def variant_text(v: Column) -> Column:
    """A variant as text: strings verbatim, numbers as the text of their value, nested
    values as JSON text, JSON null as NULL."""
    return F.try_variant_get(v, "$", "string")


def field_text(v: Column, field: str, at: str = "$") -> Column:
    """A field, as text, of the object at path ``at`` of ``v``; NULL if there is no object or no such field."""
    return F.try_variant_get(v, f"{at}.{field}", "string")


def is_object(v: Column, at: str = "$") -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, at, "variant")).startswith("OBJECT<"), F.lit(False))


def rejection(v: Column, text: dict[str, Column], at: str = "$") -> Column:
    """The loader's first failing check of the event at path ``at`` of ``v``, or NULL for an acceptable one.

    not_json (null payload, invalid JSON or not an object), missing_field (a declared field
    absent; an explicit null counts as present), too_long (a field over the warehouse column
    width, counted in code points). ``text`` has the fields' :func:`field_text`; only where that
    is null must the variant tell whether the field is there.
    """
    def lacks_one(fields: list[Column]) -> Column:
        return F.exists(F.array(*fields), lambda x: x.isNull())

    longest = F.greatest(*[F.length(text[f]) for f in EVENT_FIELDS])
    missing = lacks_one([text[f] for f in EVENT_FIELDS]) & lacks_one(
        [F.try_variant_get(v, f"{at}.{f}", "variant") for f in EVENT_FIELDS])
    return (F.when(missing, F.when(is_object(v, at), F.lit("missing_field")).otherwise(F.lit("not_json")))
            .when(longest > MAX_FIELD_CHARS, F.lit("too_long")))
