"""Decoding raw JSON request bodies into typed requests.

A body is parsed once into a struct of six VARIANT fields, so each field's
JSON type is known: absent fields (SQL null) take the service's defaults, an
explicit JSON null or a value of the wrong type makes the body invalid.
Unknown keys are ignored and a repeated key takes its last value.  All of it
runs as built-in expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Request fields in the order the service declares them, with their defaults.
REQUEST_FIELDS = (
    "customer_id",
    "country_code",
    "last_order_ts",
    "first_order_ts",
    "total_orders",
    "segment_name",
)
DEFAULTS = {
    "customer_id": 123,
    "country_code": "Peru",
    "last_order_ts": "2018-05-03 00:00:00",
    "first_order_ts": "2017-05-03 00:00:00",
    "total_orders": 15,
    "segment_name": "frequent_segment",
}
INTEGER_FIELDS = ("customer_id", "total_orders")

_VARIANT_SCHEMA = "struct<" + ", ".join(f"{f}: variant" for f in REQUEST_FIELDS) + ">"
_TEXT_SCHEMA = "struct<" + "".join(f"{f}: string, " for f in REQUEST_FIELDS) + "_damaged: string>"
_STRICT = {"columnNameOfCorruptRecord": "_damaged", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"

ABSENT, NULL, BAD_TYPE, OK = "absent", "null", "bad_type", "ok"


def _is_json_object(body: Column) -> Column:
    """Whether the whole text is one JSON object by the strict grammar.

    Spark's readers stop at the end of the first value. Text behind it shows when
    the body is wrapped as an array's only item and as a field of an object.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"k":'), body, F.lit("}"))).isNotNull()
    strict = F.from_json(body, _TEXT_SCHEMA, _STRICT)["_damaged"].isNull()
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone & inside & strict, F.lit(False))


def _field_value(field: str) -> Column:
    """Typed value of one field from its staged ``__type`` and ``__text`` columns."""
    jtype = F.col(f"{field}__type")
    text = F.col(f"{field}__text")
    if field in INTEGER_FIELDS:
        from_text = F.when((jtype == "STRING") & text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("bigint"))
        return F.when(jtype.isin(*_INTEGER_TYPES), F.col(f"{field}__bigint")).otherwise(from_text)
    return F.when(jtype == "STRING", text)


def _field_state(field: str) -> Column:
    """absent, null, bad_type or ok, from the staged columns of one field."""
    return (
        F.when(F.col(f"{field}__absent"), F.lit(ABSENT))
        .when(F.col(f"{field}__is_null"), F.lit(NULL))
        .when(F.col(f"{field}__value").isNull(), F.lit(BAD_TYPE))
        .otherwise(F.lit(OK))
    )


def inspect_bodies(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``readable`` and, per request field, ``<field>__state`` and ``<field>__value``.

    ``readable`` is true when the body is a well-formed JSON object.  The
    body is parsed once; each field's JSON type, text and integer reading
    are projected as columns before the value and state are derived from
    them, so no expression is repeated inside another (small plans, and
    each piece evaluated once per row).
    """
    body = F.col(body_col)
    parsed = df.withColumns(
        {
            "__parsed": F.from_json(body, _VARIANT_SCHEMA),
            "readable": _is_json_object(body),
            "__keys": F.json_object_keys(body),
        }
    )
    staged = {}
    for field in REQUEST_FIELDS:
        v = F.col("__parsed").getField(field)
        staged[f"{field}__type"] = F.schema_of_variant(v)
        staged[f"{field}__text"] = F.try_variant_get(v, "$", "string")
        staged[f"{field}__absent"] = ~F.array_contains("__keys", field)
        staged[f"{field}__is_null"] = F.coalesce(F.is_variant_null(v), F.lit(False))
        if field in INTEGER_FIELDS:
            staged[f"{field}__bigint"] = F.try_variant_get(v, "$", "bigint")
    typed = parsed.withColumns(staged)
    values = typed.withColumns({f"{field}__value": _field_value(field) for field in REQUEST_FIELDS})
    states = values.withColumns(
        {f"{field}__state": F.when(F.col("readable"), _field_state(field)) for field in REQUEST_FIELDS}
    ).withColumns({f"{field}__value": F.when(F.col("readable"), F.col(f"{field}__value")) for field in REQUEST_FIELDS})
    helpers = ["__parsed", "__keys"] + [c for c in staged]
    return states.drop(*helpers)


def body_is_valid() -> Column:
    """Validity over the columns added by ``inspect_bodies``."""
    ok = F.col("readable")
    for field in REQUEST_FIELDS:
        ok = ok & F.col(f"{field}__state").isin(ABSENT, OK)
    return F.coalesce(ok, F.lit(False))


def decoded_fields() -> list[Column]:
    """The six typed request fields (defaults applied), null when the body is invalid."""
    valid = body_is_valid()
    out = []
    for field in REQUEST_FIELDS:
        state = F.col(f"{field}__state")
        value = F.when(state == ABSENT, F.lit(DEFAULTS[field])).otherwise(F.col(f"{field}__value"))
        dtype = "bigint" if field in INTEGER_FIELDS else "string"
        out.append(F.when(valid, value).cast(dtype).alias(field))
    return out


def decode_request_bodies(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Raw bodies to ``valid`` plus the six typed request fields.

    Other columns of ``bodies`` (request id, arrival time) are kept in front.
    """
    keep = [c for c in bodies.columns if c != body_col]
    inspected = inspect_bodies(bodies, body_col)
    return inspected.select(*keep, body_is_valid().alias("valid"), *decoded_fields())


def body_problems() -> Column:
    """Array of validation problems: ``unreadable`` alone, or per-field
    ``<field>_absent``, ``<field>_null`` and ``<field>_bad_type``."""
    per_field = [
        F.when(F.col(f"{field}__state") != OK, F.concat(F.lit(field + "_"), F.col(f"{field}__state")))
        for field in REQUEST_FIELDS
    ]
    return F.when(~F.col("readable"), F.array(F.lit("unreadable"))).otherwise(
        F.filter(F.array(*per_field), lambda p: p.isNotNull())
    )


def rejection_reason() -> Column:
    """First reason a body is invalid: unreadable, null_field or bad_type; null if valid."""
    states = [F.col(f"{field}__state") for field in REQUEST_FIELDS]
    any_null = F.lit(False)
    any_bad = F.lit(False)
    for s in states:
        any_null = any_null | (s == NULL)
        any_bad = any_bad | (s == BAD_TYPE)
    return (
        F.when(~F.col("readable"), F.lit("unreadable"))
        .when(any_null, F.lit("null_field"))
        .when(any_bad, F.lit("bad_type"))
    )


def problem_counts(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Distinct request ids per validation problem (``problem, requests``).

    Problems are exploded per body and reduced to distinct (problem, id)
    pairs with a partial aggregation, so repeated deliveries of one request
    collapse map-side before the shuffle.
    """
    inspected = inspect_bodies(bodies, body_col)
    problems = inspected.select("request_id", F.explode(body_problems()).alias("problem"))
    return problems.distinct().groupBy("problem").agg(F.count(F.lit(1)).alias("requests"))
