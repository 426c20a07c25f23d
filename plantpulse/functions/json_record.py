"""Strict parsing of small JSON records with declared field kinds.

Each field is declared ``string`` (JSON strings only), ``number`` (JSON
numbers, with NaN and Infinity) or ``text`` (strings or numbers, numbers kept
as their JSON text).  The record must be exactly one JSON object; missing or
null fields are NULL and other keys are ignored.  Fields are parsed as
VARIANT so their JSON type can be checked; this is meant for low-volume
records such as alerts.  High-volume reading payloads use the faster parser
in :mod:`plantpulse.functions.payload`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantpulse.functions.payload import JSON_OPTIONS, is_number, is_text_or_number, json_type, single_object

BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def strict_base64(text: Column) -> Column:
    """Bytes of standard, padded Base64 text without line breaks; NULL otherwise."""
    return F.when(text.rlike(BASE64_PATTERN), F.unbase64(text))


def _type_ok(kind: str, type_name: Column) -> Column:
    if kind == "string":
        return type_name.isin("STRING", "VOID")
    if kind == "number":
        return is_number(type_name)
    return is_text_or_number(type_name)


def _value(kind: str, field: Column) -> Column:
    if kind == "number":
        return F.try_variant_get(field, "$", "double")
    return field.cast("string")


def parse_record(value: Column, fields: dict[str, str]) -> Column:
    """Parse UTF-8 JSON bytes into ``struct<reason, *fields>``.

    ``reason`` is NULL for accepted records and otherwise 'empty',
    'not_utf8', 'not_object' or 'bad_type'.
    """
    text = F.when(F.is_valid_utf8(value.cast("string")), value.cast("string"))
    schema = ", ".join(f"`{name}` VARIANT" for name in fields) + ", _corrupt_record STRING"
    parsed = F.from_json(text, schema, JSON_OPTIONS)
    type_ok = F.lit(True)
    for name, kind in fields.items():
        type_ok = type_ok & F.coalesce(_type_ok(kind, json_type(parsed[name])), F.lit(True))
    reason = (
        F.when(F.length(value) == 0, F.lit("empty"))
        .when(text.isNull(), F.lit("not_utf8"))
        .when(parsed.isNull() | parsed["_corrupt_record"].isNotNull() | ~single_object(text), F.lit("not_object"))
        .when(~type_ok, F.lit("bad_type"))
    )
    return F.struct(reason.alias("reason"), *[_value(kind, parsed[name]).alias(name) for name, kind in fields.items()])
