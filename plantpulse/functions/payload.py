"""Parsing and validation of JSON reading payloads as column expressions.

A payload is accepted when it is non-empty, valid UTF-8 and holds exactly one
JSON object in which ``id`` and ``time`` (when present and not null) are
strings or numbers and the three metrics are numbers.  The bare tokens
``NaN``, ``Infinity`` and ``-Infinity`` count as numbers.  Other keys are
ignored.  Rejected payloads get the first reason that applies:

``empty``       zero bytes
``not_utf8``    bytes that are not valid UTF-8
``not_object``  anything but one JSON object (truncated text, arrays, scalars)
``bad_type``    an object whose id, time or metric has the wrong JSON type

The hot path is a single typed ``from_json``.  Spark's typed parser is lenient
in three rare cases (a boolean or nested id read as text, a quoted ``"NaN"``
read as a number, and a wrong-typed metric that marks the whole record
corrupt), so only rows showing one of those symptoms are parsed a second time
into VARIANT fields, whose JSON types decide.  Everything stays in JVM
expressions under whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_FIELDS = ("motor_power", "pressure", "temperature")
TEXT_FIELDS = ("id", "time")

#: Options shared by both parses: strict JSON apart from NaN and Infinity.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

TYPED_SCHEMA = (
    "id STRING, time STRING, motor_power DOUBLE, pressure DOUBLE, "
    "temperature DOUBLE, _corrupt_record STRING"
)
VARIANT_SCHEMA = (
    "id VARIANT, time VARIANT, motor_power VARIANT, pressure VARIANT, "
    "temperature VARIANT, _corrupt_record STRING"
)

REASONS = ("empty", "not_utf8", "not_object", "bad_type")


def payload_text(value: Column) -> Column:
    """The payload bytes as text, NULL when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def single_object(text: Column) -> Column:
    """True when ``text`` (already known to start with one JSON object) holds nothing after it.

    Spark's JSON reader stops after the first complete value, so text after
    the object would otherwise go unnoticed.  When the only ``}`` is the last
    non-blank character (one linear regex test) the answer is immediate;
    only texts with more braces (nested objects, braces in strings, or
    something after the object) take the slow path: string literals are
    blanked, and a count of the open braces must fall to zero once, at the
    last character.  Objects may be nested to any depth.
    """
    plain = F.trim(F.regexp_replace(text, _STRING_LITERAL, '""'), F.lit(" \t\r\n"))
    braces = F.split(F.regexp_replace(plain, r"[^{}]+", ""), "")
    start = F.struct(F.lit(0).alias("open"), F.lit(0).alias("closed"))

    def step(state: Column, brace: Column) -> Column:
        now = state["open"] + F.when(brace == "{", 1).when(brace == "}", -1).otherwise(0)
        ends = F.when((brace == "}") & (now <= 0), 1).otherwise(0)
        return F.struct(now.alias("open"), (state["closed"] + ends).alias("closed"))

    single = plain.endswith("}") & (F.aggregate(braces, start, step)["closed"] == 1)
    return F.when(text.rlike(r"^[^}]*\}[ \t\r\n]*$"), F.lit(True)).otherwise(single)


def json_type(variant_field: Column) -> Column:
    """JSON type name of a VARIANT value (STRING, BIGINT, DECIMAL(p,s), ...)."""
    return F.call_function("schema_of_variant", variant_field)


def is_text_or_number(type_name: Column) -> Column:
    return type_name.isin("STRING", "BIGINT", "DOUBLE", "VOID") | type_name.startswith("DECIMAL")


def is_number(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "DOUBLE", "VOID") | type_name.startswith("DECIMAL")


def _looks_non_scalar(text_field: Column) -> Column:
    # What the typed parser yields for a boolean, object or array read as text.
    return text_field.isin("true", "false") | text_field.startswith("{") | text_field.startswith("[")


def _is_special(metric: Column) -> Column:
    return F.isnan(metric) | (F.abs(metric) == F.lit(float("inf")))


_NUMBER_TEXT = r'^(-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?|"(NaN|Infinity|-Infinity)")$'
_NUMBER_TOKEN = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)\s*[,}]"
_PIECES = r'("(?:[^"\\]++|\\.)*+"|[{}\[\]]|[^"{}\[\]]++)'


def top_level(text: Column) -> Column:
    """A JSON object without what is nested in it, however deep."""
    start = F.struct(F.lit(0).alias("open"), F.lit("{").alias("kept"))

    def step(state: Column, piece: Column) -> Column:
        opens, closes = piece.isin("{", "["), piece.isin("}", "]")
        kept = F.when((state["open"] == 1) & ~opens & ~closes, F.concat(state["kept"], piece)).otherwise(state["kept"])
        now = state["open"] + F.when(opens, 1).when(closes, -1).otherwise(0)
        return F.struct(now.alias("open"), kept.alias("kept"))

    pieces = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(1))
    return F.concat(F.aggregate(pieces, start, step)["kept"], F.lit("}"))


def as_sent(text: Column, typed_field: Column, name: str) -> Column:
    """A text field as sent: for a JSON number, its literal token.

    Spark's typed parse rewrites a number read as text (``10000000.0``
    becomes ``1.0E7``, a bare ``NaN`` becomes ``"NaN"``).  For the rare
    values that come back looking like a number the token is taken from the
    payload itself, from the last key of that name outside nested objects, and
    kept only when it is the same number; strings are returned unchanged.
    """
    flat = F.when(text.rlike(r"(?s)^[^{]*\{[^{\[]*$"), text).otherwise(top_level(text))
    token = F.regexp_extract(flat, r'(?s).*(?<!\\)"' + name + r'"\s*:\s*' + _NUMBER_TOKEN, 1)
    same = (token != "") & (
        (token.try_cast("double") == typed_field.try_cast("double"))
        | (typed_field == F.concat(F.lit('"'), token, F.lit('"')))
    )
    return F.when(typed_field.rlike(_NUMBER_TEXT) & same, token).otherwise(typed_field)


def typed_parse(text: Column) -> Column:
    """The hot-path parse: id and time as text, metrics as DOUBLE."""
    return F.from_json(text, TYPED_SCHEMA, JSON_OPTIONS)


def loose_parse(text: Column) -> Column:
    """The fallback parse: every field as VARIANT, keeping its JSON type."""
    return F.from_json(text, VARIANT_SCHEMA, JSON_OPTIONS)


def suspicious(value: Column, text: Column, typed: Column) -> Column:
    """Rows whose typed parse cannot be trusted without looking at JSON types."""
    flag = typed["_corrupt_record"].isNotNull()
    for name in TEXT_FIELDS:
        flag = flag | F.coalesce(_looks_non_scalar(typed[name]), F.lit(False))
    for name in METRIC_FIELDS:
        flag = flag | F.coalesce(_is_special(typed[name]), F.lit(False))
    return (F.length(value) > 0) & text.isNotNull() & typed.isNotNull() & flag


def reject_reason(value: Column, text: Column, typed: Column, loose: Column, single: Column) -> Column:
    """First reason that rejects a payload, NULL when it is accepted.

    ``text`` is :func:`payload_text` of ``value``, ``typed`` is
    :func:`typed_parse` of ``text``, ``loose`` is :func:`loose_parse` of
    ``text`` for :func:`suspicious` rows (NULL for the others) and
    ``single`` is :func:`single_object` of ``text``.  Compute each once
    upstream, in that order, so the second parse stays rare.
    """
    well_formed = loose.isNotNull() & loose["_corrupt_record"].isNull()
    text_type_bad = F.lit(False)
    for name in TEXT_FIELDS:
        text_type_bad = text_type_bad | F.coalesce(
            _looks_non_scalar(typed[name]) & ~is_text_or_number(json_type(loose[name])), F.lit(False)
        )
    quoted_special = F.lit(False)
    for name in METRIC_FIELDS:
        quoted_special = quoted_special | F.coalesce(
            _is_special(typed[name]) & ~is_number(json_type(loose[name])), F.lit(False)
        )
    return (
        F.when(F.length(value) == 0, F.lit("empty"))
        .when(text.isNull(), F.lit("not_utf8"))
        .when(typed.isNull(), F.lit("not_object"))
        .when(
            typed["_corrupt_record"].isNotNull(),
            F.when(well_formed & single, F.lit("bad_type")).otherwise(F.lit("not_object")),
        )
        .when(~single, F.lit("not_object"))
        .when(loose.isNotNull() & (text_type_bad | quoted_special), F.lit("bad_type"))
    )
