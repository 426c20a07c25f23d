"""Readings: from message envelopes to typed, validated, de-duplicated rows.

Every job that works on readings starts here.  Parsing is a narrow projection
with no shuffle.  De-duplication of broker redeliveries shuffles on
``message_id`` after the payload has been parsed and projected, so only a few
dozen bytes per message cross the network, and Spark's map-side partial
aggregation collapses copies before the exchange (a message redelivered
millions of times still reaches its reducer once per map task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions.cache import per_context
from plantpulse.functions.payload import (
    as_sent,
    loose_parse,
    payload_text,
    reject_reason,
    single_object,
    suspicious,
    typed_parse,
)
from plantpulse.schemas import METRICS

READING_COLUMNS = ("message_id", "publish_ts", "id", "time", "motor_power", "pressure", "temperature")


@per_context
def _parse_stages(value: str) -> tuple[Column, Column, tuple[Column, Column], Column, list[Column]]:
    text = payload_text(F.col(value)).alias("_text")
    typed = typed_parse(F.col("_text")).alias("_typed")
    loose = F.when(suspicious(F.col(value), F.col("_text"), F.col("_typed")), loose_parse(F.col("_text"))).alias(
        "_loose"
    )
    single = F.when(F.col("_typed").isNotNull(), single_object(F.col("_text"))).alias("_single")
    reason = reject_reason(
        F.col(value), F.col("_text"), F.col("_typed"), F.col("_loose"), F.col("_single")
    ).alias("_reason")
    ok = F.col("_reason").isNull()
    texts = [F.when(ok, as_sent(F.col("_text"), F.col("_typed")[f], f)).alias(f) for f in ("id", "time")]
    numbers = [F.when(ok, F.col("_typed")[f]).alias(f) for f in ("motor_power", "pressure", "temperature")]
    fields = texts + numbers
    return text, typed, (loose, single), reason, fields


def with_parsed_payload(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_reason`` and the five reading fields parsed from ``value``.

    ``_reason`` is NULL for accepted payloads; reading fields are NULL for
    rejected ones.  All input columns are kept.  Each stage is its own
    projection: the optimizer keeps the parse in one place instead of
    inlining it into every field that reads it.
    """
    text, typed, loose, reason, fields = _parse_stages(value)
    staged = messages.select("*", text)
    staged = staged.select("*", typed)
    staged = staged.select("*", *loose)
    staged = staged.select("*", reason)
    keep = [c for c in messages.columns if c not in ("id", "time", "motor_power", "pressure", "temperature")]
    return staged.select(*keep, "_reason", *fields)


def rows_where(df: DataFrame, condition: Column, columns: list[str | Column]) -> DataFrame:
    """``columns`` of the rows of ``df`` meeting ``condition``, computed once.

    A plain ``where`` on a column computed by an expensive expression (a JSON
    parse) is pushed by the optimizer below the projection that computes it,
    inlining and repeating the expression for every row.  Emitting the kept
    rows through ``inline`` stops that: a filter is never pushed below a
    generator, so the expression runs once per row.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def split_parsed(parsed: DataFrame, accepted: bool, columns: list[str | Column]) -> DataFrame:
    """Rows of a :func:`with_parsed_payload` frame that were accepted (or rejected)."""
    cond = F.col("_reason").isNull() if accepted else F.col("_reason").isNotNull()
    return rows_where(parsed, cond, columns)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed readings, redeliveries kept.

    Columns: message_id, publish_ts, id, time, motor_power, pressure,
    temperature.  Together with :func:`reject_messages` every input row
    appears exactly once.
    """
    parsed = with_parsed_payload(messages.select("message_id", "value", "publish_ts"))
    return split_parsed(parsed, True, list(READING_COLUMNS))


def reject_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages, unchanged, with the first reason that applies."""
    parsed = with_parsed_payload(messages.select("message_id", "publish_ts", "value"))
    return split_parsed(parsed, False, ["message_id", "publish_ts", "value", F.col("_reason").alias("reason")])


_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.TimestampType, T.TimestampNTZType, T.DateType)


def dedupe_copies(df: DataFrame, key: str = "message_id") -> DataFrame:
    """One row per ``key`` where rows sharing the key are exact copies.

    Text columns join the grouping key (copies agree on them) and
    fixed-width columns are carried with ``first``, so Spark plans a hash
    aggregate with a map-side partial step instead of sorting every row.
    Maps cannot be grouping keys, so their entries are.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if maps:
        once = dedupe_copies(df.withColumns({m: F.map_entries(m) for m in maps}), key)
        return once.withColumns({m: F.map_from_entries(m) for m in maps})
    keys, carried = [key], []
    for f in df.schema.fields:
        if f.name == key:
            continue
        if isinstance(f.dataType, _FIXED_WIDTH):
            carried.append(f.name)
        else:
            keys.append(f.name)
    if not carried:
        return df.distinct() if len(keys) == len(df.columns) else df.dropDuplicates([key])
    out = df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in carried])
    return out.select(*df.columns)


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``; redeliveries repeat the whole row, so any copy serves."""
    return dedupe_copies(messages, "message_id")


def readings(
    messages: DataFrame, extra: tuple[str, ...] = (), columns: tuple[str, ...] = READING_COLUMNS
) -> DataFrame:
    """Accepted readings, each ``message_id`` once.

    A reading id resent under a new message id counts again: only broker
    redeliveries collapse.  ``columns`` picks the reading columns to keep
    (message_id is always kept) and ``extra`` names envelope columns to carry
    along (``ordering_key``, for instance); keeping only what a job needs
    keeps the de-duplication shuffle narrow.
    """
    cols = ["message_id", "value", "publish_ts", *extra]
    parsed = with_parsed_payload(messages.select(*cols))
    keep = ["message_id", *[c for c in columns if c != "message_id"], *extra]
    accepted = split_parsed(parsed, True, keep)
    return dedupe_copies(accepted, "message_id")


def extract_metrics(parsed: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Long form: one row per reading and metric, NULL and NaN kept as they are."""
    ids = [c for c in ("message_id", "publish_ts") if c in parsed.columns]
    return parsed.unpivot(ids, list(metrics), "metric", "value")


def metric_array(metrics: tuple[str, ...] = METRICS) -> Column:
    """``array<struct<metric, value>>`` of the metric columns, for ``inline``."""
    return F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
