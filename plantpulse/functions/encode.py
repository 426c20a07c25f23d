"""JSON encoding of readings and alerts as message payloads.

Spark's ``to_json`` writes doubles with Java's round-tripping notation
(``46.5``, ``1.0E30``) but quotes the non-finite ones (``"NaN"``).  Payloads
carry them as the bare tokens ``NaN``, ``Infinity`` and ``-Infinity``, which
the payload parser and common JSON readers take as numbers, so the quotes are
removed for the numeric keys only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def clock_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` text of a timestamp (session zone, UTC here)."""
    return F.date_format(ts, CLOCK_FORMAT)


def _unquote_non_finite(json_text: Column, numeric_keys: tuple[str, ...]) -> Column:
    out = json_text
    for key in numeric_keys:
        out = F.regexp_replace(out, f'"{key}":"(NaN|Infinity|-Infinity)"', f'"{key}":$1')
    return out


def json_payload(fields: list[Column], numeric_keys: tuple[str, ...], keep_nulls: bool = True) -> Column:
    """UTF-8 JSON bytes of one object with ``fields`` in order.

    NULL fields are written as ``null`` when ``keep_nulls`` is set.  Numbers in
    ``numeric_keys`` that are NaN or infinite are written as bare tokens.
    """
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false" if keep_nulls else "true"})
    return _unquote_non_finite(text, numeric_keys).cast("binary")


def reading_payload() -> Column:
    """Payload of a reading: id, time, motor_power, pressure, temperature."""
    return json_payload(
        [F.col("id"), F.col("time"), F.col("motor_power"), F.col("pressure"), F.col("temperature")],
        ("motor_power", "pressure", "temperature"),
    )


def alert_payload() -> Column:
    """Payload of an alert: processingTime, mean, status, notification."""
    return json_payload(
        [F.col("processingTime"), F.col("mean"), F.col("status"), F.col("notification")],
        ("mean",),
    )
