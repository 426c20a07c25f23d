"""Plain-Python statement of the library's rules, used as a brute-force check.

Everything here works row by row on Python values: it is slow and meant for
the small test folders only.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
METRICS = ("temperature", "pressure", "motor_power")
BANDS = {
    "temperature": (45, 47, 44, 48, "temp", "temperature"),
    "pressure": (60, 70, 58, 72, "pressure", "pressure"),
    "motor_power": (11, 13, 9, 15, "mpower", "motor power"),
}


def micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def parse_payload(value: bytes):
    """(reason, id, time, motor_power, pressure, temperature); reason None when accepted."""
    if len(value) == 0:
        return ("empty", None, None, None, None, None)
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return ("not_utf8", None, None, None, None, None)
    try:
        obj = json.loads(text)
    except ValueError:
        return ("not_object", None, None, None, None, None)
    if not isinstance(obj, dict):
        return ("not_object", None, None, None, None, None)
    for k in ("id", "time"):
        x = obj.get(k)
        if x is not None and (isinstance(x, bool) or not isinstance(x, (str, int, float))):
            return ("bad_type", None, None, None, None, None)
    for k in ("motor_power", "pressure", "temperature"):
        x = obj.get(k)
        if x is not None and (isinstance(x, bool) or not isinstance(x, (int, float))):
            return ("bad_type", None, None, None, None, None)

    # Numbers read as text keep their literal token, as sent.
    literal = json.loads(text, parse_float=str, parse_int=str, parse_constant=str)

    def text_of(key):
        x = obj.get(key)
        return None if x is None else (x if isinstance(x, str) else literal[key])

    def num(x):
        return None if x is None else float(x)

    return (
        None,
        text_of("id"),
        text_of("time"),
        num(obj.get("motor_power")),
        num(obj.get("pressure")),
        num(obj.get("temperature")),
    )


def load_messages(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/sensor_messages.parquet").to_pylist()


def readings(folder: str) -> list[dict]:
    """Accepted readings, each message_id once."""
    seen: dict[str, dict] = {}
    for r in load_messages(folder):
        if r["message_id"] in seen:
            continue
        p = parse_payload(r["value"])
        if p[0] is None:
            seen[r["message_id"]] = {
                "message_id": r["message_id"],
                "publish_ts": r["publish_ts"],
                "ordering_key": r["ordering_key"],
                "id": p[1],
                "time": p[2],
                "motor_power": p[3],
                "pressure": p[4],
                "temperature": p[5],
            }
    return list(seen.values())


def exact_mean(values: list[float]):
    """(reported mean, value to rate): exact when all values are finite and small."""
    n = len(values)
    if any(math.isnan(v) or abs(v) >= 1e29 for v in values):
        m = sum(values) / n
        return m, m
    total = sum(Fraction(Decimal(repr(v)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)) for v in values)
    exact = total / n
    return float(total) / n, exact


def colour(metric: str, m) -> str:
    gl, gh, yl, yh, _, _ = BANDS[metric]
    if isinstance(m, float) and math.isnan(m):
        return "red"
    if gl <= m <= gh:
        return "green"
    if yl <= m < gl or gh < m <= yh:
        return "yellow"
    return "red"


def window_alerts(rows: list[dict], ts_key: str = "publish_ts", seconds: int = 60, group=lambda r: None) -> dict:
    """{(group, window_start_micros, metric): (mean, colour, n_values)}."""
    buckets = defaultdict(list)
    step = seconds * 1_000_000
    for r in rows:
        us = micros(r[ts_key])
        w = us - us % step
        for m in METRICS:
            if r[m] is not None:
                buckets[(group(r), w, m)].append(r[m])
    out = {}
    for (g, w, m), vals in buckets.items():
        mean, exact = exact_mean(vals)
        out[(g, w, m)] = (mean, colour(m, exact), len(vals))
    return out


def same_float(a, b, rel: float = 1e-12) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
