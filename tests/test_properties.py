"""Property tests: random payloads parse as the rules say; results ignore partitioning."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plantpulse.operators import readings as ops
from tests import reference_impl as ref

KEYS = ["id", "time", "motor_power", "pressure", "temperature", "note", "user_id"]

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**20), max_value=10**20),
    st.floats(allow_nan=True, allow_infinity=True),
    st.text(max_size=12),
)
values = st.one_of(scalars, st.lists(scalars, max_size=3), st.dictionaries(st.sampled_from(["a", "b"]), scalars, max_size=2))
objects = st.dictionaries(st.sampled_from(KEYS), values, max_size=6)


@st.composite
def payloads(draw) -> bytes:
    """Made-up payload bytes: mostly JSON objects, some damaged or of another shape."""
    obj = draw(objects)
    text = json.dumps(obj, allow_nan=True, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    shape = draw(st.sampled_from(["plain", "plain", "plain", "truncate", "array", "junk", "spaces", "bytes", "scalar"]))
    if shape == "truncate" and len(text) > 2:
        text = text[: draw(st.integers(min_value=1, max_value=len(text) - 1))]
    elif shape == "array":
        text = "[" + text + "]"
    elif shape == "junk":
        text = text + draw(st.sampled_from([" x", "]", ",", " 1", "}", " {}", '{"a":1}', ' {"x":"}"}', "\n}"]))
    elif shape == "spaces":
        text = " \n" + text + " \t"
    elif shape == "scalar":
        text = json.dumps(draw(scalars), allow_nan=True)
    data = text.encode("utf-8")
    if shape == "bytes":
        data = data + b"\xff"
    return data


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(batch=st.lists(payloads(), min_size=150, max_size=250))
def test_random_payloads_follow_rules(spark, batch):
    df = spark.createDataFrame(
        [(str(i), v, dt.datetime(2024, 1, 1)) for i, v in enumerate(batch)],
        "message_id string, value binary, publish_ts timestamp",
    )
    got = {r.message_id: r for r in ops.with_parsed_payload(df).collect()}
    for i, value in enumerate(batch):
        exp = ref.parse_payload(value)
        g = got[str(i)]
        assert g._reason == exp[0], value
        if exp[0] is None:
            assert (g.id, g.time) == (exp[1], exp[2]), value
            for a, b in zip((g.motor_power, g.pressure, g.temperature), exp[3:]):
                assert (a is None and b is None) or a == b or (math.isnan(a) and math.isnan(b)), value


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(parts=st.integers(min_value=1, max_value=17), seed=st.integers(min_value=0, max_value=10**6))
def test_alerts_ignore_partitioning_and_order(spark, small_dir, parts, seed):
    from plantpulse.operators.alerts import machine_alerts

    msgs = spark.read.parquet(f"{small_dir}/sensor_messages.parquet")
    base = {(r.window_start, r.metric): (r.mean, r.status) for r in machine_alerts(ops.readings(msgs)).collect()}
    from pyspark.sql import functions as F

    shuffled = msgs.orderBy(F.rand(seed)).repartition(parts)
    other = {(r.window_start, r.metric): (r.mean, r.status) for r in machine_alerts(ops.readings(shuffled)).collect()}
    assert base.keys() == other.keys()
    assert all(base[k][1] == other[k][1] and ref.same_float(base[k][0], other[k][0]) for k in base)
