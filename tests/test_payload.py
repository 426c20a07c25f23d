"""Payload parsing: every acceptance rule and reject reason, on built rows and real tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from plantpulse.operators import readings as ops
from tests import reference_impl as ref

# Payloads made up for the test, covering each rule and the odd shapes
# producers send.
CASES = [
    b'{"id": "a", "time": "2024-01-01 00:00:07.179575", "motor_power": 12.2, "pressure": 65.5, "temperature": 46}',
    b'{"id":"a","temperature":46}',
    b'{"id":"a"}',
    b'{"id":"a","temperature":null}',
    b'{"id":"a","temperature":46,"x":1}',
    b'{"id":"a","temperature":NaN}',
    b'{"id":"a","temperature":Infinity,"pressure":-Infinity}',
    b'{"id":7,"temperature":1e30}',
    b'{"id":12345678901234567890123}',
    b'{"id":"a","temperature":"46"}',
    b'{"id":"a","temperature":"NaN"}',
    b'{"id":"a","temperature":true}',
    b'{"id":true,"temperature":1}',
    b'{"id":{"a":1}}',
    b'{"id":[1]}',
    b'{"time":false}',
    b'{"id":"a","note":{"deep":[1,2,{"x":"y"}]}}',
    b'{"id":"true"}',
    b'{"id":"[not an array"}',
    b'{bad',
    b'{"id": "f6ff0f92-de75-11ee-9d30-0100000',
    b"[1]",
    b'[{"id":"a"}]',
    b"null",
    b'"text"',
    b"12",
    b"",
    b"   ",
    b"\xffAid",
    b'{"id":"caf\xc3\xa9"}',
    b'  {"id":"a"}  \n',
    b'{"id":"a"} x',
    b'{"id":"a"}]',
    b'{"id":"a"}}',
    b'{"id":"a"} {"id":"b"}',
    b'{"id":"a","n":{"x":{"y":"}"}}}',
    b'{"id":"a","n":"}{"}',
    b'{"id":"a\\"}"}',
    b'{"id":"a","temperature":"46"} {}',
    b"{'id':'a'}",
    b'{"meta":{"id":1.0},"id":10000000.0}',
    b'{"a":{"id":1e7},"id":10000000.0}',
    b'{"a":[{"b":[{"id":1e7}]},"id",{"id":1}],"id":10000000.0,"z":{"id":1e7}}',
    b'{"id":10000000.0,"a":"\\"id\\": 1e7,","time":1e3,"b":{"time":1000.0}}',
    b'{"x\\"id":1e7,"id":10000000.0}',
    b"{}",
    b'{"id":" 2B199B36-DE65 ","time":"30/11/2023 19:24"}',
    b'{"temperature": 0.12345678901234567, "pressure": -0.0}',
]


@pytest.fixture(scope="module")
def parsed_cases(spark):
    df = spark.createDataFrame(
        [(str(i), v, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) for i, v in enumerate(CASES)],
        "message_id string, value binary, publish_ts timestamp",
    )
    return {r.message_id: r for r in ops.with_parsed_payload(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_each_case_matches_rules(parsed_cases, i):
    got = parsed_cases[str(i)]
    exp = ref.parse_payload(CASES[i])
    assert got._reason == exp[0], CASES[i]
    if exp[0] is None:
        assert got.id == exp[1]
        assert got.time == exp[2]
        for g, e in zip((got.motor_power, got.pressure, got.temperature), exp[3:]):
            assert ref.same_float(g, e, rel=0.0)


def test_trailing_text_is_not_an_object(parsed_cases):
    for case in (b'{"id":"a"} x', b'{"id":"a"}}', b'{"id":"a"} {"id":"b"}'):
        assert parsed_cases[str(CASES.index(case))]._reason == "not_object"


def test_accepted_and_rejected_partition_the_input(spark, medium_dir):
    messages = spark.read.parquet(f"{medium_dir}/sensor_messages.parquet")
    acc = ops.parse_messages(messages)
    rej = ops.reject_messages(messages)
    assert acc.count() + rej.count() == messages.count()
    both = acc.select("message_id").intersect(rej.select("message_id"))
    assert both.count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_payloads_match_rules(spark, folder):
    from tests.conftest import data_dir

    path = data_dir(folder)
    messages = spark.read.parquet(f"{path}/sensor_messages.parquet")
    rows = ops.with_parsed_payload(messages.select("message_id", "value")).collect()
    for r in rows:
        exp = ref.parse_payload(bytes(r.value))
        assert r._reason == exp[0]
        if exp[0] is None:
            assert (r.id, r.time) == (exp[1], exp[2])
            for g, e in zip((r.motor_power, r.pressure, r.temperature), exp[3:]):
                assert ref.same_float(g, e, rel=0.0)


def test_redeliveries_collapse_but_resends_count(spark):
    base = b'{"id":"r1","temperature":46}'
    rows = [
        ("m1", base, dt.datetime(2024, 1, 1, 0, 0, 1)),
        ("m1", base, dt.datetime(2024, 1, 1, 0, 0, 1)),
        ("m2", base, dt.datetime(2024, 1, 1, 0, 0, 6)),
    ]
    df = spark.createDataFrame(rows, "message_id string, value binary, publish_ts timestamp")
    out = ops.readings(df).collect()
    assert sorted(r.message_id for r in out) == ["m1", "m2"]
    assert all(r.temperature == 46.0 for r in out)


def test_nan_kept_in_long_form(spark):
    df = spark.createDataFrame(
        [("m1", b'{"temperature":NaN,"pressure":null}', dt.datetime(2024, 1, 1))],
        "message_id string, value binary, publish_ts timestamp",
    )
    long = {r.metric: r.value for r in ops.extract_metrics(ops.parse_messages(df)).collect()}
    assert math.isnan(long["temperature"]) and long["pressure"] is None and long["motor_power"] is None


@pytest.mark.parametrize("depth", [1, 8, 9, 50])
def test_objects_nested_to_any_depth_are_single(spark, depth):
    from plantpulse.functions.payload import single_object

    text = '{"a": ' * depth + '"}{"' + "}" * depth
    rows = spark.createDataFrame([(text, True), (text + " 5", False), (text + "{}", False), (text + "}", False)], "t string, ok boolean")
    assert all(r["ok"] == r["s"] for r in rows.select("ok", single_object(rows["t"]).alias("s")).collect())
