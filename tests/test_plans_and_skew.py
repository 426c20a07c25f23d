"""Plan shape of the flagship query, and results under heavy key skew."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from plantpulse.operators.alerts import machine_alerts
from plantpulse.operators.readings import readings
from plantpulse.plans import monitoring
from plantpulse.schemas import ENVELOPE
from tests import reference_impl as ref


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, small_dir):
    df = monitoring.machine_alerts(spark, small_dir)
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<message_id:string,value:binary,publish_ts:timestamp>" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortAggregate" not in plan
    # The payload is parsed once: one typed parse, plus the gated fallback.
    assert plan.count("from_json(StructField(id,StringType") == 1


def test_skewed_copies_windows_and_producers(spark):
    # Made-up messages: one message redelivered 3000 times, one minute holding
    # a third of all readings, and one producer sending most of them.
    rnd = random.Random(11)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    hot_payload = json.dumps({"id": "hot", "temperature": 46.5, "pressure": 65.0, "motor_power": 12.0}).encode()
    for _ in range(3000):
        rows.append(("hot-msg", hot_payload, {}, t0 + dt.timedelta(seconds=5), "prod-hot"))
    for i in range(6000):
        minute = 0 if i % 3 == 0 else rnd.randint(1, 120)
        ts = t0 + dt.timedelta(minutes=minute, seconds=rnd.randint(0, 59), microseconds=rnd.randint(0, 999999))
        payload = {"id": f"r{i}", "temperature": round(rnd.uniform(43, 49), 3), "pressure": round(rnd.uniform(56, 74), 3),
                   "motor_power": rnd.choice([None, round(rnd.uniform(8, 16), 3)])}
        rows.append((f"m{i}", json.dumps(payload).encode(), {}, ts, "prod-hot" if i % 4 else f"prod-{i % 7}"))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, ENVELOPE).repartition(16)
    got = {(ref.micros(r.window_start), r.metric): (r.mean, r.status) for r in machine_alerts(readings(df)).collect()}

    seen, parsed = set(), []
    for mid, value, _, ts, key in rows:
        if mid in seen:
            continue
        seen.add(mid)
        p = ref.parse_payload(value)
        parsed.append({"publish_ts": ts, "ordering_key": key, "motor_power": p[3], "pressure": p[4], "temperature": p[5]})
    exp = {(w, m): v for (_, w, m), v in ref.window_alerts(parsed).items()}
    assert got.keys() == exp.keys()
    for k, (mean, colour, _) in exp.items():
        assert ref.same_float(got[k][0], mean)
        assert got[k][1].endswith("_" + colour)
    hot = df.where(F.col("message_id") == "hot-msg")
    assert readings(hot).count() == 1


def test_shifted_decimal_sessions(spark, tmp_path):
    from plantpulse.plans.reports import shifted_decimal_sessions

    # Made-up producers: one exporting pressure ten times too large, one
    # normal with a single shifted value, and one whose 40 s pause splits it
    # into two sessions.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(20):
        ts = t0 + dt.timedelta(seconds=i)
        rows.append((f"a{i}", json.dumps({"id": f"a{i}", "pressure": 650.0 + i, "motor_power": 12.0}).encode(), {}, ts, "prod-a"))
        p = 650.0 if i == 3 else 65.0
        rows.append((f"b{i}", json.dumps({"id": f"b{i}", "pressure": p, "motor_power": 12.0}).encode(), {}, ts, "prod-b"))
    for i, s in enumerate([0, 5, 10, 50, 55]):
        rows.append((f"c{i}", json.dumps({"id": f"c{i}", "pressure": 65.0, "motor_power": 120.0}).encode(), {}, t0 + dt.timedelta(seconds=s), "prod-c"))
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, ENVELOPE).write.parquet(str(folder / "sensor_messages.parquet"))
    got = {(r.producer, r.session_start.second): r for r in shifted_decimal_sessions(spark, str(folder)).collect()}
    assert set(got) == {("prod-a", 0), ("prod-b", 0), ("prod-c", 0), ("prod-c", 50)}
    a, b = got[("prod-a", 0)], got[("prod-b", 0)]
    assert (a.n_readings, a.n_pressure_shifted, a.flagged) == (20, 20, True)
    assert (b.n_readings, b.n_pressure_shifted, b.flagged) == (20, 1, False)
    c1, c2 = got[("prod-c", 0)], got[("prod-c", 50)]
    assert (c1.n_readings, c1.n_motor_power_shifted, c1.flagged) == (3, 3, True)
    assert (c2.n_readings, c2.session_end - c2.session_start) == (2, dt.timedelta(seconds=35))


def test_bucketed_neighbours_match_plain_lag_and_lead(spark):
    from pyspark.sql import Window

    from plantpulse.operators.sequence import with_next, with_previous

    # Made-up rows over five days for three keys, one of them NULL.
    rnd = random.Random(5)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(rnd.choice(["a", "b", None]), t0 + dt.timedelta(minutes=rnd.randint(0, 5 * 1440)), rnd.randint(0, 9)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int").dropDuplicates(["k", "ts"])
    w = Window.partitionBy("k").orderBy("ts")
    plain = df.select("k", "ts", F.lag("v").over(w).alias("pv"), F.lead("v").over(w).alias("nv"))
    exp = {(r.k, r.ts): (r.pv, r.nv) for r in plain.collect()}
    prev = {(r.k, r.ts): r.prev_v for r in with_previous(df, ["k"], "ts", ["v"]).collect()}
    nxt = {(r.k, r.ts): r.next_v for r in with_next(df, ["k"], "ts", ["v"]).collect()}
    assert prev == {k: v[0] for k, v in exp.items()}
    assert nxt == {k: v[1] for k, v in exp.items()}
