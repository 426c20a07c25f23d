"""Band edges, exact window means, window bounds and sliding windows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from plantpulse.functions.bands import DEFAULT_BANDS, NOTIFICATION_TEMPLATES, colour_for
from plantpulse.operators.alerts import machine_alerts
from plantpulse.operators.windows import sliding_window_means, tumbling_window, window_means
from tests import reference_impl as ref

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Values on and just beside every band edge, with the colour they must get.
EDGES = {
    "temperature": [(43.99, "red"), (44, "yellow"), (44.99, "yellow"), (45, "green"), (47, "green"),
                    (47.01, "yellow"), (48, "yellow"), (48.01, "red")],
    "pressure": [(57.99, "red"), (58, "yellow"), (59.99, "yellow"), (60, "green"), (70, "green"),
                 (70.01, "yellow"), (72, "yellow"), (72.01, "red")],
    "motor_power": [(8.99, "red"), (9, "yellow"), (10.99, "yellow"), (11, "green"), (13, "green"),
                    (13.01, "yellow"), (15, "yellow"), (15.01, "red")],
}


def _frame(spark, rows):
    return spark.createDataFrame(
        rows, "publish_ts timestamp, temperature double, pressure double, motor_power double"
    )


@pytest.mark.parametrize("metric", list(EDGES))
def test_single_value_edges(spark, metric):
    vals = EDGES[metric] + [(float("nan"), "red"), (float("inf"), "red"), (-float("inf"), "red")]
    df = spark.createDataFrame([(float(v),) for v, _ in vals], "x double")
    got = [r.c for r in df.select(colour_for(metric, F.col("x")).alias("c")).collect()]
    assert got == [c for _, c in vals]


@pytest.mark.parametrize("metric", list(EDGES))
def test_window_mean_edges(spark, metric):
    rows = []
    for i, (v, _) in enumerate(EDGES[metric]):
        rec = {"temperature": None, "pressure": None, "motor_power": None}
        rec[metric] = float(v)
        rows.append((T0 + dt.timedelta(minutes=i), rec["temperature"], rec["pressure"], rec["motor_power"]))
    alerts = machine_alerts(_frame(spark, rows)).orderBy("window_start").collect()
    prefix = {b.metric: b.status_prefix for b in DEFAULT_BANDS}[metric]
    assert [a.status for a in alerts] == [f"{prefix}_{c}" for _, c in EDGES[metric]]


def test_mean_cases(spark):
    # Temperatures in one window, and what the alert must say.
    cases = [
        ([40.0, 52.0], 46.0, "temp_green"),
        ([46.0, None], 46.0, "temp_green"),
        ([46.0, float("nan")], float("nan"), "temp_red"),
        ([46.0, 1e30], 5e29, "temp_red"),
        ([44.9, 45.1, 45.0], 45.0, "temp_green"),
    ]
    rows = []
    for i, (vals, _, _) in enumerate(cases):
        for j, v in enumerate(vals):
            rows.append((T0 + dt.timedelta(minutes=i, seconds=j), v, None, None))
    rows.append((T0 + dt.timedelta(minutes=len(cases)), None, None, None))
    got = {a.window_start: a for a in machine_alerts(_frame(spark, rows)).collect()}
    assert len(got) == len(cases)
    for i, (_, mean, status) in enumerate(cases):
        a = got[(T0 + dt.timedelta(minutes=i)).replace(tzinfo=None)]
        assert ref.same_float(a.mean, mean)
        assert a.status == status
        assert a.notification == NOTIFICATION_TEMPLATES[status.split("_")[-1]].format(label="temperature")


def test_exact_rating_ignores_summing_order(spark):
    # 0.1 + 0.2 style noise: a true mean of exactly 45 must be green however summed.
    vals = [44.7, 45.1, 45.2, 44.9, 45.1] * 20
    random.Random(7).shuffle(vals)
    rows = [(T0 + dt.timedelta(milliseconds=i * 100), v, None, None) for i, v in enumerate(vals)]
    df = _frame(spark, rows).repartition(7)
    (a,) = machine_alerts(df).collect()
    assert a.status == "temp_green" and a.mean == 45.0


def test_window_bounds_half_open(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 0, 0, 0), 44.0, None, None),
        (dt.datetime(2024, 1, 1, 0, 0, 59, 999999), 48.0, None, None),
        (dt.datetime(2024, 1, 1, 0, 1, 0), 48.0, None, None),
    ]
    w = tumbling_window(_frame(spark, rows)).orderBy("publish_ts").collect()
    assert [r.window_start.minute for r in w] == [0, 0, 1]
    assert all((r.window_end - r.window_start).total_seconds() == 60 for r in w)
    means = {r.window_start.minute: r.mean for r in window_means(_frame(spark, rows), metrics=("temperature",)).collect()}
    assert means == {0: 46.0, 1: 48.0}


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from plantpulse.operators.readings import readings

    msgs = spark.read.parquet(f"{small_dir}/sensor_messages.parquet")
    a = {(r.window_start, r.metric): (r.mean, r.status) for r in machine_alerts(readings(msgs)).collect()}
    b = {(r.window_start, r.metric): (r.mean, r.status) for r in machine_alerts(readings(msgs.repartition(5))).collect()}
    assert a.keys() == b.keys()
    assert all(a[k][1] == b[k][1] and ref.same_float(a[k][0], b[k][0]) for k in a)


def test_sliding_means_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 1800))
        v = rnd.choice([None, float("nan"), rnd.uniform(40, 50), 45.0])
        rows.append((t, v, rnd.uniform(55, 75), None))
    got = {
        (r.window_start, r.metric): (r.mean, r.n_values)
        for r in sliding_window_means(_frame(spark, rows)).collect()
    }
    exp = {}
    for start_min in range(-4, 31):
        ws = T0 + dt.timedelta(minutes=start_min)
        inside = [r for r in rows if ws <= r[0] < ws + dt.timedelta(minutes=5)]
        for idx, m in ((1, "temperature"), (2, "pressure")):
            vals = [r[idx] for r in inside if r[idx] is not None]
            if vals:
                exp[(ws.replace(tzinfo=None), m)] = (ref.exact_mean(vals)[0], len(vals))
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][1] == exp[k][1]
        assert ref.same_float(got[k][0], exp[k][0]) or (math.isnan(got[k][0]) and math.isnan(exp[k][0]))


def test_streaks_go_on_over_midnight(spark):
    """A run over three days, runs that only end or begin at midnight, a gap, and a NaN mean."""
    from plantpulse.plans.timeline import streaks

    day = dt.datetime(2031, 7, 2)
    minutes = {
        "pressure": [*range(1430, 2 * 1440 + 5), *range(3 * 1440 - 2, 3 * 1440), *range(4 * 1440, 4 * 1440 + 3)],
        "temperature": [0, 1, 700, 702, 703, 1439, 1441],
    }
    rows = [(m, day + dt.timedelta(minutes=k), float("nan") if k == 702 else float(k)) for m, ks in minutes.items() for k in ks]
    got = streaks(spark.createDataFrame(rows, "metric string, window_start timestamp, mean double"))
    start = (F.unix_micros("streak_start") - F.unix_micros(F.lit(day))) / 60_000_000
    end = (F.unix_micros("streak_end") - F.unix_micros(F.lit(day))) / 60_000_000
    found = got.select("metric", start.cast("int"), end.cast("int"), "n_windows", F.col("max_mean").cast("string")).collect()
    assert sorted(map(tuple, found)) == [
        ("pressure", 1430, 2885, 1455, "2884.0"),
        ("pressure", 4318, 4320, 2, "4319.0"),
        ("pressure", 5760, 5763, 3, "5762.0"),
        ("temperature", 0, 2, 2, "1.0"),
        ("temperature", 700, 701, 1, "700.0"),
        ("temperature", 702, 704, 2, "NaN"),
        ("temperature", 1439, 1440, 1, "1439.0"),
        ("temperature", 1441, 1442, 1, "1441.0"),
    ]
