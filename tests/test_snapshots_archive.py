"""Snapshot files and the alert archive, against brute-force Python."""

from __future__ import annotations

import base64
import binascii
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from plantpulse.plans import archive, snapshots
from tests import reference_impl as ref

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


def _versions(folder):
    out = []
    for r in pq.read_table(f"{folder}/snapshot_files.parquet").to_pylist():
        p = ref.parse_payload(r["content"].encode("utf-8"))
        out.append({**r, "corrupt": p[0] is not None, "fields": p[1:]})
    return out


def test_scan_json_readings(spark, folder):
    exp = {(r["path"], ref.micros(r["modification_time"])): (r["corrupt"], r["fields"]) for r in _versions(folder)}
    got = {
        (r.path, ref.micros(r.modification_time)): (r.corrupt, (r.id, r.time, r.motor_power, r.pressure, r.temperature))
        for r in snapshots.scan_json_readings(spark, folder).collect()
    }
    assert got.keys() == exp.keys()
    for k, (corrupt, fields) in exp.items():
        assert got[k][0] == corrupt
        if not corrupt:
            assert got[k][1][:2] == fields[:2]
            assert all(ref.same_float(a, b, rel=0.0) for a, b in zip(got[k][1][2:], fields[2:]))


def test_snapshot_latest_export(spark, folder):
    best = {}
    for r in _versions(folder):
        if not r["corrupt"] and (r["path"] not in best or r["modification_time"] > best[r["path"]]["modification_time"]):
            best[r["path"]] = r
    got = {r.path: (ref.micros(r.modification_time), r.id) for r in snapshots.snapshot_latest_export(spark, folder).collect()}
    assert got == {p: (ref.micros(r["modification_time"]), r["fields"][0]) for p, r in best.items()}


def test_snapshot_poll_publish(spark, folder):
    step = 5_000_000
    per_path = defaultdict(list)
    for r in _versions(folder):
        per_path[r["path"]].append(r)
    exp = {}
    for path, vs in per_path.items():
        vs.sort(key=lambda r: ref.micros(r["modification_time"]))
        times = [ref.micros(r["modification_time"]) for r in vs]

        def ceil(us):
            return us if us % step == 0 else us - us % step + step

        i, cur = 0, None
        for t in range(ceil(times[0]), ceil(times[-1]) + step, step):
            while i < len(vs) and times[i] <= t:
                cur = vs[i]
                i += 1
            if not cur["corrupt"]:
                exp[(path, t)] = cur["fields"][0]
    rows = snapshots.snapshot_poll_publish(spark, folder).collect()
    got = {(r.path, ref.micros(r.tick)): r.id for r in rows}
    assert got == exp
    for r in rows[:50]:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert obj["id"] == r.id and obj["time"] == r.time


def _pushes(folder):
    seen, out = set(), []
    for r in pq.read_table(f"{folder}/alert_pushes.parquet").to_pylist():
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        try:
            raw = base64.b64decode(r["data"], validate=True)
            obj = json.loads(raw.decode("utf-8"))
        except (binascii.Error, ValueError):
            out.append((r, None))
            continue
        ok = isinstance(obj, dict) and all(
            obj.get(k) is None or isinstance(obj[k], str) for k in ("processingTime", "status", "notification")
        ) and (obj.get("mean") is None or (isinstance(obj["mean"], (int, float)) and not isinstance(obj["mean"], bool)))
        out.append((r, obj if ok else None))
    return out


def test_alert_archive(spark, folder):
    exp = {r["event_id"]: o for r, o in _pushes(folder) if o is not None}
    got = {r.event_id: r for r in archive.alert_archive(spark, folder).collect()}
    assert got.keys() == exp.keys()
    for k, o in exp.items():
        assert (got[k].status, got[k].notification, got[k].processingTime) == (o.get("status"), o.get("notification"), o.get("processingTime"))
        assert ref.same_float(got[k].mean, None if o.get("mean") is None else float(o["mean"]), rel=0.0)


def test_archived_alert_counts(spark, folder):
    import datetime as dt

    exp = Counter()
    nan = Counter()
    for _, o in _pushes(folder):
        if o is None:
            continue
        try:
            t = dt.datetime.fromisoformat(o.get("processingTime") or "").replace(tzinfo=dt.timezone.utc)
            hour = ref.micros(t) - ref.micros(t) % 3_600_000_000
        except ValueError:
            hour = None
        exp[(hour, o.get("status"))] += 1
        m = o.get("mean")
        nan[(hour, o.get("status"))] += isinstance(m, float) and math.isnan(m)
    got = {
        (None if r.hour is None else ref.micros(r.hour), r.status): (r.n_alerts, r.n_nan)
        for r in archive.archived_alert_counts(spark, folder).collect()
    }
    assert got == {k: (v, nan[k]) for k, v in exp.items()}


def test_alert_consistency_check(spark, folder):
    exp = {}
    for r, o in _pushes(folder):
        if o is None:
            continue
        st, mean = o.get("status"), o.get("mean")
        metric = next((m for m, b in ref.BANDS.items() if st is not None and st.startswith(b[4] + "_")), None)
        if metric is None:
            exp[r["event_id"]] = None
            continue
        b = ref.BANDS[metric]
        if mean is None:
            expected, text = None, None
        else:
            c = ref.colour(metric, float(mean))
            expected = f"{b[4]}_{c}"
            from plantpulse.functions.bands import NOTIFICATION_TEMPLATES

            text = NOTIFICATION_TEMPLATES[c].format(label=b[5])
        if expected != st or text != o.get("notification"):
            exp[r["event_id"]] = expected
    got = {r.event_id: r.expected_status for r in archive.alert_consistency_check(spark, folder).collect()}
    assert got == exp


def test_alert_delivery_latency(spark, folder):
    import datetime as dt

    per = defaultdict(list)
    counts = Counter()
    for r, o in _pushes(folder):
        if o is None:
            continue
        hour = ref.micros(r["event_ts"]) - ref.micros(r["event_ts"]) % 3_600_000_000
        counts[hour] += 1
        try:
            made = dt.datetime.fromisoformat(o.get("processingTime") or "").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        per[hour].append((ref.micros(r["event_ts"]) - ref.micros(made)) / 1e6)
    got = {ref.micros(r.hour): r for r in archive.alert_delivery_latency(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for h, n in counts.items():
        g, lat = got[h], per[h]
        assert (g.n_alerts, g.n_timed) == (n, len(lat))
        if lat:
            assert abs(g.max_latency_seconds - max(lat)) < 1e-6
            assert abs(g.mean_latency_seconds - sum(lat) / len(lat)) < 1e-6
            assert min(lat) <= g.p50_latency_seconds <= max(lat)


def test_consistency_check_on_made_up_alerts(spark, tmp_path):
    import datetime as dt

    import duckdb

    from plantpulse.plans.reference_sql import ALERT_CONSISTENCY_CHECK

    # Made-up alert pushes: one right, one wrong colour, one wrong text, one
    # unknown prefix, one without a mean, one NaN mean rated red.
    good = "The temperature is in the optimum range."
    alerts = [
        ("e1", {"processingTime": "2024-01-01 00:01:00.000000", "mean": 46.0, "status": "temp_green", "notification": good}),
        ("e2", {"processingTime": "2024-01-01 00:02:00.000000", "mean": 50.0, "status": "temp_green", "notification": good}),
        ("e3", {"processingTime": "2024-01-01 00:03:00.000000", "mean": 46.0, "status": "temp_green", "notification": "hello"}),
        ("e4", {"processingTime": "2024-01-01 00:04:00.000000", "mean": 46.0, "status": "flow_green", "notification": good}),
        ("e5", {"processingTime": "2024-01-01 00:05:00.000000", "status": "pressure_red", "notification": "x"}),
        ("e6", {"processingTime": "2024-01-01 00:06:00.000000", "mean": float("nan"), "status": "mpower_red",
                "notification": "Error! Machine is not working properly, the motor power is way out of the optimum range. Help is needed."}),
    ]
    rows = [(eid, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), base64.b64encode(json.dumps(a).encode()).decode(), {})
            for eid, a in alerts]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, "event_id string, event_ts timestamp, data string, attributes map<string,string>").write.parquet(
        str(folder / "alert_pushes.parquet")
    )
    from plantpulse.functions.bands import band_table

    band_table(spark).write.parquet(str(folder / "band_limits.parquet"))
    got = {r.event_id: (r.expected_status, r.notification_ok) for r in archive.alert_consistency_check(spark, str(folder)).collect()}
    assert got == {"e2": ("temp_red", False), "e3": ("temp_green", False), "e4": (None, False), "e5": (None, False)}
    con = duckdb.connect()
    for t in ("alert_pushes", "band_limits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    exp = {r[0]: (r[3], r[4]) for r in con.execute(ALERT_CONSISTENCY_CHECK).fetchall()}
    assert got == exp
