"""Jobs over the message table, checked against brute-force Python on small folders."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict

import pytest

from plantpulse.plans import monitoring, reports, timeline
from tests import reference_impl as ref

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return ref.readings(folder)


def _us(ts):
    return ref.micros(ts)


def _alerts(rows):
    return ref.window_alerts(rows)


def test_machine_alerts(spark, folder, rows):
    exp = _alerts(rows)
    got = {(None, _us(r.window_start), r.metric): r for r in monitoring.machine_alerts(spark, folder).collect()}
    assert got.keys() == exp.keys()
    for k, (mean, colour, _) in exp.items():
        assert ref.same_float(got[k].mean, mean)
        assert got[k].status.endswith("_" + colour)
        assert _us(got[k].window_end) - _us(got[k].window_start) == 60_000_000


def test_alerts_with_band_table_equals_fixed_bands(spark, folder):
    a = {(r.window_start, r.metric, r.status, r.notification) for r in monitoring.machine_alerts(spark, folder).collect()}
    b = {(r.window_start, r.metric, r.status, r.notification) for r in monitoring.alerts_with_band_table(spark, folder).collect()}
    assert a == b


def test_alerts_by_producer(spark, folder, rows):
    exp = ref.window_alerts(rows, group=lambda r: r["ordering_key"])
    got = {(r.producer, _us(r.window_start), r.metric): r for r in monitoring.machine_alerts_by_producer(spark, folder).collect()}
    assert got.keys() == exp.keys()
    assert all(got[k].status.endswith("_" + c) for k, (_, c, _) in exp.items())


def test_mean_temperature_counts(spark, folder, rows):
    exp = {k[1]: v for k, v in _alerts(rows).items() if k[2] == "temperature"}
    got = {_us(r.window_start): r for r in monitoring.mean_temperature(spark, folder).collect()}
    assert got.keys() == exp.keys()
    assert all(got[k].n_values == exp[k][2] and ref.same_float(got[k].mean, exp[k][0]) for k in exp)


def test_alert_messages_decode(spark, folder):
    import json

    alerts = {(r.window_start, r.metric): r for r in monitoring.machine_alerts(spark, folder).collect()}
    for r in monitoring.alert_messages(spark, folder).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert list(obj) == ["processingTime", "mean", "status", "notification"]
        a = alerts[(r.window_start, r.metric)]
        assert ref.same_float(float(obj["mean"]), a.mean, rel=0.0)
        assert (obj["status"], obj["notification"], obj["processingTime"]) == (a.status, a.notification, r.processingTime)


def test_window_reading_counts(spark, folder, rows):
    exp = defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in rows:
        us = _us(r["publish_ts"])
        e = exp[us - us % 60_000_000]
        e[0] += 1
        for i, m in enumerate(("temperature", "pressure", "motor_power"), 1):
            e[i] += r[m] is not None
        if r["ordering_key"] is not None:
            e[4].add(r["ordering_key"])
    got = {_us(r.window_start): r for r in reports.window_reading_counts(spark, folder).collect()}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert (g.n_readings, g.n_temperature, g.n_pressure, g.n_motor_power, g.n_producers) == (*e[:4], len(e[4]))


def test_conflicting_reading_ids(spark, folder, rows):
    by_id = defaultdict(list)
    for r in rows:
        if r["id"] is not None:
            by_id[r["id"]].append(r)

    def version(r):
        return tuple("nan" if isinstance(r[k], float) and math.isnan(r[k]) else r[k]
                     for k in ("time", "motor_power", "pressure", "temperature"))

    exp = {i: (len(v), len({version(r) for r in v})) for i, v in by_id.items() if len({version(r) for r in v}) > 1}
    got = {r.id: (r.n_readings, r.n_versions) for r in reports.conflicting_reading_ids(spark, folder).collect()}
    assert got == exp


def test_reading_band_counts(spark, folder, rows):
    exp = Counter()
    for r in rows:
        for m in ref.METRICS:
            if r[m] is not None:
                exp[(m, ref.colour(m, r[m]))] += 1
    got = {(r.metric, r.colour): r.n_readings for r in reports.reading_band_counts(spark, folder).collect()}
    assert got == dict(exp)


def test_snapshot_resend_report(spark, folder, rows):
    per = defaultdict(list)
    for r in rows:
        per[r["ordering_key"]].append(r)
    exp = {}
    for p, rs in per.items():
        ids = [r["id"] for r in rs if r["id"] is not None]
        exp[p] = (len(rs), len(set(ids)), len(ids) - len(set(ids)))
    got = {r.producer: (r.n_readings, r.n_distinct_ids, r.n_resent) for r in reports.snapshot_resend_report(spark, folder).collect()}
    assert got == exp


def test_producer_clock_skew(spark, folder, rows):
    pat = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
    g = defaultdict(list)
    for r in rows:
        if r["time"] is not None and pat.match(r["time"]):
            t = dt.datetime.fromisoformat(r["time"]).replace(tzinfo=dt.timezone.utc)
            g[r["ordering_key"]].append((_us(t) - _us(r["publish_ts"])) / 1e6)
    exp = {k: (len(v), statistics.median(v), min(v), max(v)) for k, v in g.items()}
    got = {
        r.producer: (r.n_clock, r.median_skew_seconds, r.min_skew_seconds, r.max_skew_seconds)
        for r in reports.producer_clock_skew(spark, folder).collect()
    }
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0]
        assert all(abs(a - b) < 1e-6 for a, b in zip(got[k][1:], exp[k][1:]))


def test_status_changes_and_streaks(spark, folder, rows):
    exp_alerts = _alerts(rows)
    by_metric = defaultdict(list)
    for (_, w, m), (mean, c, _) in exp_alerts.items():
        by_metric[m].append((w, c, mean))
    changes, streaks = set(), set()
    for m, seq in by_metric.items():
        seq.sort()
        prev = None
        for w, c, _ in seq:
            if prev is None or prev != c:
                changes.add((m, w, prev))
            prev = c
        run = []
        for w, c, mean in seq + [(None, None, None)]:
            if c == "red" and run and w == run[-1][0] + 60_000_000:
                run.append((w, mean))
                continue
            if run:
                mx = max((x for _, x in run), key=lambda x: (math.isnan(x), x))
                streaks.add((m, run[0][0], run[-1][0] + 60_000_000, len(run), "nan" if math.isnan(mx) else mx))
            run = [(w, mean)] if c == "red" else []
    got_changes = {
        (r.metric, _us(r.window_start), r.previous_status.split("_")[-1] if r.previous_status else None)
        for r in timeline.status_changes(spark, folder).collect()
    }
    assert got_changes == changes
    got_streaks = {
        (r.metric, _us(r.streak_start), _us(r.streak_end), r.n_windows, "nan" if math.isnan(r.max_mean) else r.max_mean)
        for r in timeline.red_streaks(spark, folder).collect()
    }
    assert {s[:4] for s in got_streaks} == {s[:4] for s in streaks}


def test_silence_gaps(spark, folder, rows):
    minutes = sorted({_us(r["publish_ts"]) - _us(r["publish_ts"]) % 60_000_000 for r in rows})
    exp = set()
    for a, b in zip(minutes, minutes[1:]):
        if b > a + 60_000_000:
            exp.add((a + 60_000_000, b, (b - a) // 60_000_000 - 1))
    got = {(_us(r.gap_start), _us(r.gap_end), r.n_minutes) for r in timeline.machine_silence_gaps(spark, folder).collect()}
    assert got == exp


def _order_key(r):
    return (_us(r["publish_ts"]), (r["id"] is not None, r["id"] or ""), r["message_id"])


def test_latest_readings(spark, folder, rows):
    (got,) = timeline.latest_reading(spark, folder).collect()
    assert got.message_id == max(rows, key=_order_key)["message_id"]
    per = {}
    for r in rows:
        k = r["ordering_key"]
        if k not in per or _order_key(r) > _order_key(per[k]):
            per[k] = r
    got_p = {r.producer: r.message_id for r in timeline.latest_reading_per_producer(spark, folder).collect()}
    assert got_p == {k: v["message_id"] for k, v in per.items()}


def test_sample_and_hold(spark, folder, rows):
    step = 5_000_000
    ordered = sorted(rows, key=_order_key)

    def ceil_tick(us):
        return us if us % step == 0 else us - us % step + step

    first = ceil_tick(_us(ordered[0]["publish_ts"]))
    last = ceil_tick(max(_us(r["publish_ts"]) for r in rows))
    exp = {}
    i, cur = 0, None
    for t in range(first, last + step, step):
        while i < len(ordered) and _us(ordered[i]["publish_ts"]) <= t:
            cur = ordered[i]
            i += 1
        exp[t] = cur["message_id"]
    got = {_us(r.tick): r.message_id for r in timeline.sample_and_hold(spark, folder).collect()}
    assert got == exp


def test_producer_sessions(spark, folder):
    msgs = ref.load_messages(folder)
    seen, per = set(), defaultdict(list)
    for m in msgs:
        if m["message_id"] in seen or m["ordering_key"] is None:
            continue
        seen.add(m["message_id"])
        per[m["ordering_key"]].append((_us(m["publish_ts"]), ref.parse_payload(m["value"])[0] is not None))
    exp = set()
    for p, evs in per.items():
        evs.sort()
        start, last, n, nrej = None, None, 0, 0
        for t, rej in evs + [(None, False)]:
            if start is not None and (t is None or t - last >= 30_000_000):
                exp.add((p, start, last + 30_000_000, n, nrej))
                start = None
            if t is None:
                break
            if start is None:
                start, n, nrej = t, 0, 0
            last, n, nrej = t, n + 1, nrej + rej
    got = {
        (r.producer, _us(r.session_start), _us(r.session_end), r.n_messages, r.n_rejected)
        for r in timeline.producer_sessions(spark, folder).collect()
    }
    assert got == exp


def test_late_rows_report(spark, folder):
    msgs = ref.load_messages(folder)
    seen, prior = set(), None
    exp = defaultdict(lambda: [0, 0.0])
    for m in msgs:
        if m["message_id"] in seen:
            continue
        seen.add(m["message_id"])
        if ref.parse_payload(m["value"])[0] is not None:
            continue
        us = _us(m["publish_ts"])
        w = us - us % 60_000_000
        if prior is not None and prior >= w + 60_000_000:
            e = exp[w]
            e[0] += 1
            e[1] = max(e[1], (prior - us) / 1e6)
        prior = us if prior is None else max(prior, us)
    got = {_us(r.window_start): (r.n_late, r.max_delay_seconds) for r in timeline.late_rows_report(spark, folder).collect()}
    assert got.keys() == exp.keys()
    assert all(got[k][0] == exp[k][0] and abs(got[k][1] - exp[k][1]) < 1e-6 for k in exp)


def test_hourly_summary_and_quantiles(spark, folder, rows):
    vals = defaultdict(list)
    for r in rows:
        us = _us(r["publish_ts"])
        for m in ref.METRICS:
            if r[m] is not None:
                vals[(us - us % 3_600_000_000, m)].append(r[m])
    summ = {(_us(r.hour), r.metric): r for r in reports.hourly_metric_summary(spark, folder).collect()}
    assert summ.keys() == vals.keys()
    for k, v in vals.items():
        clean = [x for x in v if not math.isnan(x)]
        s = summ[k]
        assert (s.n_values, s.n_nan) == (len(v), len(v) - len(clean))
        if clean:
            assert s.min_value == min(clean) and s.max_value == max(clean)
    q = {(_us(r.hour), r.metric): r for r in reports.metric_quantiles_approx(spark, folder).collect()}
    for k, v in vals.items():
        clean = sorted(x for x in v if not math.isnan(x))
        if not clean:
            continue
        n = len(clean)
        for p, got in ((0.5, q[k].p50), (0.9, q[k].p90), (0.99, q[k].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(clean) if x == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_band_table_law(spark, folder):
    from plantpulse.functions.bands import DEFAULT_BANDS, Band, band_table
    from plantpulse.operators.alerts import rate_means_with_table
    from plantpulse.operators.readings import readings
    from plantpulse.operators.windows import window_means

    msgs = spark.read.parquet(f"{folder}/sensor_messages.parquet")
    means = window_means(readings(msgs))
    shipped = {(r.window_start, r.metric): r.status for r in rate_means_with_table(means, band_table(spark)).collect()}
    base = {(r.window_start, r.metric): r.status for r in monitoring.machine_alerts(spark, folder).collect()}
    assert shipped == base
    # Narrow the temperature band: only temperature statuses may change.
    moved = [Band("temperature", "temp", "temperature", 46.0, 46.5, 45.5, 47.0)] + list(DEFAULT_BANDS[1:])
    changed = {(r.window_start, r.metric): r.status for r in rate_means_with_table(means, band_table(spark, moved)).collect()}
    diff = {k for k in base if base[k] != changed[k]}
    assert diff and all(metric == "temperature" for _, metric in diff)


def test_published_readings_parse_back(spark, folder, tmp_path):
    from plantpulse.operators.readings import parse_messages
    from plantpulse.plans.publish import publish_readings
    from plantpulse.sinks.topics import read_topic

    topic = str(tmp_path / "topic")
    publish_readings(spark, folder, topic_dir=topic)
    back = {r.message_id: r for r in parse_messages(read_topic(spark, topic)).collect()}
    originals = {r["message_id"]: r for r in ref.readings(folder)}
    assert back.keys() == originals.keys()
    for mid, r in back.items():
        o = originals[mid]
        assert (r.id, r.time) == (o["id"], o["time"])
        for m in ("motor_power", "pressure", "temperature"):
            assert ref.same_float(r[m], o[m], rel=0.0)


def test_late_rows_independent_of_chunking(spark, folder):
    whole = {(r.window_start, r.n_late, r.max_delay_seconds) for r in timeline.late_rows_report(spark, folder).collect()}
    small = {(r.window_start, r.n_late, r.max_delay_seconds) for r in timeline.late_rows_report(spark, folder, chunk_rows=97).collect()}
    assert whole == small and whole


def test_payload_extra_keys(spark, folder):
    import json as _json

    seen, stats = set(), {}
    for m in ref.load_messages(folder):
        if m["message_id"] in seen:
            continue
        seen.add(m["message_id"])
        try:
            obj = _json.loads(m["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        for k in obj:
            if k in ("id", "time", "motor_power", "pressure", "temperature"):
                continue
            s = stats.setdefault(k, [0, set(), None, None])
            s[0] += 1
            if m["ordering_key"] is not None:
                s[1].add(m["ordering_key"])
            us = _us(m["publish_ts"])
            s[2] = us if s[2] is None else min(s[2], us)
            s[3] = us if s[3] is None else max(s[3], us)
    exp = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in stats.items()}
    got = {
        r.key_name: (r.n_messages, r.n_producers, _us(r.first_seen), _us(r.last_seen))
        for r in reports.payload_extra_keys(spark, folder).collect()
    }
    assert got == exp


def test_approx_distinct_within_bound(spark, folder, rows):
    per = defaultdict(lambda: [0, set(), set()])
    for r in rows:
        us = _us(r["publish_ts"])
        e = per[us - us % 3_600_000_000]
        e[0] += 1
        if r["ordering_key"] is not None:
            e[1].add(r["ordering_key"])
        if r["id"] is not None:
            e[2].add(r["id"])
    got = {_us(r.hour): r for r in reports.approx_distinct_producers(spark, folder).collect()}
    assert got.keys() == per.keys()

    def close(est, exact):
        return abs(est - exact) <= (1 if exact < 20 else 0.05 * exact)

    for h, (n, producers, ids) in per.items():
        g = got[h]
        assert g.n_readings == n
        assert close(g.approx_producers, len(producers)) and close(g.approx_ids, len(ids))
