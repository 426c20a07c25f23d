"""Reports and repairs on the alert log, and what late readings or single producers change."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from plantpulse.plans import alert_log, monitoring, timeline
from plantpulse.schemas import METRICS
from tests import reference_impl as ref


def test_gap_repair_publishes_what_is_missing_once(spark, small_dir, tmp_path):
    topic, log = f"{tmp_path}/topic", f"{tmp_path}/log"
    rows = {r["message_id"]: r for r in pq.read_table(f"{small_dir}/stored_readings.parquet").to_pylist()}.values()
    newest = max(ref.micros(r["publish_ts"]) for r in rows)
    logged = {(ref.micros(r["window_start"]), r["metric"]) for r in pq.read_table(f"{small_dir}/published_alerts.parquet").to_pylist()}
    values = defaultdict(list)
    for r in rows:
        start = ref.micros(r["publish_ts"]) // 60_000_000 * 60_000_000
        for m in METRICS:
            if r[m] is not None and start + 60_000_000 <= newest and (start, m) not in logged:
                values[start, m].append(r[m])
    missing = alert_log.alert_gap_repair(spark, small_dir, topic, log).collect()
    got = {(ref.micros(r.window_start), r.metric): r.mean for r in missing}
    assert got.keys() == values.keys() and len(missing) == len(got) > 0
    assert all(math.isclose(got[k], float(sum(v)) / len(v)) for k, v in values.items())
    assert alert_log.alert_gap_repair(spark, small_dir, topic, log).count() == 0
    assert spark.read.parquet(topic).count() == spark.read.parquet(log).count() == len(got)


def _table(spark, folder, rows):
    """A message table in row order from made-up (minute, second, temperature, producer)."""
    import datetime as dt

    from plantpulse.schemas import ENVELOPE

    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    messages = [
        (str(i), f'{{"id": "r{i}", "temperature": {t}}}'.encode(), {}, start + dt.timedelta(minutes=m, seconds=s), p)
        for i, (m, s, t, p) in enumerate(rows)
    ]
    spark.createDataFrame(messages, ENVELOPE).coalesce(1).write.parquet(f"{folder}/sensor_messages.parquet")
    return str(folder)


@pytest.mark.parametrize("chunk_rows", [1, 2, 1000])
def test_restatement(spark, tmp_path, chunk_rows):
    rows = [
        (0, 0, 46, "a"),
        (1, 0, 46, "a"),
        (0, 30, 60, "a"),  # late: the mean turns from green to red
        (5, 0, 46, "a"),
        (1, 30, 46.5, "a"),  # late, but green as before
        (3, 0, 10, "a"),  # late and alone in its minute
    ]
    tables = _table(spark, tmp_path, rows)
    found = timeline.alert_restatement(spark, tables, f"{tmp_path}/topic", chunk_rows).collect()
    assert sorted((r.window_start.minute, r.mean, r.status, r.first_mean, r.first_status) for r in found) == [
        (0, 53.0, "temp_red", 46.0, "temp_green"),
        (3, 10.0, "temp_red", None, None),
    ]
    assert timeline.alert_restatement(spark, tables, f"{tmp_path}/topic", chunk_rows).count() == 0
    late = timeline.late_rows_report(spark, tables, chunk_rows).collect()
    assert sorted((r.window_start.minute, r.n_late, r.max_delay_seconds) for r in late) == [(0, 1, 30.0), (1, 1, 210.0), (3, 1, 120.0)]


def test_producers_that_turn_a_minute_red(spark, tmp_path):
    rows = [
        (0, 0, 46, "a"), (0, 1, 46, None), (0, 2, 90, "b"),  # b alone is to blame
        (1, 0, 90, "a"),  # nobody else
        (2, 0, 46, "a"), (2, 1, "NaN", "b"), (2, 2, 46, "b"),  # NaN rates red
        (3, 0, 46, "a"), (3, 1, "NaN", "b"), (3, 2, "NaN", "c"),  # each leaves the other's NaN
        (4, 0, 46, "a"), (4, 1, 46.5, "b"),  # not red
        (5, 0, "1e30", "a"), (5, 1, 46, "b"), (5, 2, 47.5, None),  # too large for a decimal
    ]
    found = monitoring.red_alert_producers(spark, _table(spark, tmp_path, rows)).collect()
    assert sorted((r.window_start.minute, r.producer, r.n_values, r.mean_without, r.status_without) for r in found) == [
        (0, "b", 1, 46.0, "temp_green"),
        (2, "b", 2, 46.0, "temp_green"),
        (5, "a", 1, 46.75, "temp_green"),
    ]
