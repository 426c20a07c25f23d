"""Snapshot files: each producer overwrites a one-record JSON file about once a second.

The table ``snapshot_files`` keeps every version written (path,
modification_time, content).  A version is readable when its content meets
the same acceptance rules as a message payload; half-written versions are
not.  Work is keyed by path, and per-path sequences use the bucketed
neighbour operators, so one busy producer never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.encode import reading_payload
from plantpulse.operators.readings import rows_where, with_parsed_payload
from plantpulse.operators.sequence import with_next
from plantpulse.operators.windows import ceil_tick
from plantpulse.session import new_run_dir, use_utc
from plantpulse.sinks.tables import stage, write_json_snapshot
from plantpulse.sinks.topics import envelopes, write_topic
from plantpulse.sources.tables import read_table

FIELDS = ("id", "time", "motor_power", "pressure", "temperature")


def snapshot_versions(files: DataFrame) -> DataFrame:
    """Every version parsed: path, modification_time, the five fields and ``corrupt``."""
    parsed = with_parsed_payload(
        files.select("path", "modification_time", F.col("content").cast("binary").alias("value"))
    )
    return parsed.select(
        "path",
        "modification_time",
        *FIELDS,
        F.col("_reason").isNotNull().alias("corrupt"),
    )


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return snapshot_versions(read_table(spark, tables_dir, "snapshot_files"))


def scan_json_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per snapshot version with its reading, or NULLs and ``corrupt`` when unreadable."""
    return _versions(spark, tables_dir)


def snapshot_latest_export(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Per producer file, the newest readable version; overwrites the exported snapshot.

    A newer half-written version does not hide an older good one.  The
    export (one JSON record per path) goes to ``export_dir`` (a new folder
    under the work root when not given) and is returned as written.
    """
    versions = _versions(spark, tables_dir)
    good = rows_where(versions, ~F.col("corrupt"), ["path", "modification_time", *FIELDS])
    latest = good.groupBy("path").agg(
        F.max_by(F.struct("modification_time", *FIELDS), F.col("modification_time")).alias("_v")
    )
    out = latest.select("path", *[F.col("_v")[c].alias(c) for c in ("modification_time", *FIELDS)])
    target = export_dir or f"{new_run_dir(spark, 'snapshot_latest_export')}/snapshot"
    return write_json_snapshot(out, target)


def snapshot_poll_publish(
    spark: SparkSession, tables_dir: str, tick_seconds: int = 5, topic_dir: str | None = None
) -> DataFrame:
    """Poll each producer's snapshot every ``tick_seconds`` and publish the readable newest version.

    At each epoch-aligned tick (from the first tick at or after a path's
    first version to the first at or after its last) the candidate is the
    path's newest version written at or before the tick; unreadable
    candidates send nothing, unchanged ones are sent again, and versions
    superseded between ticks are never sent.  Messages go to ``topic_dir``.
    """
    v = _versions(spark, tables_dir).withColumn("tick", ceil_tick(F.col("modification_time"), tick_seconds))
    per_tick = v.groupBy("path", "tick").agg(
        F.max_by(F.struct(*FIELDS, "corrupt"), F.col("modification_time")).alias("_v")
    ).select("path", "tick", *[F.col("_v")[c].alias(c) for c in (*FIELDS, "corrupt")])
    nxt = with_next(per_tick, ["path"], "tick", [])
    step = F.make_dt_interval(secs=F.lit(tick_seconds))
    end = F.coalesce(F.col("next_tick"), F.col("tick") + step) - step
    held = nxt.where(~F.col("corrupt")).select(
        "path", F.explode(F.sequence(F.col("tick"), end, step)).alias("tick"), *FIELDS
    )
    run = new_run_dir(spark, "snapshot_poll_publish")
    staged = stage(held.withColumn("value", reading_payload()), f"{run}/published")
    write_topic(envelopes(staged, F.col("value"), publish_ts=F.col("tick")), topic_dir or f"{run}/topic")
    return staged
