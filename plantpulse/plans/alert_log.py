"""Checks and repairs based on the log of published alerts.

The log holds one row per alert message: ``alert_id``, ``window_start``,
``window_end``, ``metric`` and ``processingTime``.  An alert is what a window
and metric name; it may have been logged or published more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.clock import clock_time
from plantpulse.operators.alerts import ALERT_COLUMNS, rate_means
from plantpulse.operators.readings import dedupe_copies
from plantpulse.operators.windows import hour_of, window_means, window_start
from plantpulse.plans.publish import alert_id, send_alerts
from plantpulse.schemas import METRICS
from plantpulse.session import new_run_dir, use_utc
from plantpulse.sinks.raw_table import path_exists
from plantpulse.sinks.tables import append, stage
from plantpulse.sinks.topics import read_topic
from plantpulse.sources.tables import read_table

LOG_COLUMNS = ("alert_id", "window_start", "window_end", "metric", "processingTime")


def alert_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, how long after the end of its window an alert was first processed.

    Alerts without a readable processing time are counted apart and have no
    delay.  The percentile is exact: an hour holds a few hundred alerts.
    """
    use_utc(spark)
    stamped = read_table(spark, tables_dir, "published_alerts").withColumn("at", clock_time(F.col("processingTime")))
    alerts = stamped.groupBy("window_start", "window_end", "metric").agg(F.min("at").alias("at"))
    micros = F.unix_micros("at") - F.unix_micros("window_end")
    seconds = lambda x: x / F.lit(1_000_000.0)
    return (
        alerts.select(hour_of(F.col("window_start")).alias("hour"), micros.alias("delay"))
        .groupBy("hour")
        .agg(
            F.count("*").alias("n_alerts"),
            F.count_if(F.col("delay").isNull()).alias("n_unstamped"),
            seconds(F.avg("delay")).alias("mean_delay_seconds"),
            seconds(F.max("delay")).alias("max_delay_seconds"),
            seconds(F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY delay)")).alias("p99_delay_seconds"),
        )
    )


ALERT_LATENCY_REPORT = r"""
WITH alerts AS (
    SELECT window_start, window_end, metric,
           min(CASE WHEN regexp_full_match(processingTime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                    THEN TRY_CAST(processingTime AS TIMESTAMP) END) AS processed
    FROM published_alerts GROUP BY ALL
), delays AS (
    SELECT date_trunc('hour', window_start) AS hour, epoch_us(processed) - epoch_us(window_end) AS delay FROM alerts
)
SELECT hour, count(*) AS n_alerts, count(*) - count(delay) AS n_unstamped, avg(delay) / 1e6 AS mean_delay_seconds,
       max(delay) / 1e6 AS max_delay_seconds, quantile_disc(delay, 0.99) / 1e6 AS p99_delay_seconds
FROM delays GROUP BY hour
"""


def raw_table_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings whose minute has no alert, and alerts whose minute has no stored reading."""
    use_utc(spark)
    readings = dedupe_copies(read_table(spark, tables_dir, "stored_readings").select("message_id", "publish_ts"))
    readings = readings.select(window_start(F.col("publish_ts")).alias("minute"), "message_id")
    alerts = read_table(spark, tables_dir, "published_alerts").select(F.col("window_start").alias("minute"), "metric").distinct()
    none = F.lit(None).cast("string")
    unalerted = readings.join(alerts.select("minute").distinct(), "minute", "left_anti")
    unread = alerts.join(readings.select("minute").distinct(), "minute", "left_anti")
    return unalerted.select(F.lit("reading").alias("side"), "minute", "message_id", none.alias("metric")).unionByName(
        unread.select(F.lit("alert").alias("side"), "minute", none.alias("message_id"), "metric")
    )


RAW_TABLE_RECONCILIATION = """
WITH readings AS (SELECT DISTINCT date_trunc('minute', publish_ts) AS minute, message_id FROM stored_readings),
     alerts AS (SELECT DISTINCT window_start AS minute, metric FROM published_alerts)
SELECT 'reading' AS side, minute, message_id, NULL AS metric FROM readings WHERE minute NOT IN (SELECT minute FROM alerts)
UNION ALL
SELECT 'alert', minute, NULL, metric FROM alerts WHERE minute NOT IN (SELECT minute FROM readings)
"""


def missing_alerts(stored: DataFrame, published: DataFrame) -> DataFrame:
    """Rated alerts of closed minutes of the stored readings that no row of the log stands for."""
    newest = stored.agg(F.max("publish_ts")).first()[0]
    readings = dedupe_copies(stored.select("message_id", "publish_ts", *METRICS))
    closed = window_means(readings, decimal_input=True).where(F.col("window_end") <= F.lit(newest))
    return rate_means(closed).select(*ALERT_COLUMNS).join(published, ["window_start", "metric"], "left_anti").select(*ALERT_COLUMNS)


def alert_gap_repair(
    spark: SparkSession, tables_dir: str, topic_dir: str | None = None, log_dir: str | None = None
) -> DataFrame:
    """Publish the minute alerts that an outage left out, computed from the stored readings.

    The alerts go to the topic and then into the log at ``log_dir``, which
    counts as part of ``published_alerts``; a rerun publishes nothing again,
    also after a failure between the two.  Both are new folders if not given.
    Returns the missing alerts.
    """
    use_utc(spark)
    run = new_run_dir(spark, "alert_gap_repair")
    topic_dir, log_dir = topic_dir or f"{run}/topic", log_dir or f"{run}/published_alerts"
    published = read_table(spark, tables_dir, "published_alerts").select(*LOG_COLUMNS)
    if path_exists(spark, log_dir):
        published = published.unionByName(spark.read.schema(published.schema).parquet(log_dir))
    missing = stage(missing_alerts(read_table(spark, tables_dir, "stored_readings"), published), f"{run}/missing")
    send_alerts(missing, topic_dir, f"{run}/sent")
    clock = F.get_json_object(F.col("value").cast("string"), "$.processingTime").alias("processingTime")
    sent = read_topic(spark, topic_dir).select(F.col("message_id").alias("alert_id"), clock)
    append(missing.withColumn("alert_id", alert_id()).join(sent, "alert_id").select(*LOG_COLUMNS), log_dir)
    return missing
