"""Publishing readings and alerts to message topics (batch).

Topics are folders of envelope-shaped Parquet files (see
:mod:`plantpulse.sinks.topics`).  Payloads are UTF-8 JSON whose numbers read
back to the same DOUBLE, with NaN and infinities as bare tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.encode import alert_payload, clock_text, reading_payload
from plantpulse.operators import readings as reading_ops
from plantpulse.plans.monitoring import machine_alerts
from plantpulse.session import new_run_dir, use_utc
from plantpulse.sinks.raw_table import path_exists
from plantpulse.sinks.tables import stage
from plantpulse.sinks.topics import alert_id, envelopes, read_topic, write_topic
from plantpulse.sources.tables import read_messages


def publish_readings(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Each parsed reading (message id once) written to a topic as a JSON payload, no key or attributes.

    Returns the envelopes as written: message_id, value, attributes, publish_ts.
    """
    use_utc(spark)
    readings = reading_ops.readings(read_messages(spark, tables_dir))
    out = envelopes(readings, reading_payload(), message_id=F.col("message_id"))
    run = new_run_dir(spark, "publish_readings")
    staged = stage(out, f"{run}/published")
    write_topic(staged, topic_dir or f"{run}/topic")
    return staged.select("message_id", "value", "attributes", "publish_ts")


def send_alerts(alerts: DataFrame, topic_dir: str, folder: str, revision: Column | None = None) -> DataFrame:
    """Publish rated alerts that the topic does not hold yet, one message each; returns what was published.

    An alert sent before is recognised by its :func:`alert_id`.  Adds processingTime, message_id, value and
    attributes to the alerts.  ``folder`` takes a staged copy.
    """
    spark = alerts.sparkSession
    named = alerts.withColumn("message_id", alert_id(revision))
    sent = read_topic(spark, topic_dir).select("message_id") if path_exists(spark, topic_dir) else None
    fresh = named if sent is None else named.join(sent, "message_id", "left_anti")
    encoded = fresh.withColumn("processingTime", clock_text(F.current_timestamp())).withColumns(
        {"value": alert_payload(), "attributes": F.create_map().cast("map<string,string>")}
    )
    staged = stage(encoded, folder)
    write_topic(envelopes(staged, F.col("value"), message_id=F.col("message_id")), topic_dir)
    return staged


def publish_alerts(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """One message per minute alert, its payload the encoded alert, without attributes.

    Alerts that the topic already holds are not sent again.  Returns
    window_start and metric (to identify each alert), value and attributes of
    the messages written.
    """
    run = new_run_dir(spark, "publish_alerts")
    sent = send_alerts(machine_alerts(spark, tables_dir), topic_dir or f"{run}/topic", f"{run}/published")
    return sent.select("window_start", "metric", "value", "attributes")
