"""The alert archive: alerts pushed by the broker, decoded and stored once per delivery.

Pushes carry Base64 of the alert JSON.  Decoding is strict (standard,
padded Base64; UTF-8; exactly one JSON object with string texts and a numeric
mean).  Redeliveries repeat the whole push and collapse on ``event_id``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions.bands import colour, notification, status
from plantpulse.functions.clock import clock_time
from plantpulse.functions.json_record import parse_record, strict_base64
from plantpulse.operators.readings import dedupe_copies, rows_where
from plantpulse.operators.windows import hour_of
from plantpulse.session import broadcast_if_small, new_run_dir, use_utc
from plantpulse.sinks import raw_table as rt
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_band_limits, read_table

ALERT_FIELDS = {"processingTime": "string", "mean": "number", "status": "string", "notification": "string"}
ARCHIVE_COLUMNS = ("event_id", "event_ts", "processingTime", "mean", "status", "notification")


def decode_pushes(pushes: DataFrame) -> DataFrame:
    """Every push with ``reason`` (NULL when decoded) and the four alert fields."""
    raw = pushes.withColumn("_bytes", strict_base64(F.col("data")))
    parsed = raw.withColumn("_p", parse_record(F.col("_bytes"), ALERT_FIELDS))
    reason = F.when(F.col("_bytes").isNull(), F.lit("bad_base64")).otherwise(F.col("_p.reason"))
    ok = reason.isNull()
    return parsed.select(
        "event_id",
        "event_ts",
        "data",
        reason.alias("reason"),
        *[F.when(ok, F.col("_p")[name]).alias(name) for name in ALERT_FIELDS],
    )


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    pushes = dedupe_copies(read_table(spark, tables_dir, "alert_pushes").select("event_id", "event_ts", "data"), "event_id")
    return decode_pushes(pushes)


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Decoded pushes only, with the archive columns (the decode runs once per push)."""
    return rows_where(decoded, F.col("reason").isNull(), list(ARCHIVE_COLUMNS))


ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("processingTime", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("notification", T.StringType()),
    ]
)


def archive_batch(spark: SparkSession, pushes: DataFrame, table: str, batch: str) -> DataFrame:
    """Decode one batch of pushes into the alerts table, once per event id across batches.

    Undecodable pushes go, with their reason, to the table's quarantine.
    Returns the rows this batch appended.  Batch and stream runs share it,
    so both give the same table.
    """
    pushes = dedupe_copies(pushes.select("event_id", "event_ts", "data"), "event_id")
    decoded = stage(decode_pushes(pushes), f"{table}/_staging/decoded={batch}")
    rt.quarantine(rows_where(decoded, F.col("reason").isNotNull(), ["event_id", "event_ts", "data", "reason"]), table, batch)
    rows = archive_rows(decoded)
    return rt.append_new(spark, rows, table, "event_id", "event_ts", batch, lambda new, keep: new.select(*keep, *ARCHIVE_COLUMNS), ARCHIVE_SCHEMA)


def alert_archive(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Decode the pushed alerts and append them to the alerts table once per event id.

    Returns the rows appended by this run; the table (``table``, or a new one
    under the work root) afterwards holds its earlier rows plus these.
    """
    use_utc(spark)
    target = table or f"{new_run_dir(spark, 'alert_archive')}/alerts"
    pushes = read_table(spark, tables_dir, "alert_pushes")
    return archive_batch(spark, pushes, target, f"run-{uuid.uuid4().hex[:12]}")


def archived_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly archived alerts by status (unreadable clocks form one NULL hour), with NaN means."""
    rows = archive_rows(_decoded(spark, tables_dir))
    return rows.groupBy(hour_of(clock_time(F.col("processingTime"))).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count(F.when(F.isnan("mean"), 1)).alias("n_nan")
    )


def alert_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived alerts whose status or text disagrees with a fresh rating of their own mean.

    The metric is the band whose ``status_prefix + '_'`` begins the status
    (the longest such prefix if several do).  The band table, checked small,
    is attached to every alert as one array through a broadcast join on a
    constant key, so the match is a per-row array filter: no shuffle of the
    archive.
    """
    rows = archive_rows(_decoded(spark, tables_dir))
    bands = broadcast_if_small(read_band_limits(spark, tables_dir).dropDuplicates(["status_prefix"]))
    band_array = bands.agg(
        F.collect_list(
            F.struct("status_prefix", "label", "green_low", "green_high", "yellow_low", "yellow_high")
        ).alias("_bands")
    ).withColumn("_k", F.lit(0))
    joined = rows.withColumn("_k", F.lit(0)).join(F.broadcast(band_array), "_k", "left")
    matching = F.filter(
        F.coalesce(F.col("_bands"), F.array().cast(band_array.schema["_bands"].dataType)),
        lambda b: F.col("status").startswith(F.concat(b["status_prefix"], F.lit("_"))),
    )
    best = F.array_max(F.transform(matching, lambda b: F.struct(F.length(b["status_prefix"]).alias("l"), b.alias("b"))))
    with_band = joined.select("event_id", "mean", "status", "notification", best["b"].alias("_band"))
    b = F.col("_band")
    c = colour(F.col("mean"), b["green_low"], b["green_high"], b["yellow_low"], b["yellow_high"])
    matched = b.isNotNull()
    rated = with_band.select(
        "event_id",
        "mean",
        "status",
        "notification",
        matched.alias("_matched"),
        F.when(matched & F.col("mean").isNotNull(), status(c, b["status_prefix"])).alias("expected_status"),
        F.when(matched & F.col("mean").isNotNull(), notification(c, b["label"])).alias("_expected_text"),
    )
    status_ok = F.col("expected_status").eqNullSafe(F.col("status"))
    text_ok = F.col("_expected_text").eqNullSafe(F.col("notification"))
    flagged = rated.where(~F.col("_matched") | ~status_ok | ~text_ok)
    return flagged.select("event_id", "mean", "status", "expected_status", text_ok.alias("notification_ok"))


def alert_delivery_latency(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per delivery hour: how long archived alerts took from their processing clock to delivery.

    Latency is ``event_ts - processingTime`` in seconds, for alerts whose
    processingTime reads as a clock text; per hour of event_ts (UTC): alerts,
    alerts with a readable clock, mean, maximum, and approximate median and
    99th percentile latency (mergeable sketch).
    """
    rows = archive_rows(_decoded(spark, tables_dir))
    made = clock_time(F.col("processingTime"))
    latency = (F.unix_micros("event_ts") - F.unix_micros(made)) / F.lit(1_000_000.0)
    timed = rows.select(hour_of(F.col("event_ts")).alias("hour"), latency.alias("latency"))
    out = timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count("latency").alias("n_timed"),
        F.avg("latency").alias("mean_latency_seconds"),
        F.max("latency").alias("max_latency_seconds"),
        F.percentile_approx("latency", [0.5, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "hour",
        "n_alerts",
        "n_timed",
        "mean_latency_seconds",
        F.col("_q")[0].alias("p50_latency_seconds"),
        F.col("_q")[1].alias("p99_latency_seconds"),
        "max_latency_seconds",
    )
