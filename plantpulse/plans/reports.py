"""Operator reports over the stored message table.

Counts and summaries per window, hour, day, producer or reading id.  They all
start from the same parse as the monitoring jobs and aggregate with algebraic
or mergeable aggregates (counts, sums, HyperLogLog, quantile sketches), so a
hot producer, hour or reading id is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.functions.bands import colour_for
from plantpulse.functions.clock import clock_time, reading_time, reading_time_format
from plantpulse.functions.payload import JSON_OPTIONS, payload_text, single_object
from plantpulse.operators import readings as reading_ops
from plantpulse.operators.stats import exact_median
from plantpulse.operators.windows import day_of, hour_of, shift, window_start
from plantpulse.plans.monitoring import METRIC_READING, _readings, machine_alerts, parse_messages
from plantpulse.schemas import METRICS
from plantpulse.session import use_utc
from plantpulse.sources.tables import read_messages

READING_KEYS = ("id", "time", "motor_power", "pressure", "temperature")


def _parsed_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once (redeliveries dropped), with ``_reason`` and the metrics.

    Payloads are parsed first, so they are not shuffled to find redeliveries.
    """
    use_utc(spark)
    messages = read_messages(spark, tables_dir).select("message_id", "publish_ts", "ordering_key", "value")
    parsed = reading_ops.with_parsed_payload(messages).select("message_id", "publish_ts", "ordering_key", "_reason", *METRICS)
    return reading_ops.dedupe_copies(parsed, "message_id")


def window_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute: readings, usable values per metric and distinct producers."""
    r = _readings(spark, tables_dir, ("ordering_key",), METRIC_READING)
    r = r.withColumn("window_start", window_start(F.col("publish_ts")))
    out = r.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("temperature").alias("n_temperature"),
        F.count("pressure").alias("n_pressure"),
        F.count("motor_power").alias("n_motor_power"),
        F.countDistinct("ordering_key").alias("n_producers"),
    )
    return out.select(
        "window_start",
        shift(F.col("window_start"), 60).alias("window_end"),
        "n_readings",
        "n_temperature",
        "n_pressure",
        "n_motor_power",
        "n_producers",
    )


def message_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rejected messages by reason, with the distinct producers involved."""
    parsed = _parsed_once(spark, tables_dir)
    rejects = reading_ops.split_parsed(parsed, False, ["publish_ts", "ordering_key", F.col("_reason").alias("reason")])
    return rejects.groupBy(hour_of(F.col("publish_ts")).alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("n_rejects"), F.countDistinct("ordering_key").alias("n_producers")
    )


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer and UTC day: messages, rejects, missing and NaN metric values."""
    parsed = _parsed_once(spark, tables_dir)
    ok = F.col("_reason").isNull()
    return parsed.groupBy(
        F.col("ordering_key").alias("producer"), day_of(F.col("publish_ts")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.col("_reason")).alias("n_rejected"),
        F.count(F.when(ok & F.col("temperature").isNull(), 1)).alias("n_null_temperature"),
        F.count(F.when(ok & F.col("pressure").isNull(), 1)).alias("n_null_pressure"),
        F.count(F.when(ok & F.col("motor_power").isNull(), 1)).alias("n_null_motor_power"),
        F.count(
            F.when(ok & (F.isnan("temperature") | F.isnan("pressure") | F.isnan("motor_power")), 1)
        ).alias("n_nan"),
    )


def conflicting_reading_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading ids published with different content (time or any metric)."""
    r = _readings(spark, tables_dir).where(F.col("id").isNotNull())
    # Grouping normalises NaN and compares NULLs as equal, so distinct
    # versions are counted by grouping on the content first.
    versions = r.groupBy("id", "time", "motor_power", "pressure", "temperature").agg(
        F.count(F.lit(1)).alias("_c"), F.min("publish_ts").alias("_first"), F.max("publish_ts").alias("_last")
    )
    out = versions.groupBy("id").agg(
        F.sum("_c").alias("n_readings"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_publish_ts"),
        F.max("_last").alias("last_publish_ts"),
    )
    return out.where(F.col("n_versions") > 1)


def reading_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every single reading rated (not window means), counted per metric and colour."""
    r = _readings(spark, tables_dir, columns=METRIC_READING)
    rated = r.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), colour_for(m, F.col(m)).alias("colour"))
                    for m in METRICS
                ]
            )
        )
    ).where(F.col("colour").isNotNull())
    return rated.groupBy("metric", "colour").agg(F.count(F.lit(1)).alias("n_readings"))


def status_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of minute alerts per metric and colour."""
    alerts = machine_alerts(spark, tables_dir)
    return alerts.groupBy(
        day_of(F.col("window_start")).alias("day"),
        "metric",
        F.element_at(F.split("status", "_"), -1).alias("colour"),
    ).agg(F.count(F.lit(1)).alias("n_alerts"))


def hourly_metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, NaN count, min, max and mean of each metric."""
    r = _readings(spark, tables_dir, columns=METRIC_READING)
    long = r.select(hour_of(F.col("publish_ts")).alias("hour"), F.inline(reading_ops.metric_array()))
    long = long.where(F.col("value").isNotNull())
    clean = F.when(~F.isnan("value"), F.col("value"))
    return long.groupBy("hour", "metric").agg(
        F.count("value").alias("n_values"),
        F.count(F.when(F.isnan("value"), 1)).alias("n_nan"),
        F.min(clean).alias("min_value"),
        F.max(clean).alias("max_value"),
        F.avg(clean).alias("mean_value"),
    )


def metric_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate hourly median, p90 and p99 of each metric (mergeable sketch)."""
    r = _readings(spark, tables_dir, columns=METRIC_READING)
    long = r.select(hour_of(F.col("publish_ts")).alias("hour"), F.inline(reading_ops.metric_array()))
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = long.groupBy("hour", "metric").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "hour",
        "metric",
        "n_values",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_producers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly readings with HyperLogLog estimates of distinct producers and reading ids."""
    r = _readings(spark, tables_dir, ("ordering_key",), ("publish_ts", "id"))
    return r.groupBy(hour_of(F.col("publish_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("ordering_key", 0.01).alias("approx_producers"),
        F.approx_count_distinct("id", 0.01).alias("approx_ids"),
    )


def snapshot_resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer: readings, distinct reading ids, and readings that resend an earlier id.

    Within a producer every occurrence of a reading id after its first is a
    resend, so resends are the non-NULL ids minus the distinct ones; no
    ordering is needed.
    """
    r = _readings(spark, tables_dir, ("ordering_key",), ("id",)).withColumnRenamed("ordering_key", "producer")
    per_id = r.groupBy("producer", "id").agg(F.count(F.lit(1)).alias("_c"))
    out = per_id.groupBy("producer").agg(
        F.sum("_c").alias("n_readings"),
        F.count("id").alias("n_distinct_ids"),
        F.sum(F.when(F.col("id").isNotNull(), F.col("_c") - 1).otherwise(0)).alias("n_resent"),
    )
    return out.select(
        "producer",
        F.col("n_readings").cast("bigint"),
        "n_distinct_ids",
        F.col("n_resent").cast("bigint"),
    )


def producer_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer: how far reading clocks lie from the broker publish time, in seconds."""
    r = _readings(spark, tables_dir, ("ordering_key",), ("publish_ts", "time"))
    r = r.withColumnRenamed("ordering_key", "producer")
    ts = clock_time(F.col("time"))
    skew = r.select(
        "producer",
        ((F.unix_micros(ts) - F.unix_micros("publish_ts")) / F.lit(1_000_000.0)).alias("skew"),
    ).where(F.col("skew").isNotNull())
    med = exact_median(skew, ["producer"], "skew")
    return med.select(
        "producer",
        F.col("n").alias("n_clock"),
        F.col("median").alias("median_skew_seconds"),
        F.col("min").alias("min_skew_seconds"),
        F.col("max").alias("max_skew_seconds"),
    )


def normalize_reading_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed reading's time text read as a timestamp, with its format."""
    p = parse_messages(spark, tables_dir)
    return p.select(
        "message_id",
        "time",
        reading_time(F.col("time")).alias("time_ts"),
        reading_time_format(F.col("time")).alias("time_format"),
    )


def payload_extra_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload keys outside the reading schema: how often, by how many producers, since when."""
    use_utc(spark)
    messages = read_messages(spark, tables_dir)
    text = payload_text(F.col("value"))
    keys = F.when(single_object(text), F.map_keys(F.from_json(text, "map<string,string>", JSON_OPTIONS)))
    exploded = messages.select(
        "message_id", "publish_ts", "ordering_key", F.explode(F.array_distinct(keys)).alias("key_name")
    ).where(~F.col("key_name").isin(*READING_KEYS))
    # Redeliveries are dropped among the few messages with extra keys.
    exploded = exploded.distinct()
    return exploded.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("ordering_key").alias("n_producers"),
        F.min("publish_ts").alias("first_seen"),
        F.max("publish_ts").alias("last_seen"),
    )


def top_red_hours(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The hours with the most red minute alerts (ties: earlier hour first)."""
    alerts = machine_alerts(spark, tables_dir)
    per_hour = alerts.groupBy(hour_of(F.col("window_start")).alias("hour")).agg(
        F.count(F.when(F.col("status").endswith("_red"), 1)).alias("n_red"),
        F.count(F.lit(1)).alias("n_alerts"),
    )
    best = per_hour.where(F.col("n_red") > 0).orderBy(F.col("n_red").desc(), F.col("hour").asc()).limit(top)
    w = Window.orderBy(F.col("n_red").desc(), F.col("hour").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "hour", "n_red", "n_alerts")


def shifted_value(x: Column, metric: str, factor: float = 10.0) -> Column:
    """True when ``x`` looks like a plausible reading of ``metric`` with its decimal point shifted.

    Plausible means within half the yellow low to one and a half times the
    yellow high limit of the metric's band; a value is flagged when it is
    above that range while ``x / factor`` is inside it.
    """
    from plantpulse.functions.bands import BANDS_BY_METRIC

    b = BANDS_BY_METRIC[metric]
    lo, hi = 0.5 * b.yellow_low, 1.5 * b.yellow_high
    scaled = x / F.lit(factor)
    return (x > F.lit(hi)) & (scaled >= F.lit(lo)) & (scaled <= F.lit(hi))


def shifted_decimal_sessions(
    spark: SparkSession, tables_dir: str, gap_seconds: int = 30, share: float = 0.5
) -> DataFrame:
    """Producer sessions whose pressure or motor power looks ten times too large.

    Sessions are runs of a producer's readings with gaps under
    ``gap_seconds`` (as in producer_sessions).  Per session: readings, the
    pressure and motor power values, how many of them look shifted (see
    :func:`shifted_value`), and ``flagged`` when at least ``share`` of either
    metric's values do.
    """
    from plantpulse.plans.timeline import sessionize

    r = _readings(spark, tables_dir, ("ordering_key",), ("publish_ts", "pressure", "motor_power"))
    r = r.where(F.col("ordering_key").isNotNull())
    counted = r.select(
        F.col("ordering_key").alias("producer"),
        "publish_ts",
        *[
            c.cast("int").alias(name)
            for m in ("pressure", "motor_power")
            for name, c in (
                (f"n_{m}", F.col(m).isNotNull() & ~F.isnan(m)),
                (f"n_{m}_shifted", F.coalesce(shifted_value(F.col(m), m), F.lit(False))),
            )
        ],
    )
    sums = ["n_pressure", "n_pressure_shifted", "n_motor_power", "n_motor_power_shifted"]
    s = sessionize(counted, "producer", "publish_ts", gap_seconds, sums)

    def over(n: str, k: str):
        return (F.col(n) > 0) & (F.col(k) >= F.lit(share) * F.col(n))

    return s.select(
        "producer",
        "session_start",
        "session_end",
        F.col("n").alias("n_readings"),
        *[F.col(c).cast("bigint").alias(c) for c in sums],
        (over("n_pressure", "n_pressure_shifted") | over("n_motor_power", "n_motor_power_shifted")).alias("flagged"),
    )
