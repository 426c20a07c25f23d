"""Monitoring jobs over the stored message table.

Each function takes a session and a folder of tables (see
:mod:`plantpulse.sources.tables`) and returns the job's result as a lazy
DataFrame.  Readings are the accepted payloads of ``sensor_messages`` with
broker redeliveries (copies sharing a ``message_id``) collapsed; a reading id
resent under a new message id counts again.  Windows are 60-second,
epoch-aligned and half-open on the broker publish time, in UTC.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.functions.encode import alert_payload, clock_text
from plantpulse.operators import alerts as alert_ops
from plantpulse.operators import readings as reading_ops
from plantpulse.operators.windows import tumbling_window as add_window
from plantpulse.operators.windows import window_mean_parts, window_means, window_start
from plantpulse.schemas import METRICS, RAW_DECIMAL
from plantpulse.session import use_utc
from plantpulse.sources.tables import read_band_limits, read_messages


METRIC_READING = ("publish_ts", "temperature", "pressure", "motor_power")


def _readings(
    spark: SparkSession,
    tables_dir: str,
    extra: tuple[str, ...] = (),
    columns: tuple[str, ...] = reading_ops.READING_COLUMNS,
) -> DataFrame:
    use_utc(spark)
    return reading_ops.readings(read_messages(spark, tables_dir), extra, columns)


def machine_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute, each metric's mean over all producers, rated with its alert text.

    The flagship result: window_start, window_end, metric, mean, status,
    notification.  One parse (map side), one exchange on ``message_id`` to
    drop redeliveries, one tiny exchange of partial aggregates per window.
    """
    return alert_ops.machine_alerts(_readings(spark, tables_dir, columns=METRIC_READING))


def machine_alerts_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute alerts per producer (the message ordering key; NULL is one group)."""
    readings = _readings(spark, tables_dir, ("ordering_key",), METRIC_READING)
    readings = readings.withColumnRenamed("ordering_key", "producer")
    return alert_ops.machine_alerts(readings, keys=("producer",))


def red_alert_producers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each red minute alert, the producers without whose readings the minute would not be red.

    Readings are summed per minute and producer first.  The mean of the others
    adds up the sums before and after a producer, so nothing is subtracted
    and it is as exact as the alert's own.
    """
    readings = _readings(spark, tables_dir, ("ordering_key",), METRIC_READING)
    minutes = readings.select(F.col("ordering_key").alias("producer"), window_start(F.col("publish_ts")).alias("window_start"), *METRICS)
    parts = ("n", "nbad", "dsum", "fsum")
    per_metric = [F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}_{p}").alias(p) for p in parts]) for m in METRICS]
    sums = window_mean_parts(minutes, ["window_start", "producer"]).select("window_start", "producer", F.inline(F.array(*per_metric)))
    # A producer without finite values adds zero; a null sum means that the decimal overflowed.
    dsum = F.when(F.col("n") == F.col("nbad"), F.lit(0).cast(RAW_DECIMAL)).otherwise(F.col("dsum"))
    sums = sums.where("n > 0").withColumn("dsum", dsum).withColumn("overflow", F.col("dsum").isNull().cast("int"))

    minute = Window.partitionBy("window_start", "metric")
    before = minute.orderBy("producer").rowsBetween(Window.unboundedPreceding, -1)
    after = minute.orderBy(F.desc_nulls_last("producer")).rowsBetween(Window.unboundedPreceding, -1)

    def mean_of(name: str, total: Callable[[str], Column]) -> dict[str, Column]:
        exact = (total("nbad") == 0) & (total("overflow") == 0)
        exact_sum = F.when(exact, total("dsum"))
        mean = F.when(total("n") > 0, F.coalesce(exact_sum.cast("double"), total("fsum")) / total("n"))
        return {f"{name}_n": total("n"), f"{name}_sum": exact_sum, f"{name}_mean": mean}

    def others(part: str) -> Column:
        return F.try_add(*[F.coalesce(F.try_sum(part).over(w), F.lit(0)) for w in (before, after)])

    both = sums.withColumns(mean_of("all", lambda part: F.try_sum(part).over(minute)) | mean_of("rest", others))
    both = both.select("window_start", "metric", "producer", F.col("n").alias("own_n"), *[f"{s}_{c}" for s in ("all", "rest") for c in ("n", "sum", "mean")])

    def rated(df: DataFrame, name: str) -> DataFrame:
        named = df.withColumns({"mean": F.col(f"{name}_mean"), "n_values": F.col(f"{name}_n"), "exact_sum": F.col(f"{name}_sum")})
        return alert_ops.rate_means(named)

    red = rated(both, "all").where("colour = 'red'").drop("mean", "n_values", "exact_sum", "colour", "status", "notification")
    return rated(red.where("rest_n > 0"), "rest").where("colour != 'red'").select(
        "window_start",
        "metric",
        "producer",
        F.col("all_mean").alias("mean"),
        F.col("own_n").alias("n_values"),
        F.col("rest_mean").alias("mean_without"),
        F.col("status").alias("status_without"),
    )


def alerts_with_band_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute alerts rated against the band table instead of built-in limits."""
    means = window_means(_readings(spark, tables_dir, columns=METRIC_READING))
    rated = alert_ops.rate_means_with_table(means, read_band_limits(spark, tables_dir))
    return rated.select(*alert_ops.ALERT_COLUMNS)


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages as typed readings, redeliveries kept."""
    use_utc(spark)
    return reading_ops.parse_messages(read_messages(spark, tables_dir))


def reject_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the parser rejects, unchanged, with the reason."""
    use_utc(spark)
    return reading_ops.reject_messages(read_messages(spark, tables_dir))


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table with broker redeliveries removed, one row per message_id."""
    use_utc(spark)
    return reading_ops.dedupe_messages(read_messages(spark, tables_dir))


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed reading with its 60-second window."""
    parsed = parse_messages(spark, tables_dir).select("message_id", "publish_ts")
    return add_window(parsed)


def extract_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the parsed readings: one row per reading and metric."""
    return reading_ops.extract_metrics(parse_messages(spark, tables_dir))


def _metric_mean(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    means = window_means(_readings(spark, tables_dir, columns=("publish_ts", metric)), metrics=(metric,))
    return means.select("window_start", "window_end", "mean", "n_values")


def mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean temperature per minute over all producers."""
    return _metric_mean(spark, tables_dir, "temperature")


def mean_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean pressure per minute over all producers."""
    return _metric_mean(spark, tables_dir, "pressure")


def mean_motor_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean motor power per minute over all producers."""
    return _metric_mean(spark, tables_dir, "motor_power")


def status_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute mean temperatures rated green, yellow or red with the alert text."""
    return alert_ops.metric_status(_readings(spark, tables_dir, columns=("publish_ts", "temperature")), "temperature")


def status_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute mean pressures rated green, yellow or red with the alert text."""
    return alert_ops.metric_status(_readings(spark, tables_dir, columns=("publish_ts", "pressure")), "pressure")


def status_motor_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute mean motor powers rated green, yellow or red with the alert text."""
    return alert_ops.metric_status(_readings(spark, tables_dir, columns=("publish_ts", "motor_power")), "motor_power")


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute alerts stamped with the processing clock and encoded as JSON."""
    alerts = machine_alerts(spark, tables_dir).withColumn("processingTime", clock_text(F.current_timestamp()))
    return alerts.select("window_start", "metric", "processingTime", alert_payload().alias("value"))
