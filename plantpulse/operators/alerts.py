"""Rated window alerts: the mean of each metric per window, green/yellow/red.

With the built-in bands the rating is a CASE over the metric name, so no join
is needed.  With a band table the means join it on ``metric``; the table is
broadcast only after a count shows it is small, and joined by shuffle
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.bands import DEFAULT_BANDS, colour, notification, status
from plantpulse.functions.cache import per_context
from plantpulse.operators.windows import window_means
from plantpulse.session import broadcast_if_small

ALERT_COLUMNS = ("window_start", "window_end", "metric", "mean", "status", "notification")


def _by_metric(metric: Column, attr: str, bands=DEFAULT_BANDS) -> Column:
    expr = None
    for b in bands:
        value = F.lit(getattr(b, attr))
        expr = F.when(metric == b.metric, value) if expr is None else expr.when(metric == b.metric, value)
    return expr


@per_context
def _rating(bands) -> tuple[Column, Column, Column, Column]:
    m = F.col("metric")
    known = m.isin(*[b.metric for b in bands])
    c = colour(
        F.col("mean"),
        _by_metric(m, "green_low", bands),
        _by_metric(m, "green_high", bands),
        _by_metric(m, "yellow_low", bands),
        _by_metric(m, "yellow_high", bands),
        F.col("exact_sum"),
        F.col("n_values"),
    ).alias("colour")
    st = status(F.col("colour"), _by_metric(m, "status_prefix", bands)).alias("status")
    text = notification(F.col("colour"), _by_metric(m, "label", bands)).alias("notification")
    return known, c, st, text


def rate_means(means: DataFrame, bands=DEFAULT_BANDS) -> DataFrame:
    """Add ``colour``, ``status`` and ``notification`` to long-form means.

    ``means`` needs metric, mean, n_values and exact_sum (as produced by
    :func:`plantpulse.operators.windows.window_means`).  Metrics without a
    band give no row.
    """
    known, c, st, text = _rating(tuple(bands))
    rated = means.where(known).select("*", c)
    return rated.select("*", st, text)


def rate_means_with_table(means: DataFrame, band_limits: DataFrame) -> DataFrame:
    """Like :func:`rate_means`, with limits, prefixes and labels from a band table."""
    bands = broadcast_if_small(
        band_limits.select(
            "metric", "status_prefix", "label", "green_low", "green_high", "yellow_low", "yellow_high"
        ).dropDuplicates(["metric"])
    )
    joined = means.join(bands, "metric", "inner")
    c = colour(
        F.col("mean"),
        F.col("green_low"),
        F.col("green_high"),
        F.col("yellow_low"),
        F.col("yellow_high"),
        F.col("exact_sum"),
        F.col("n_values"),
    )
    rated = joined.withColumn("colour", c)
    return rated.withColumn("status", status(F.col("colour"), F.col("status_prefix"))).withColumn(
        "notification", notification(F.col("colour"), F.col("label"))
    )


def machine_alerts(readings: DataFrame, ts: str = "publish_ts", seconds: int = 60, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per window (and ``keys``), each metric's mean over all readings, rated.

    Columns: ``keys``, window_start, window_end, metric, mean, status,
    notification.
    """
    rated = rate_means(window_means(readings, ts=ts, seconds=seconds, keys=keys))
    return rated.select(*keys, *ALERT_COLUMNS)


def metric_status(readings: DataFrame, metric: str) -> DataFrame:
    """One metric's rated window means: window_start, window_end, mean, status, notification."""
    means = window_means(readings, metrics=(metric,))
    return rate_means(means).select("window_start", "window_end", "mean", "status", "notification")
