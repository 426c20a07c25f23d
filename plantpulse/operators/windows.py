"""Tumbling and sliding windows and the exact per-window means.

Window bounds are epoch-aligned and half-open ``[start, end)``, computed from
epoch microseconds, so they do not depend on the session time zone.

Window means aggregate in one pass: every metric's parts are algebraic
aggregates (count, decimal sum, float sum), so Spark combines them map-side
and only one partial row per window and task crosses the shuffle.  A window
holding a third of all readings therefore costs no more than any other.  The
wide result is turned into long form with ``inline`` after the aggregation,
which keeps it to one scan and one exchange for all metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.bands import decimal_mean_aggs, exact_mean_aggs, exact_parts
from plantpulse.functions.cache import per_context
from plantpulse.schemas import METRICS

MINUTE = 60


def window_start(ts: Column, seconds: int = MINUTE) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def shift(ts: Column, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds."""
    return ts + F.make_dt_interval(secs=F.lit(seconds))


def ceil_tick(ts: Column, seconds: int) -> Column:
    """First epoch-aligned multiple of ``seconds`` at or after ``ts``."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    rem = F.pmod(micros, step)
    return F.timestamp_micros(F.when(rem == 0, micros).otherwise(micros - rem + step))


def hour_of(ts: Column) -> Column:
    """``ts`` truncated to the hour, in UTC."""
    return window_start(ts, 3600)


def day_of(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def tumbling_window(df: DataFrame, ts: str = "publish_ts", seconds: int = MINUTE) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for each row's tumbling window."""
    start = window_start(F.col(ts), seconds)
    return df.withColumn("window_start", start).withColumn("window_end", shift(F.col("window_start"), seconds))


@per_context
def _mean_aggs(metrics: tuple[str, ...], decimal_input: bool) -> list[Column]:
    aggs = []
    for m in metrics:
        aggs += (decimal_mean_aggs if decimal_input else exact_mean_aggs)(F.col(m), m)
    return aggs


def window_mean_parts(
    df: DataFrame,
    keys: list[str | Column],
    metrics: tuple[str, ...] = METRICS,
    decimal_input: bool = False,
) -> DataFrame:
    """Aggregate the exact-mean parts of each metric per group of ``keys``."""
    return df.groupBy(*keys).agg(*_mean_aggs(tuple(metrics), decimal_input))


@per_context
def _long_form(metrics: tuple[str, ...]) -> Column:
    per_metric = []
    for m in metrics:
        p = exact_parts(m)
        per_metric.append(
            F.struct(
                F.lit(m).alias("metric"),
                p.mean.alias("mean"),
                p.n.alias("n_values"),
                p.exact_sum.alias("exact_sum"),
            )
        )
    return F.inline(F.array(*per_metric))


def long_means(parts: DataFrame, keys: list[str], metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Wide mean parts to one row per group and metric with at least one value.

    Columns: ``keys``, metric, mean, n_values, exact_sum.
    """
    out = parts.select(*keys, _long_form(tuple(metrics)))
    return out.where(F.col("n_values") > 0)


def window_means(
    df: DataFrame,
    ts: str = "publish_ts",
    seconds: int = MINUTE,
    keys: tuple[str, ...] = (),
    metrics: tuple[str, ...] = METRICS,
    decimal_input: bool = False,
) -> DataFrame:
    """Exact means per tumbling window (and optional keys) and metric.

    Columns: ``keys``, window_start, window_end, metric, mean, n_values,
    exact_sum.  A window or metric with no non-NULL value gives no row.
    """
    wdf = df.select(*keys, window_start(F.col(ts), seconds).alias("window_start"), *metrics)
    parts = window_mean_parts(wdf, [*keys, "window_start"], metrics, decimal_input)
    out = long_means(parts, [*keys, "window_start"], metrics)
    return out.select(
        *keys,
        "window_start",
        shift(F.col("window_start"), seconds).alias("window_end"),
        "metric",
        "mean",
        "n_values",
        "exact_sum",
    )


def sliding_window_means(
    df: DataFrame,
    ts: str = "publish_ts",
    length: int = 300,
    slide: int = MINUTE,
    metrics: tuple[str, ...] = METRICS,
) -> DataFrame:
    """Exact means over windows of ``length`` seconds starting every ``slide``.

    Rather than copying each reading into every window it falls in, readings
    are first aggregated per ``slide`` bucket (one partial row per bucket) and
    the small bucket aggregates are then fanned out to the ``length / slide``
    windows that cover them and summed again.  Sums, counts and flags are
    algebraic, so the result is exact and the fan-out touches only bucket
    rows, not readings.
    """
    if length % slide:
        raise ValueError("window length must be a multiple of the slide")
    k = length // slide
    buckets = window_mean_parts(
        df.select(window_start(F.col(ts), slide).alias("bucket"), *metrics), ["bucket"], metrics
    )
    offsets = F.sequence(F.lit(0), F.lit(k - 1))
    fanned = buckets.select(
        "*", F.explode(offsets).alias("_k")
    ).withColumn("window_start", F.timestamp_micros(F.unix_micros("bucket") - F.col("_k") * F.lit(slide * 1_000_000)))
    aggs = []
    for m in metrics:
        aggs += [
            F.sum(f"{m}_n").alias(f"{m}_n"),
            F.sum(f"{m}_nbad").alias(f"{m}_nbad"),
            F.try_sum(f"{m}_dsum").alias(f"{m}_dsum"),
            F.sum(f"{m}_fsum").alias(f"{m}_fsum"),
        ]
    # A bucket whose decimal sum overflowed must keep the window on the float path.
    overflow = [F.max(F.col(f"{m}_dsum").isNull() & (F.col(f"{m}_n") > F.col(f"{m}_nbad"))).alias(f"{m}_ovf") for m in metrics]
    parts = fanned.groupBy("window_start").agg(*aggs, *overflow)
    for m in metrics:
        parts = parts.withColumn(f"{m}_dsum", F.when(~F.col(f"{m}_ovf"), F.col(f"{m}_dsum")))
    out = long_means(parts, ["window_start"], metrics)
    return out.select(
        "window_start",
        shift(F.col("window_start"), length).alias("window_end"),
        "metric",
        "mean",
        "n_values",
        "exact_sum",
    )
