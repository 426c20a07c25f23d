"""Neighbours in time order without one global sort.

A ``lag`` or ``lead`` over a whole key (one metric, one machine) puts the
key's entire history in one task.  These operators cut the time axis into
coarse buckets (a day by default) and take neighbours inside each
(key, bucket) partition.  Rows at a bucket edge get their neighbour from a
small per-bucket summary (one row per key and non-empty bucket) whose own
lag/lead is cheap: its size is the number of buckets, not the number of rows.
Work per task is bounded by the rows of one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.operators.stats import null_safe_join
from plantpulse.operators.windows import window_start

DAY = 86_400


def _bucket(ts: Column, seconds: int) -> Column:
    return window_start(ts, seconds)


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    bucket_seconds: int = DAY,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Add ``prev_<v>`` for each ``v`` in ``values``: that column of the previous row.

    Rows are ordered by ``order`` (a timestamp) and then ``tiebreak`` within
    each group of ``keys`` (NULL keys form their own group); the first row
    of a group gets NULLs.  Also adds ``prev_<order>``.
    """
    tiebreak = tiebreak or []
    cols = [order, *values]
    b = df.withColumn("_bucket", _bucket(F.col(order), bucket_seconds))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order, *tiebreak)
    lagged = b
    for c in cols:
        lagged = lagged.withColumn(f"prev_{c}", F.lag(c).over(w))
    lagged = lagged.withColumn("_first_in_bucket", F.row_number().over(w) == 1)

    # Last row of every non-empty bucket, then the previous bucket's last row.
    order_key = F.struct(order, *tiebreak)
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), order_key).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_carry"))

    joined = null_safe_join(lagged, carry, [*keys, "_bucket"], "left")
    out = joined
    for c in cols:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_first_in_bucket"), F.col("_carry")[c]).otherwise(F.col(f"prev_{c}"))
        )
    return out.drop("_bucket", "_first_in_bucket", "_carry")


def with_next(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    bucket_seconds: int = DAY,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Add ``next_<v>`` for ``order`` and each of ``values``: the following row's column."""
    tiebreak = tiebreak or []
    cols = [order, *values]
    b = df.withColumn("_bucket", _bucket(F.col(order), bucket_seconds))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order, *tiebreak)
    led = b
    for c in cols:
        led = led.withColumn(f"next_{c}", F.lead(c).over(w))
    led = led.withColumn("_last_in_bucket", F.lead(F.lit(1)).over(w).isNull())

    order_key = F.struct(order, *tiebreak)
    first = b.groupBy(*keys, "_bucket").agg(
        F.min_by(F.struct(*[F.col(c).alias(c) for c in cols]), order_key).alias("_first")
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carry = first.select(*keys, "_bucket", F.lead("_first").over(wb).alias("_carry"))

    joined = null_safe_join(led, carry, [*keys, "_bucket"], "left")
    out = joined
    for c in cols:
        out = out.withColumn(
            f"next_{c}", F.when(F.col("_last_in_bucket"), F.col("_carry")[c]).otherwise(F.col(f"next_{c}"))
        )
    return out.drop("_bucket", "_last_in_bucket", "_carry")
