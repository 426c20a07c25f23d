"""Exact order statistics without collecting a group into one task.

``exact_median`` makes two passes.  The first aggregates, per group, the
count, minimum, maximum and a ``percentile_approx`` bracket around the middle
ranks (a mergeable sketch, combined map-side).  The second joins the bracket
back and, in one aggregation, counts the values below it and counts each
distinct value inside it.  The bracket spans a small fraction of each group's
ranks, so a group holding a third of all rows still sends only a handful of
(value, count) pairs to its final task.  The per-group summary is written once
and read back: its size is then known, and Spark broadcasts it if it is small,
so that the values need not meet by group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.session import new_run_dir
from plantpulse.sinks.tables import stage

SKETCH_ACCURACY = 10_000
_MARGIN = 5.0 / SKETCH_ACCURACY


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other."""
    # Frames derived from the same input share column lineage, so the right
    # side's keys are renamed before the NULL-safe equality join.
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group of ``keys``: ``n``, ``min``, ``max`` and the exact ``median``.

    Only non-NULL values count.  The median is the middle value, or the mean
    of the two middle values when ``n`` is even.  NULL keys form their own
    group.
    """
    if not keys:
        # A constant key keeps every step an equi-join on the group.
        return exact_median(df.withColumn("_all", F.lit(0)), ["_all"], value).drop("_all")
    v = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    lo_q, hi_q = max(0.0, 0.5 - _MARGIN), min(1.0, 0.5 + _MARGIN)
    summary = v.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        F.percentile_approx("_v", [lo_q, hi_q], SKETCH_ACCURACY).alias("_br"),
    ).select(*keys, "n", "min", "max", F.col("_br")[0].alias("_lo"), F.col("_br")[1].alias("_hi"))
    summary = stage(summary, f"{new_run_dir(df.sparkSession, 'exact_median')}/summary")

    j = null_safe_join(v, summary.select(*keys, "_lo", "_hi"), keys)
    # One aggregation: the values below the bracket collapse into a single
    # row (flag 0); each distinct value inside it keeps its own row (flag 1).
    slot = F.when(F.col("_v") < F.col("_lo"), F.lit(0)).when(F.col("_v") <= F.col("_hi"), F.lit(1))
    counted = (
        j.withColumn("_slot", slot)
        .where(F.col("_slot").isNotNull())
        .groupBy(*keys, "_slot", F.when(F.col("_slot") == 1, F.col("_v")).alias("_x"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys).orderBy("_slot", "_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = null_safe_join(counted.withColumn("_cum", F.sum("_c").over(w)), summary.select(*keys, "n"), keys)
    lower_rank = F.floor((F.col("n") + 1) / 2)
    upper_rank = F.floor(F.col("n") / 2) + 1
    inside = F.col("_slot") == 1
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when(inside & (F.col("_cum") >= lower_rank), F.col("_x"))).alias("_m1"),
        F.min(F.when(inside & (F.col("_cum") >= upper_rank), F.col("_x"))).alias("_m2"),
    )
    out = null_safe_join(summary, picked, keys, "left")
    return out.select(*keys, "n", "min", "max", ((F.col("_m1") + F.col("_m2")) / 2).alias("median"))
