"""The red-minute forecast: probabilities in range and better than the majority guess on held-out minutes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantpulse.plans.forecast import red_window_forecast


@pytest.mark.parametrize("name", ["sf0.01"])
def test_held_out_accuracy_beats_majority(spark, name):
    from tests.conftest import data_dir

    df = red_window_forecast(spark, data_dir(name))
    stats = df.agg(
        F.min("p_red").alias("lo"),
        F.max("p_red").alias("hi"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    assert 0.0 < stats.lo <= stats.hi < 1.0
    held = df.where("not in_training and actual_red is not null").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_red") == F.col("actual_red")).cast("double")).alias("acc"),
        F.avg(F.col("actual_red").cast("double")).alias("red_rate"),
    ).collect()[0]
    assert held.n > 100
    assert held.acc > max(held.red_rate, 1 - held.red_rate)


def test_next_minute_is_one_minute_later(spark, small_dir):
    df = red_window_forecast(spark, small_dir)
    bad = df.where(F.col("window_start") != F.col("based_on") + F.expr("INTERVAL 60 SECONDS")).count()
    assert bad == 0
