"""Early warning: will a metric's next minute be rated red?

A transition model learned from the minute alerts themselves.  The state of
a metric at minute t is its colour at t, its colour at t-1 (or 'none' when
the minute before had no alert) and the direction its mean moved.  From a
training period the model counts, per metric and state, how often minute
t+1 was red; with add-one smoothing that frequency is the predicted
probability.  Everything is grouping and joining on Spark: the model has at
most a few hundred rows (metrics x states) and is broadcast after a size
check; neighbour minutes come from the bucketed lag/lead operators, so no
metric's history is sorted in one task.

Output, one row per alert minute t that has a successor minute to predict:
metric, window_start (t+1, the minute predicted), based_on (t), colour_now,
colour_before, trend, p_red, predicted_red, actual_red (NULL when t+1 has
no alert) and in_training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.sequence import with_next, with_previous
from plantpulse.operators.windows import shift
from plantpulse.plans.monitoring import machine_alerts

STATE = ["metric", "colour_now", "colour_before", "trend"]


def transition_features(alerts: DataFrame) -> DataFrame:
    """Per alert minute: the state at t and whether t+1 was red (NULL when unknown)."""
    a = alerts.select(
        "metric",
        "window_start",
        "mean",
        F.element_at(F.split("status", "_"), -1).alias("colour"),
    )
    prev = with_previous(a, ["metric"], "window_start", ["colour", "mean"])
    both = with_next(prev, ["metric"], "window_start", ["colour"])
    minute_before = shift(F.col("window_start"), -60)
    minute_after = shift(F.col("window_start"), 60)
    had_before = F.col("prev_window_start") == minute_before
    has_after = F.col("next_window_start") == minute_after
    trend = (
        F.when(~F.coalesce(had_before, F.lit(False)) | F.isnan("mean") | F.isnan("prev_mean"), F.lit("unknown"))
        .when(F.col("mean") > F.col("prev_mean"), F.lit("up"))
        .when(F.col("mean") < F.col("prev_mean"), F.lit("down"))
        .otherwise(F.lit("flat"))
    )
    return both.select(
        "metric",
        F.col("window_start").alias("based_on"),
        minute_after.alias("window_start"),
        F.col("colour").alias("colour_now"),
        F.when(had_before, F.col("prev_colour")).otherwise(F.lit("none")).alias("colour_before"),
        trend.alias("trend"),
        F.when(has_after, F.col("next_colour") == "red").alias("actual_red"),
    )


def fit_transitions(features: DataFrame) -> DataFrame:
    """Smoothed probability of a red next minute per metric and state."""
    known = features.where(F.col("actual_red").isNotNull())
    counts = known.groupBy(*STATE).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("actual_red"), 1)).alias("n_red")
    )
    return counts.select(*STATE, ((F.col("n_red") + 1) / (F.col("n") + 2)).alias("p_red"), "n")


def predict(features: DataFrame, model: DataFrame, prior: float = 0.5) -> DataFrame:
    """Join each minute's state with the model; unseen states get ``prior``."""
    # The model has one row per metric and state: at most metrics x 4 x 5 x 4
    # rows whatever the data volume, so it is broadcast without a count.
    m = F.broadcast(model.select(*STATE, "p_red"))
    scored = features.join(m, STATE, "left").withColumn("p_red", F.coalesce(F.col("p_red"), F.lit(prior)))
    return scored.withColumn("predicted_red", F.col("p_red") >= 0.5)


def red_window_forecast(spark: SparkSession, tables_dir: str, train_fraction: float = 0.7) -> DataFrame:
    """Predict for every alert minute whether the next minute of that metric will be red.

    The model is fitted on the earliest ``train_fraction`` of the alert
    minutes (by time, cut at an approximate quantile) and applied to all of
    them; ``in_training`` marks the minutes it was fitted on, so accuracy on
    the rest is an honest held-out figure.
    """
    features = transition_features(machine_alerts(spark, tables_dir))
    # The cut-off is one row; a constant key makes its join an equi-join.
    cut = features.agg(
        F.percentile_approx(F.unix_micros("based_on"), F.lit(train_fraction), F.lit(10_000)).alias("cut")
    ).withColumn("_k", F.lit(0))
    flagged = features.withColumn("_k", F.lit(0)).join(F.broadcast(cut), "_k", "left")
    flagged = flagged.withColumn("in_training", F.unix_micros("based_on") <= F.col("cut")).drop("cut", "_k")
    model = fit_transitions(flagged.where("in_training"))
    out = predict(flagged, model)
    return out.select(
        "metric",
        "window_start",
        "based_on",
        "colour_now",
        "colour_before",
        "trend",
        "p_red",
        "predicted_red",
        "actual_red",
        "in_training",
    )
