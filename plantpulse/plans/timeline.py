"""Time-ordered jobs: status changes, red streaks, silence gaps, latest values,
sample-and-hold resampling, producer sessions and late-arrival accounting.

None of them sorts a whole key in one task: neighbours come from the bucketed
operators in :mod:`plantpulse.operators.sequence`, latest values from
``max_by`` aggregates (combined map-side), and sessions from running maxima
stitched over time buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.operators.alerts import ALERT_COLUMNS, rate_means
from plantpulse.operators.readings import READING_COLUMNS, dedupe_copies, split_parsed, with_parsed_payload
from plantpulse.operators.sequence import with_next, with_previous
from plantpulse.operators.windows import ceil_tick, shift, sliding_window_means as sliding_means, window_means, window_start
from plantpulse.plans.monitoring import METRIC_READING, _readings, machine_alerts
from plantpulse.plans.publish import send_alerts
from plantpulse.schemas import METRICS
from plantpulse.session import new_run_dir, use_utc
from plantpulse.sinks.tables import stage, write_json_snapshot
from plantpulse.sources.tables import read_messages, read_table

MINUTE_MICROS = 60_000_000


def status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute alerts whose status differs from the metric's previous alert."""
    alerts = machine_alerts(spark, tables_dir)
    prev = with_previous(alerts, ["metric"], "window_start", ["status"])
    kept = prev.where(F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status")))
    return kept.select(
        "window_start",
        "window_end",
        "metric",
        "mean",
        "status",
        "notification",
        F.col("prev_status").alias("previous_status"),
    )


def red_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of red alerts of one metric in consecutive minutes, with the largest mean of each."""
    return streaks(machine_alerts(spark, tables_dir).where(F.col("status").endswith("_red")))


def streaks(alerts: DataFrame) -> DataFrame:
    """Runs of consecutive minutes per metric, from at most one row a metric and minute.

    Runs are first found within each day.  Only those that touch midnight, two
    a day at most, can go on in the next day; they are then chained in time
    order.
    """
    day = Window.partitionBy("metric", "_day").orderBy("window_start")
    minute = F.unix_micros("window_start") / F.lit(MINUTE_MICROS)
    dated = alerts.select("metric", "window_start", "mean", window_start(F.col("window_start"), 86_400).alias("_day"))
    runs = (
        dated.withColumn("_run", minute.cast("bigint") - F.row_number().over(day))
        .groupBy("metric", "_day", "_run")
        .agg(
            F.min("window_start").alias("streak_start"),
            shift(F.max("window_start"), 60).alias("streak_end"),
            F.count(F.lit(1)).alias("n_windows"),
            F.max("mean").alias("max_mean"),
        )
    )
    at_midnight = (F.col("streak_start") == F.col("_day")) | (F.col("streak_end") == shift(F.col("_day"), 86_400))
    runs = runs.withColumn("_within", F.when(~at_midnight, F.col("_day")))
    order = Window.partitionBy("metric", "_within").orderBy("streak_start")
    goes_on = F.lag("streak_end").over(order).eqNullSafe(F.col("streak_start"))
    chained = runs.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_chain", F.sum("_new").over(order))
    return (
        chained.groupBy("metric", "_within", "_chain")
        .agg(
            F.min("streak_start").alias("streak_start"),
            F.max("streak_end").alias("streak_end"),
            F.sum("n_windows").alias("n_windows"),
            F.max("max_mean").alias("max_mean"),
        )
        .drop("_within", "_chain")
    )


def machine_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of whole minutes with no reading, between the first and last reading."""
    r = _readings(spark, tables_dir, columns=("publish_ts",))
    minutes = r.select(window_start(F.col("publish_ts")).alias("window_start")).distinct().withColumn("_k", F.lit(0))
    nxt = with_next(minutes, ["_k"], "window_start", [])
    gaps = nxt.where(F.col("next_window_start") > shift(F.col("window_start"), 60))
    n = ((F.unix_micros("next_window_start") - F.unix_micros("window_start")) / F.lit(MINUTE_MICROS)).cast("bigint") - 1
    return gaps.select(
        shift(F.col("window_start"), 60).alias("gap_start"),
        F.col("next_window_start").alias("gap_end"),
        n.alias("n_minutes"),
    )


def _latest(readings: DataFrame, keys: list[str]) -> DataFrame:
    order = F.struct("publish_ts", "id", "message_id")
    row = F.struct(*[F.col(c) for c in READING_COLUMNS])
    agg = readings.groupBy(*keys).agg(F.max_by(row, order).alias("_r"))
    return agg.select(*keys, *[F.col("_r")[c].alias(c) for c in READING_COLUMNS])


def latest_reading(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The newest reading (publish time, then id, then message id), stored as the snapshot.

    The one record overwrites the JSON snapshot in ``snapshot_dir`` (a new
    folder under the session's work root when not given) and is returned.
    """
    latest = _latest(_readings(spark, tables_dir), [])
    target = snapshot_dir or f"{new_run_dir(spark, 'latest_reading')}/snapshot"
    return write_json_snapshot(latest, target, single_file=True)


def latest_reading_per_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest reading of each producer (ordering key; NULL is one group)."""
    r = _readings(spark, tables_dir, ("ordering_key",)).withColumnRenamed("ordering_key", "producer")
    return _latest(r, ["producer"]).select("producer", *READING_COLUMNS)


def sample_and_hold(spark: SparkSession, tables_dir: str, tick_seconds: int = 5) -> DataFrame:
    """At every tick, the newest reading at or before it (stale ones repeat).

    Readings are reduced to the newest one per tick (``max_by``, map-side),
    each non-empty tick learns the next non-empty tick through the bucketed
    lead, and the held reading is repeated over the ticks in between.
    """
    r = _readings(spark, tables_dir).withColumn("tick", ceil_tick(F.col("publish_ts"), tick_seconds))
    per_tick = _latest(r, ["tick"]).withColumn("_k", F.lit(0))
    nxt = with_next(per_tick, ["_k"], "tick", [])
    step = F.make_dt_interval(secs=F.lit(tick_seconds))
    end = F.coalesce(F.col("next_tick"), F.col("tick") + step) - step
    held = nxt.select(F.explode(F.sequence(F.col("tick"), end, step)).alias("tick"), *READING_COLUMNS)
    return held


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int, sums: list[str]) -> DataFrame:
    """Sessions per ``key``: runs of events whose consecutive gaps are under ``gap_seconds``.

    Events are first aggregated per key and epoch-aligned bucket one gap
    long (a hash aggregate, combined map-side): inside such a bucket every
    gap is shorter than the limit, so each bucket is one piece of a session.
    Pieces are then chained in time order per key, a new session starting
    where a piece begins a full gap or more after the previous one ends.
    Piece counts follow the time span, not the number of events, so a key
    holding a third of all events costs no more than any other active key.

    Returns key, session_start, session_end (last event plus the gap), n
    (events) and the sums of the ``sums`` columns.
    """
    gap_us = gap_seconds * 1_000_000
    pieces = events.groupBy(key, window_start(F.col(ts), gap_seconds).alias("_b")).agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_s_{c}") for c in sums],
    )
    w = Window.partitionBy(key).orderBy("_first")
    prev_last = F.lag("_last").over(w)
    starts = pieces.withColumn(
        "_new",
        F.when(prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) >= gap_us), 1).otherwise(0),
    )
    islands = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = islands.groupBy(key, "_island").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("_end"),
        F.sum("_n").alias("n"),
        *[F.sum(f"_s_{c}").alias(c) for c in sums],
    )
    return out.select(key, "session_start", shift(F.col("_end"), gap_seconds).alias("session_end"), "n", *sums)


def producer_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 30) -> DataFrame:
    """Activity sessions per producer: runs of messages with gaps under ``gap_seconds``."""
    use_utc(spark)
    messages = read_messages(spark, tables_dir).where(F.col("ordering_key").isNotNull())
    parsed = with_parsed_payload(messages.select("message_id", "value", "publish_ts", "ordering_key"))
    # Copies parse alike, so redeliveries are dropped after the parse, on
    # narrow columns, with a hash aggregate.
    once = dedupe_copies(
        parsed.select(
            "message_id", "publish_ts", "ordering_key", F.col("_reason").isNotNull().cast("int").alias("rejected")
        ),
        "message_id",
    )
    s = sessionize(once.withColumnRenamed("ordering_key", "producer"), "producer", "publish_ts", gap_seconds, ["rejected"])
    return s.select(
        "producer",
        "session_start",
        "session_end",
        F.col("n").alias("n_messages"),
        F.col("rejected").cast("bigint").alias("n_rejected"),
    )


#: Rows per chunk when computing running maxima in arrival order.
ARRIVAL_CHUNK_ROWS = 1_000_000


def _readings_by_arrival(spark: SparkSession, tables_dir: str, job: str, columns: tuple[str, ...], chunk_rows: int) -> DataFrame:
    """Readings, each message once, with ``newest_before``: the newest publish time that arrived earlier.

    Arrival order is the table's row order: file path, then row index within
    the file (Parquet's ``_metadata.row_index``), so it does not depend on
    how the scan is split.  Maxima run inside chunks of ``chunk_rows``
    consecutive rows, then over the chunks of a range of the table, then over
    the ranges, so no task sees more than one chunk or one range of chunks.
    """
    use_utc(spark)
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    m = read_table(spark, tables_dir, "sensor_messages").select("message_id", "value", "publish_ts", *place)
    acc = split_parsed(with_parsed_payload(m), True, ["message_id", "publish_ts", *columns, "_file", "_row"])
    # Each message at its first position; copies share everything else.
    first = acc.groupBy("message_id").agg(
        F.min(F.struct("_file", "_row")).alias("_pos"), *[F.first(c).alias(c) for c in ("publish_ts", *columns)]
    )
    first = first.select("publish_ts", *columns, "_pos.*", F.floor(F.col("_pos._row") / F.lit(chunk_rows)).alias("_chunk"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)

    chunks = first.groupBy("_file", "_chunk").agg(F.max("publish_ts").alias("newest"))
    chunks = chunks.repartitionByRange("_file", "_chunk").withColumn("range", F.spark_partition_id())
    chunks = stage(chunks, f"{new_run_dir(spark, job)}/chunks")
    # One row per range, which are as many as shuffle partitions.
    ranges = chunks.groupBy("range").agg(F.max("newest").alias("newest"))
    ranges = F.broadcast(ranges.select("range", F.max("newest").over(earlier(Window.orderBy("range"))).alias("before_range")))
    in_range = F.max("newest").over(earlier(Window.partitionBy("range").orderBy("_file", "_chunk")))
    carried = chunks.withColumn("in_range", in_range).join(ranges, "range")
    carried = carried.select("_file", "_chunk", F.greatest("in_range", "before_range").alias("carried"))
    in_chunk = F.max("publish_ts").over(earlier(Window.partitionBy("_file", "_chunk").orderBy("_row")))
    joined = first.withColumn("in_chunk", in_chunk).join(carried, ["_file", "_chunk"])
    return joined.select("publish_ts", *columns, F.greatest("in_chunk", "carried").alias("newest_before"))


def _is_late(start: Column) -> Column:
    """Whether the minute that begins at ``start`` was over by what had arrived before."""
    return F.coalesce(F.col("newest_before") >= shift(start, 60), F.lit(False))


def late_rows_report(spark: SparkSession, tables_dir: str, chunk_rows: int = ARRIVAL_CHUNK_ROWS) -> DataFrame:
    """Per window, readings that arrived after a zero-delay watermark had already closed it."""
    arrived = _readings_by_arrival(spark, tables_dir, "late_rows_report", (), chunk_rows)
    late = arrived.withColumn("window_start", window_start(F.col("publish_ts"))).where(_is_late(F.col("window_start")))
    delay = (F.unix_micros("newest_before") - F.unix_micros("publish_ts")) / F.lit(1_000_000.0)
    return late.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_late"), F.max(delay).alias("max_delay_seconds"))


def alert_restatement(
    spark: SparkSession, tables_dir: str, topic_dir: str | None = None, chunk_rows: int = ARRIVAL_CHUNK_ROWS
) -> DataFrame:
    """Publish corrected alerts for the minutes whose colour changes once late readings count.

    ``first_mean`` and ``first_status`` are those of the readings that came in
    time, null if there were none.  A correction that the topic already holds
    is not sent again.  Returns the corrections published.
    """
    arrived = _readings_by_arrival(spark, tables_dir, "alert_restatement", METRICS, chunk_rows)
    in_time = ~_is_late(window_start(F.col("publish_ts")))
    both = arrived.select("publish_ts", *METRICS, *[F.when(in_time, F.col(m)).alias(f"first_{m}") for m in METRICS])
    means = window_means(both, metrics=(*METRICS, *[f"first_{m}" for m in METRICS]))
    rated = rate_means(means.withColumn("first", F.startswith("metric", F.lit("first_"))).withColumn("metric", F.regexp_replace("metric", "^first_", "")))
    now, then = F.struct("mean", "status", "notification"), F.struct(F.col("mean").alias("first_mean"), F.col("status").alias("first_status"))
    pairs = rated.groupBy("window_start", "window_end", "metric").agg(
        F.max(F.when(~F.col("first"), now)).alias("now"), F.max(F.when(F.col("first"), then)).alias("then")
    )
    changed = pairs.where(~F.col("now.status").eqNullSafe(F.col("then.first_status"))).select(
        "window_start", "window_end", "metric", "now.*", "then.*"
    )
    run = new_run_dir(spark, "alert_restatement")
    sent = send_alerts(changed, topic_dir or f"{run}/topic", f"{run}/published", F.col("status"))
    return sent.select(*ALERT_COLUMNS, "first_mean", "first_status")


def sliding_window_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute exact means of each metric, sliding every minute."""
    means = sliding_means(_readings(spark, tables_dir, columns=METRIC_READING), length=300, slide=60)
    return means.select("window_start", "window_end", "metric", "mean", "n_values")
