"""Raw readings table jobs: ingest, conform, de-duplicate, merge and backfill.

The raw table stores readings typed by a field descriptor (``schema_fields``)
as DECIMAL(38,9) metrics.  See :mod:`plantpulse.sinks.raw_table` for its
layout and exactly-once appends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.clock import reading_time
from plantpulse.operators import readings as reading_ops
from plantpulse.schemas import RAW_TABLE
from plantpulse.session import new_run_dir, use_utc
from plantpulse.sinks import raw_table as rt
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_messages, read_schema_fields, read_table


def ingest_batch(spark: SparkSession, messages: DataFrame, table: str, fields, batch: str) -> DataFrame:
    """Parse one batch of messages into the raw table; rejects go to its quarantine.

    Each message id is appended at most once across batches; returns the
    rows this batch appended.
    """
    parsed = reading_ops.with_parsed_payload(messages.select("message_id", "value", "publish_ts"))
    # Only rejected messages keep their payload, so little is shuffled to drop redeliveries.
    payload = F.when(F.col("_reason").isNotNull(), F.col("value")).alias("value")
    once = reading_ops.dedupe_copies(parsed.select(*reading_ops.READING_COLUMNS, F.col("_reason").alias("reason"), payload), "message_id")
    once = stage(once, f"{table}/_staging/batch={batch}")
    rt.quarantine(once.where("reason IS NOT NULL").select("message_id", "publish_ts", "value", "reason"), table, batch)
    return rt.append_readings(spark, once.where("reason IS NULL").select(*reading_ops.READING_COLUMNS), table, fields, batch)


def raw_table_ingest(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Parse stored messages and append each accepted reading to the raw table.

    Columns follow the ``raw_readings`` descriptor; a table that does not
    exist yet is created.  Rejected messages go to the table's quarantine.
    Returns the rows appended by this run.
    """
    use_utc(spark)
    fields = rt.descriptor_fields(read_schema_fields(spark, tables_dir, "raw_readings"))
    target = table or f"{new_run_dir(spark, 'raw_table_ingest')}/raw_readings"
    return ingest_batch(spark, read_messages(spark, tables_dir), target, fields, f"run-{uuid.uuid4().hex[:12]}")


def conform_to_schema(spark: SparkSession, tables_dir: str, table_name: str = "readings_v2") -> DataFrame:
    """Parsed readings (each message id once) given the columns and types of a stored descriptor."""
    use_utc(spark)
    fields = rt.descriptor_fields(read_schema_fields(spark, tables_dir, table_name))
    readings = reading_ops.readings(read_messages(spark, tables_dir))
    return rt.conform(readings, fields)


def raw_table_alerts_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute alerts recomputed from the stored raw table, clocked by the reading time text.

    Rows whose time is NULL or in neither format are left out; repeated rows
    count.  Means are exact over the stored decimals.
    """
    use_utc(spark)
    raw = read_table(spark, tables_dir, "raw_readings").withColumn("event_ts", reading_time(F.col("time")))
    return alerts_from_raw(raw.where(F.col("event_ts").isNotNull()))


def alerts_from_raw(raw: DataFrame) -> DataFrame:
    """Rated minute alerts from raw rows with an ``event_ts`` column (DECIMAL metrics)."""
    from plantpulse.operators.alerts import ALERT_COLUMNS, rate_means
    from plantpulse.operators.windows import window_means

    means = window_means(raw, ts="event_ts", decimal_input=True)
    return rate_means(means).select(*ALERT_COLUMNS)


def dedupe_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """Collapse identical rows of a raw table (NULLs equal), keeping the first day of each."""
    names = RAW_TABLE.names
    return rt.rewrite(spark, table, lambda rows: rows.groupBy(*names).agg(F.min("day").alias("day")))


def compact_raw_table(spark: SparkSession, table: str, schema=RAW_TABLE) -> DataFrame:
    """Rewrite a table grown from many small appends into day partitions of few files; no row changes.

    Returns the table with its partition column ``day``.
    """
    rt.rewrite(spark, table, lambda rows: rows, schema)
    return rt.read_raw_table(spark, table, schema, by_day=True)


def upsert_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming rows (with publish_ts and message_id) into stored raw rows by reading id.

    For each non-NULL id: the incoming row with the greatest publish_ts, then
    message_id; otherwise the stored row greatest by time, then temperature,
    pressure, motor_power (NULL lowest).  Rows with a NULL id are all kept.
    One aggregation per id, combined map-side, so an id repeated many times
    costs one row per task.
    """
    cols = [*RAW_TABLE.names, *["day"] * ("day" in stored.columns)]

    def rank(src: int, publish_ts, message_id, stored_order: bool):
        order = [F.col(c) if stored_order else F.lit(None).cast(RAW_TABLE[c].dataType) for c in
                 ("time", "temperature", "pressure", "motor_power")]
        return F.struct(
            F.lit(src).alias("src"),
            publish_ts.alias("publish_ts"),
            message_id.alias("message_id"),
            *[o.alias(n) for o, n in zip(order, ("time", "temperature", "pressure", "motor_power"))],
        )

    keyed_stored = stored.where(F.col("id").isNotNull()).select(
        *cols, rank(0, F.lit(None).cast("timestamp"), F.lit(None).cast("string"), True).alias("_rank")
    )
    keyed_incoming = incoming.where(F.col("id").isNotNull()).select(
        *cols, rank(1, F.col("publish_ts"), F.col("message_id"), False).alias("_rank")
    )
    best = (
        keyed_stored.unionByName(keyed_incoming)
        .groupBy("id")
        .agg(F.max_by(F.struct(*cols), F.col("_rank")).alias("_r"))
        .select(*[F.col("_r")[c].alias(c) for c in cols])
    )
    null_stored = stored.where(F.col("id").isNull()).select(*cols)
    null_incoming = incoming.where(F.col("id").isNull()).select(*cols)
    return best.unionByName(null_stored).unionByName(null_incoming)


def upsert_raw_table(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge incoming readings into the raw table by id and store the result.

    Readings without an id cannot replace one another, so the table remembers
    which of their messages it holds: merging the same input again changes
    nothing.
    """
    run = f"merge-{uuid.uuid4().hex[:12]}"
    unnamed = incoming.where("id IS NULL").join(rt.merged_messages(spark, table), "message_id", "left_anti")
    unnamed = stage(unnamed, f"{table}/_staging/unnamed={run}")
    fresh = incoming.where("id IS NOT NULL").unionByName(unnamed).withColumn("day", F.to_date("publish_ts"))
    return rt.rewrite(spark, table, lambda rows: upsert_rows(rows, fresh), merged=unnamed)


def incoming_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings of the message table, each message id once, typed as raw rows.

    Carries message_id and publish_ts for merge ordering.
    """
    use_utc(spark)
    fields = rt.descriptor_fields(read_schema_fields(spark, tables_dir, "raw_readings"))
    readings = reading_ops.readings(read_messages(spark, tables_dir))
    return rt.conform(readings, fields, drop_missing_required=False, keep=("message_id", "publish_ts"))
