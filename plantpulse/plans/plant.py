"""Plant history jobs over the exported CSV files (table ``plant_files``).

Lines are split and typed per file, with no shuffle; only the per-minute
alerts and the per-file counts aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.bands import colour_for
from plantpulse.functions.clock import plant_time
from plantpulse.functions.encode import CLOCK_FORMAT, reading_payload
from plantpulse.operators.alerts import machine_alerts
from plantpulse.schemas import METRICS
from plantpulse.session import new_run_dir, use_utc
from plantpulse.sinks.tables import stage
from plantpulse.sinks.topics import envelopes, write_topic
from plantpulse.sources.plant_csv import (
    PLANT_COLUMNS,
    data_lines,
    export_lines,
    line_readings,
    number,
    only_data,
    plant_lines,
    plant_readings,
)
from plantpulse.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "plant_files").select("path", "body")


def scan_plant_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every export with its cells: path, line_no, separator, fields."""
    return data_lines(_files(spark, tables_dir)).select("path", "line_no", "separator", "has_bom", "fields")


def plant_history_load(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the exports into a typed readings table and return what was written.

    One row per data line: path, line_no, a fresh id, the FECHA text, its UTC
    timestamp and the three metrics.  The table goes to ``table_dir`` (a new
    folder under the work root when not given).
    """
    target = table_dir or f"{new_run_dir(spark, 'plant_history_load')}/readings"
    return _store(plant_readings(_files(spark, tables_dir)), target)


def _store(readings: DataFrame, target: str) -> DataFrame:
    typed = readings.withColumn("id", F.expr("uuid()"))
    return stage(typed.select("path", "line_no", "id", "time", "event_ts", "motor_power", "pressure", "temperature"), target)


def load_export_folder(spark: SparkSession, folder: str, table_dir: str | None = None, pattern: str = "*.csv") -> DataFrame:
    """Load a folder of exports of any size, such as years in one file, into a typed readings table.

    Rows are those of :func:`plant_history_load`, with the file's address as
    ``path``.  Many tasks share a large file.
    """
    use_utc(spark)
    run = new_run_dir(spark, "load_export_folder")
    lines = export_lines(spark, folder, f"{run}/staging", pattern)
    return _store(line_readings(only_data(lines)), table_dir or f"{run}/readings")


def plant_csv_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: separator, BOM, data lines, header repeats, short lines, bad cells, bad and repeated minutes."""
    lines = plant_lines(_files(spark, tables_dir))
    data = F.col("kind") == "data"
    numeric_cells = F.slice(F.col("fields"), 2, len(PLANT_COLUMNS) - 1)
    bad_cells = F.size(
        F.filter(numeric_cells, lambda c: (c != F.lit("")) & number(c).isNull())
    )
    per_file = lines.groupBy("path").agg(
        F.first("separator").alias("separator"),
        F.first("has_bom").alias("has_bom"),
        F.count(F.when(data, 1)).alias("n_data_lines"),
        (F.count(F.when(F.col("kind") == "header", 1)) - 1).alias("n_header_repeats"),
        F.count(F.when(data & (F.size("fields") < len(PLANT_COLUMNS)), 1)).alias("n_short_lines"),
        F.sum(F.when(data, bad_cells).otherwise(0)).cast("bigint").alias("n_bad_cells"),
        F.count(F.when(data & plant_time(F.col("fields")[0]).isNull(), 1)).alias("n_bad_fecha"),
        F.countDistinct(F.when(data, F.col("fields")[0])).alias("_distinct_fecha"),
    )
    return per_file.select(
        "path",
        "separator",
        "has_bom",
        "n_data_lines",
        F.greatest(F.col("n_header_repeats"), F.lit(0)).cast("bigint").alias("n_header_repeats"),
        "n_short_lines",
        "n_bad_cells",
        "n_bad_fecha",
        (F.col("n_data_lines") - F.col("_distinct_fecha")).alias("n_repeated_minutes"),
    )


def plant_wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric plant cell in long form: path, line_no, event_ts, instrument, value."""
    data = data_lines(_files(spark, tables_dir))
    n = len(PLANT_COLUMNS)
    pairs = F.arrays_zip(
        F.slice(F.col("header"), 2, n - 1).alias("instrument"),
        F.transform(F.sequence(F.lit(2), F.lit(n)), lambda i: number(F.try_element_at(F.col("fields"), i))).alias(
            "value"
        ),
    )
    return data.select(
        "path",
        "line_no",
        plant_time(F.col("fields")[0]).alias("event_ts"),
        F.inline(pairs),
    ).select("path", "line_no", "event_ts", F.col("instrument"), F.col("value"))


def plant_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export line rated one value at a time, counted per file, metric and colour."""
    r = plant_readings(_files(spark, tables_dir))
    rated = r.select(
        "path",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), colour_for(m, F.col(m)).alias("colour")) for m in METRICS])),
    ).where(F.col("colour").isNotNull())
    return rated.groupBy("path", "metric", "colour").agg(F.count(F.lit(1)).alias("n_lines"))


def plant_history_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of the plant clock, each metric's exact mean over all export lines, rated."""
    r = plant_readings(_files(spark, tables_dir)).where(F.col("event_ts").isNotNull())
    return machine_alerts(r, ts="event_ts")


def direct_producer_publish(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Replay the exports as sensor messages: one JSON reading per data line, stamped with the ingest clock.

    Messages (no attributes) go to ``topic_dir`` (a new folder under the
    work root when not given).  Returns path, line_no, the payload fields and
    the payload bytes, as published.
    """
    run = new_run_dir(spark, "direct_producer_publish")
    r = plant_readings(_files(spark, tables_dir)).select(
        "path",
        "line_no",
        F.expr("uuid()").alias("id"),
        F.date_format(F.current_timestamp(), CLOCK_FORMAT).alias("time"),
        "motor_power",
        "pressure",
        "temperature",
    )
    staged = stage(r.withColumn("value", reading_payload()), f"{run}/published")
    write_topic(envelopes(staged, F.col("value")), topic_dir or f"{run}/topic")
    return staged


def plant_reading_rows(spark: SparkSession, tables_dir: str, clock: str = "source") -> DataFrame:
    """Plant export lines as five-field readings: id, time, motor_power, pressure, temperature.

    With ``clock='source'`` time is the FECHA text as exported; with
    ``clock='ingest'`` it is the moment of ingestion as
    ``yyyy-MM-dd HH:mm:ss.SSSSSS``.  ids are fresh and the rows are staged
    once, so every reader sees the same ids and clocks.
    """
    r = plant_readings(_files(spark, tables_dir))
    time = F.col("time") if clock == "source" else F.date_format(F.current_timestamp(), CLOCK_FORMAT)
    rows = r.select(F.expr("uuid()").alias("id"), time.alias("time"), "motor_power", "pressure", "temperature")
    return stage(rows, f"{new_run_dir(spark, 'plant_reading_rows')}/readings")


def readings_source_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant export lines as readings stamped with the plant clock (FECHA text, unchanged)."""
    return plant_reading_rows(spark, tables_dir, "source")


def readings_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant export lines as readings stamped with the ingest clock."""
    return plant_reading_rows(spark, tables_dir, "ingest")
