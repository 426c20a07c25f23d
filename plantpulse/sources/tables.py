"""Readers for the stored tables a monitoring deployment keeps.

A folder of tables holds one Parquet file (or directory) per table, named
``<table>.parquet``.  Readers declare nothing they do not need: Spark prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.schemas import ENVELOPE


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's parallelism when the scan yields fewer splits.

    Parquet splits by row group, so a file written as one large row group is
    read by one task however big it is.  Payload parsing is the expensive
    step of every job, so such input is redistributed round-robin first.
    Input already split at least as finely as the parallelism is returned
    as it is.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df if splits >= parallelism else df.repartition(parallelism)


def read_messages(spark: SparkSession, tables_dir: str, name: str = "sensor_messages") -> DataFrame:
    """Stored broker messages: message_id, value, attributes, publish_ts, ordering_key."""
    df = read_table(spark, tables_dir, name).select(*[F.col(f.name) for f in ENVELOPE.fields])
    return spread(df)


def read_band_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating bands, one row per metric."""
    return read_table(spark, tables_dir, "band_limits")


def read_schema_fields(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Field descriptors of one table: position, name, type, mode."""
    fields = read_table(spark, tables_dir, "schema_fields")
    return fields.where(F.col("table_name") == table_name).dropDuplicates(["position"])
