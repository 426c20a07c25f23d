"""Table writers that cut lineage through the shared work folder.

Results that carry fresh identifiers or clocks (``uuid()``, the processing
time) are written once and read back, so every consumer — and every retried
task downstream — sees the same values.  Tables live in Parquet folders; a
missing table is created by the first append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` once and return it read back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Append rows to the table at ``folder``, creating it when missing."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


#: Timestamp format for JSON snapshots: microsecond precision with offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_snapshot(df: DataFrame, folder: str, single_file: bool = False) -> DataFrame:
    """Overwrite the JSON snapshot at ``folder`` with ``df`` and return it read back.

    NULL fields are written as ``null`` and timestamps keep microseconds.
    ``single_file`` is for results of a known single row.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).option(
        "ignoreNullFields", "false"
    ).json(folder)
    return df.sparkSession.read.schema(df.schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(folder)
