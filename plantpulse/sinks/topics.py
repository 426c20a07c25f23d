"""Message topics as folders of envelope-shaped Parquet files.

A topic holds rows of ``message_id, value, attributes, publish_ts,
ordering_key`` — the same envelope the readers consume — so a job can publish
to a topic that another job (batch or stream) reads.  With a broker
connector on the classpath the same frames can go to ``format("kafka")``:
``value`` and the timestamp map directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.schemas import ENVELOPE


def envelopes(
    df: DataFrame,
    value: Column,
    message_id: Column | None = None,
    publish_ts: Column | None = None,
    ordering_key: Column | None = None,
) -> DataFrame:
    """Wrap payload bytes in the envelope: no attributes, a publish clock, an id."""
    return df.select(
        (message_id if message_id is not None else F.expr("uuid()")).cast("string").alias("message_id"),
        value.cast("binary").alias("value"),
        F.create_map().cast("map<string,string>").alias("attributes"),
        (publish_ts if publish_ts is not None else F.current_timestamp()).alias("publish_ts"),
        (ordering_key if ordering_key is not None else F.lit(None)).cast("string").alias("ordering_key"),
    )


def write_topic(messages: DataFrame, folder: str) -> None:
    """Append envelopes to a topic folder."""
    messages.select(*[f.name for f in ENVELOPE.fields]).write.mode("append").parquet(folder)


def read_topic(spark, folder: str) -> DataFrame:
    """All messages of a topic folder, those in sub-folders of single batches too."""
    return spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)


def alert_id(revision: Column | None = None) -> Column:
    """Message id of an alert, made of its metric and window, and of its ``revision`` if it corrects another."""
    return F.concat_ws("@", "metric", F.unix_seconds("window_start").cast("string"), *([] if revision is None else [revision]))
