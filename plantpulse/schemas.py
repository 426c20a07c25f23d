"""Record schemas used across the library (all fields nullable unless noted)."""

from __future__ import annotations

from pyspark.sql import types as T

#: The three monitored metrics, in the order alerts list them.
METRICS = ("temperature", "pressure", "motor_power")

#: Payload keys of a reading, in the order producers write them.
READING_FIELDS = ("id", "time", "motor_power", "pressure", "temperature")

RAW_DECIMAL = T.DecimalType(38, 9)

#: A message on a topic: payload bytes plus the broker's envelope.
ENVELOPE = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
    ]
)

#: A parsed reading with its message identity and publish time.
READING = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("motor_power", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

#: The warehouse table of stored readings.
RAW_TABLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("motor_power", RAW_DECIMAL),
        T.StructField("pressure", RAW_DECIMAL),
        T.StructField("temperature", RAW_DECIMAL),
    ]
)

#: An alert as published: processing clock, mean, status and text.
ALERT = T.StructType(
    [
        T.StructField("processingTime", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("notification", T.StringType()),
    ]
)

#: Columns of a rated window alert.
WINDOW_ALERT_COLUMNS = ("window_start", "window_end", "metric", "mean", "status", "notification")

#: Field descriptor types and the Spark types they map to.
DESCRIPTOR_TYPES = {
    "STRING": T.StringType(),
    "NUMERIC": RAW_DECIMAL,
    "FLOAT": T.DoubleType(),
}
