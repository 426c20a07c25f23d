"""Reading clock text: the two formats producers write, read as UTC timestamps.

``clock``  the producer clock, ``yyyy-MM-dd HH:mm:ss`` with an optional
           fraction of up to 6 digits
``plant``  the plant export stamp, ``dd/MM/yyyy H:mm``

Text is matched whole and not trimmed.  Parsing follows the session time
zone, which every job pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
PLANT_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
PLANT_FORMAT = "dd/MM/yyyy H:mm"


def clock_time(text: Column) -> Column:
    """Timestamp of producer-clock text, NULL when it is not in that format."""
    return F.when(text.rlike(CLOCK_PATTERN), F.try_to_timestamp(text, F.lit(CLOCK_FORMAT)))


def plant_time(text: Column) -> Column:
    """Timestamp of a plant export stamp, NULL when it is not in that format."""
    return F.when(text.rlike(PLANT_PATTERN), F.try_to_timestamp(text, F.lit(PLANT_FORMAT)))


def reading_time(text: Column) -> Column:
    """Timestamp of reading time text in either format (clock first)."""
    return F.coalesce(clock_time(text), plant_time(text))


def reading_time_format(text: Column) -> Column:
    """'clock', 'plant' or NULL: which format :func:`reading_time` used."""
    return F.when(clock_time(text).isNotNull(), F.lit("clock")).when(plant_time(text).isNotNull(), F.lit("plant"))
