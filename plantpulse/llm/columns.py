"""Column and id helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.llm.hashing import groups_of, text_offsets

#: A run of characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text handed to a computation at once, and bytes of the batches that Spark sends to Python.
#: A longer row comes alone.
PART_BYTES, BATCH_BYTES = 8 << 20, 4 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def byte_size(text: Column) -> Column:
    """Length in UTF-8 bytes; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` in batches of BATCH_BYTES, which bounds what a worker holds of long texts.

    The limit is a setting of the session and stays.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def add_struct(
    docs: DataFrame, name: str, schema: str, compute: Callable[[pa.Array], pa.Array], text: str = "text"
) -> DataFrame:
    """``docs`` with a struct column computed from whole batches of ``text`` in Python.

    ``compute`` gets the text column of an Arrow batch and returns a struct
    array of the same length.  All other columns pass through unchanged; one
    that has the name of the new column is replaced.
    """
    docs = docs.drop(name)
    kind = T.StructType.fromDDL(schema)
    out = T.StructType([*docs.schema.fields, T.StructField(name, kind)])
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in groups_of(text_offsets(batch.column(at)), PART_BYTES):
                b = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*b.columns, compute(b.column(at))], [*b.schema.names, name])

    return map_batches(docs, run, out)
