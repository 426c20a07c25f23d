"""Contiguous shards of nearly equal size that never split equal texts.

Texts are ordered by a hash, whose leading 16 bits form the atomic groups:
all copies of a text lie in one group.  The smallest capacity under which a
greedy pass fits the ordered groups into the wanted number of shards is found
by binary search, and the groups are cut there.  The group sizes are at most
65,536 numbers at any corpus size, so the search runs on the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.columns import byte_size
from plantpulse.session import new_run_dir
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_table

GROUP_BITS = 16
#: Rows numbered by one task at a time; larger groups are numbered in parts.
ROWS_PER_CELL = 2000


def text_group(text: Column) -> Column:
    """Atomic group of a text, 0 to 65,535 in shard order; a null text counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - GROUP_BITS).cast("int")


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """First group of every shard but the first, for the smallest possible largest shard."""
    upto = [0, *accumulate(sizes)]
    total, largest = upto[-1], max(sizes, default=0)

    def latest(capacity: int) -> list[int]:
        cuts = [0]
        for _ in range(shards):
            cuts.append(bisect_right(upto, upto[cuts[-1]] + capacity) - 1)
        return cuts

    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest
    while low < high:
        middle = (low + high) // 2
        if latest(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    # Any cut between the earliest and the latest keeps to the capacity; the most even one is taken.
    earliest = [len(sizes)]
    for _ in range(shards):
        earliest.append(bisect_left(upto, upto[earliest[-1]] - low))
    earliest.reverse()
    cuts = [0]
    for k in range(1, shards):
        even = bisect_left(upto, total * k / shards)
        if even and total * k / shards - upto[even - 1] < upto[even] - total * k / shards:
            even -= 1
        most = bisect_right(upto, upto[cuts[-1]] + low) - 1
        cuts.append(min(max(even, earliest[k], cuts[-1]), most))
    return cuts[1:]


def plan_cuts(sizes: DataFrame, shards: int) -> list[int]:
    """Cut points for rows with the columns ``group`` and ``size``."""
    totals = {r["group"]: int(r["bytes"]) for r in sizes.groupBy("group").agg(F.sum("size").alias("bytes")).collect()}
    return cut_points([totals.get(g, 0) for g in range(1 << GROUP_BITS)], shards)


def shard_of(group: Column, cuts: list[int]) -> Column:
    """Number of cut points at or before ``group``."""
    return sum(((group >= c).cast("int") for c in cuts), F.lit(0))


def with_shard(docs: DataFrame, shards: int = 16, name: str = "shard") -> DataFrame:
    """``docs`` with the number of its shard, from 0; nothing is shuffled but the group sizes.

    A row weighs the UTF-8 bytes of its ``text`` plus 1.  Null and empty texts
    are one group.  An empty input gives an empty result; a column called
    ``name`` is replaced.
    """
    text = F.col("text")
    cuts = plan_cuts(docs.select(text_group(text).alias("group"), (byte_size(text) + 1).alias("size")), shards)
    return docs.withColumn(name, shard_of(text_group(text), cuts))


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    ``rows`` has the columns ``doc_id``, ``group`` and ``shard`` and is read
    more than once.  A group is numbered in cells of about ROWS_PER_CELL rows,
    so a text with millions of copies takes many tasks.
    """
    counts = rows.groupBy("group").agg(F.ceil(F.count("*") / ROWS_PER_CELL).alias("cells"))
    # At most 65,536 rows by construction.
    rows = rows.join(F.broadcast(counts), "group").withColumn("cell", F.pmod(F.xxhash64("doc_id"), "cells")).drop("cells")
    before = Window.partitionBy("shard").orderBy("group", "cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("shard", "group", "cell")
        .agg(F.count("*").alias("n"))
        .select("group", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    place = F.row_number().over(Window.partitionBy("group", "cell").orderBy("doc_id")) - 1
    return rows.withColumn("place", place).join(offsets, ["group", "cell"]).withColumn("slot", F.col("offset") + F.col("place"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and place within it of every document, with shards of nearly equal bytes."""
    text = F.col("text")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (byte_size(text) + 1).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        text_group(text).alias("group"),
    )
    docs = stage(docs, f"{new_run_dir(spark, 'document_shards')}/sizes")
    rows = with_slots(docs.withColumn("shard", shard_of(F.col("group"), plan_cuts(docs, shards))))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
