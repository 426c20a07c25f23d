"""The raw readings table: typed by a field descriptor, appended exactly once.

A table is a folder and an entry in Spark's catalog::

    <table>/data-<n>/batch=<label>/day=<date>/   stored rows
    <table>/_rewritten/data-<n>/                 batches that went into data-<n> as a rewrite
    <table>/_merged/                             message ids merged without a reading id
    <table>/_ingested/                           index of appended message ids, by batch
    <table>/_quarantine/                         rejected messages with their reason

The catalog entry (:func:`table_name`) names the current data folder, and SQL
can read the table by it.  A rewrite (compaction, de-duplication, merge) writes
a new data folder and then changes the entry's location, so readers see the
old table or the new one.  Old folders are never deleted.  On a cluster the
catalog should be a persistent one, which all sessions share; a session that
does not know the table takes the newest folder whose rewrite is complete.

An append overwrites only the folder of its batch label, so a batch replayed
after a failure adds nothing twice.  Appends may run beside a rewrite: one that
finds the location changed writes its batch again to the new one, and the
rewrite takes over batches that arrived while it ran.  Message ids already in
the index (from other batches) are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.schemas import DESCRIPTOR_TYPES, RAW_TABLE


def descriptor_fields(fields: DataFrame) -> list[tuple[str, str, str]]:
    """(name, type, mode) of a descriptor, in position order."""
    rows = fields.orderBy("position").select("name", "type", "mode").collect()
    return [(r["name"], r["type"].upper(), r["mode"].upper()) for r in rows]


def descriptor_schema(fields: list[tuple[str, str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, DESCRIPTOR_TYPES[t], m != "REQUIRED") for n, t, m in fields])


def _convert(col: Column, spark_type: T.DataType) -> Column:
    # try_cast turns NaN, infinities and values too large for the decimal
    # into NULL; doubles round half-up to the decimal's scale.
    if isinstance(spark_type, T.DecimalType):
        return F.when(~F.isnan(col.cast("double")), col.try_cast(spark_type))
    return col.try_cast(spark_type)


def conform(
    df: DataFrame,
    fields: list[tuple[str, str, str]],
    drop_missing_required: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Give ``df`` the columns and types of a descriptor, in its order.

    Fields without a matching input column are typed NULLs; other input
    columns are dropped unless named in ``keep`` (placed first); rows with
    NULL in a REQUIRED field are dropped.
    """
    cols = [F.col(c) for c in keep]
    for name, type_name, _ in fields:
        spark_type = DESCRIPTOR_TYPES[type_name]
        if name in df.columns:
            cols.append(_convert(F.col(name), spark_type).alias(name))
        else:
            cols.append(F.lit(None).cast(spark_type).alias(name))
    out = df.select(*cols)
    if drop_missing_required:
        for name, _, mode in fields:
            if mode == "REQUIRED":
                out = out.where(F.col(name).isNotNull())
    return out


def file_system(spark: SparkSession, path: str):
    """Hadoop path and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = file_system(spark, path)
    return bool(fs.exists(p))


def _entries(spark: SparkSession, pattern: str) -> set[str]:
    """Names of the files and folders that match a path pattern."""
    p, fs = file_system(spark, pattern)
    return {found.getPath().getName() for found in fs.globStatus(p) or []}


def table_name(table: str) -> str:
    """Name of a table's catalog entry."""
    return f"raw_{hashlib.sha256(table.rstrip('/').encode()).hexdigest()[:16]}"


def _number(name: str) -> int:
    return int(name.removeprefix("data-"))


def location(spark: SparkSession, table: str, schema: T.StructType = RAW_TABLE) -> str:
    """Current data folder of a table, which gets a catalog entry if it has none."""
    name = table_name(table)
    if not spark.catalog.tableExists(name):
        complete = _entries(spark, f"{table}/_rewritten/data-*")
        newest = max([n for n in complete if path_exists(spark, f"{table}/_rewritten/{n}/_SUCCESS")], key=_number, default="data-1")
        options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
        spark.catalog.createTable(name, f"{table}/{newest}", "parquet", schema, **options)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return f"{table}/{rows[0]['data_type'].rstrip('/').rsplit('/', 1)[-1]}"


def _read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of a data folder with their ``batch`` and ``day``."""
    parts = T.StructType(schema.fields + [T.StructField("batch", T.StringType()), T.StructField("day", T.DateType())])
    if not _entries(spark, f"{folder}/batch=*/_SUCCESS"):
        return spark.createDataFrame([], parts)
    return spark.read.schema(parts).option("basePath", folder).parquet(folder)


def read_raw_table(spark: SparkSession, table: str, schema: T.StructType = RAW_TABLE, by_day: bool = False) -> DataFrame:
    """All stored rows of a table (empty when missing), with the partition column ``day`` first if asked for."""
    return _read(spark, location(spark, table, schema), schema).select(*["day"] * by_day, *schema.names)


#: Above this many distinct hours in one batch the index is read unpruned.
MAX_PRUNED_HOURS = 10_000


def _index(spark: SparkSession, table: str, hours: list | None) -> DataFrame:
    schema = "message_id string, batch string, hour_key bigint"
    idx = f"{table}/_ingested"
    if not path_exists(spark, idx):
        return spark.createDataFrame([], schema)
    seen = spark.read.schema(schema).parquet(idx)
    return seen.where(F.col("hour_key").isin(hours)) if hours is not None else seen


def _batches(spark: SparkSession, folder: str) -> set[str]:
    """Labels of the complete batches of a data folder."""
    p, fs = file_system(spark, f"{folder}/batch=*/_SUCCESS")
    return {found.getPath().getParent().getName().removeprefix("batch=") for found in fs.globStatus(p) or []}


def _take_over(spark: SparkSession, table: str, current: str) -> None:
    """Copy batches that reached the folder before ``current`` while that was being written."""
    record = f"{table}/_rewritten/{current.rsplit('/', 1)[-1]}"
    if not path_exists(spark, f"{record}/_SUCCESS"):
        return
    rewritten = spark.read.parquet(record).collect()
    before = f"{table}/{rewritten[0]['source']}"
    for label in _batches(spark, before) - {r["batch"] for r in rewritten} - _batches(spark, current):
        late = spark.read.parquet(f"{before}/batch={label}")
        late.write.mode("overwrite").partitionBy("day").parquet(f"{current}/batch={label}")


def append_new(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    key: str,
    ts: str,
    batch: str,
    project,
    schema: T.StructType,
) -> DataFrame:
    """Append the rows whose ``key`` no earlier batch appended; return what was appended.

    ``rows`` should be stored rows, as they are read more than once.  ``ts``
    is a timestamp that copies of a row share: the key index is partitioned
    by its hour, the table by its day.  ``project`` turns the new rows into the
    stored columns.  Replaying the same ``batch`` label rewrites the same rows.
    """
    current = location(spark, table, schema)
    _take_over(spark, table, current)
    stored = lambda folder: spark.read.schema(schema).parquet(f"{folder}/batch={batch}").select(*schema.names)
    index = f"{table}/_ingested/batch={batch}"
    if batch not in _batches(spark, current):
        for older in _entries(spark, f"{table}/data-*") - {current.rsplit("/", 1)[-1]}:
            if batch in _batches(spark, f"{table}/{older}") and path_exists(spark, f"{index}/_SUCCESS"):
                return stored(f"{table}/{older}")  # a rewrite holds these rows
    hour_key = F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("bigint")
    fresh = rows.withColumn("hour_key", hour_key)
    # The hours a batch touches are few; listing them lets the index scan
    # skip every other hour partition.
    hours = [r["hour_key"] for r in fresh.select("hour_key").distinct().limit(MAX_PRUNED_HOURS + 1).collect()]
    seen = _index(spark, table, hours if len(hours) <= MAX_PRUNED_HOURS else None)
    earlier = seen.where(F.col("batch") != batch).select("hour_key", F.col("message_id").alias(key))
    new = fresh.join(earlier, ["hour_key", key], "left_anti")
    # Stored rows keep their key and hour beside the table's columns, so the index comes from what was written.
    kept = [F.col(key).alias("_key"), F.col("hour_key").alias("_hour"), F.to_date(ts).alias("day")]
    columns = project(new.select("*", *kept), ("_key", "_hour", "day"))
    while True:
        target = f"{current}/batch={batch}"
        columns.write.mode("overwrite").partitionBy("day").parquet(target)
        now = location(spark, table, schema)
        if now == current:
            break
        current = now
    written = spark.read.schema("_key string, _hour bigint").parquet(target)
    written.select(F.col("_key").alias("message_id"), F.col("_hour").alias("hour_key")).write.mode("overwrite").partitionBy("hour_key").parquet(index)
    return stored(current)


def append_readings(
    spark: SparkSession,
    readings: DataFrame,
    table: str,
    fields: list[tuple[str, str, str]],
    batch: str,
) -> DataFrame:
    """Append accepted readings (message_id, publish_ts and reading fields) once per message id.

    ``batch`` labels this append; replaying the same label rewrites the
    same rows.  Returns the rows appended, conformed to the descriptor.
    """
    return append_new(
        spark,
        readings,
        table,
        "message_id",
        "publish_ts",
        batch,
        lambda new, keep: conform(new, fields, drop_missing_required=False, keep=keep),
        descriptor_schema(fields),
    )


def quarantine(rejects: DataFrame, table: str, batch: str) -> None:
    """Store rejected messages (unchanged, with their reason) beside the table."""
    rejects.write.mode("overwrite").parquet(f"{table}/_quarantine/batch={batch}")


def merged_messages(spark: SparkSession, table: str) -> DataFrame:
    """Ids of the messages that complete rewrites merged as rows without a reading id."""
    folder, schema = f"{table}/_merged", "message_id string, data string"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema).select("message_id")
    done = [n for n in _entries(spark, f"{table}/_rewritten/data-*") if path_exists(spark, f"{table}/_rewritten/{n}/_SUCCESS")]
    return spark.read.schema(schema).parquet(folder).where(F.col("data").isin(done)).select("message_id")


def rewrite(
    spark: SparkSession,
    table: str,
    change: Callable[[DataFrame], DataFrame],
    schema: T.StructType = RAW_TABLE,
    merged: DataFrame | None = None,
) -> DataFrame:
    """Replace a table's rows by what ``change`` makes of them; return the table.

    ``change`` gets the rows with their ``day`` and returns rows with these
    columns.  They are written into day partitions whose number of files
    depends on their size only.  Batches appended meanwhile are taken over
    unchanged.  ``merged`` holds the ``message_id`` to add to
    :func:`merged_messages`.  One rewrite may run at a time.
    """
    before = location(spark, table, schema)
    _take_over(spark, table, before)
    batches = _batches(spark, before)
    # A number stays taken even if the rewrite that took it never ended.
    name = f"data-{max(map(_number, _entries(spark, f'{table}/data-*')), default=1) + 1}"
    rows = change(_read(spark, before, schema).where(F.col("batch").isin(list(batches))).select("day", *schema.names))
    # Rebalancing cuts each day into files of the advisory partition size and merges what is smaller.
    sized = rows.hint("rebalance", "day")
    sized.write.partitionBy("day").parquet(f"{table}/{name}/batch=rewrite-{name}")
    if merged is not None:
        merged.select("message_id").write.parquet(f"{table}/_merged/data={name}")
    record = [(label, before.rsplit("/", 1)[-1]) for label in batches] or [("", before.rsplit("/", 1)[-1])]
    spark.createDataFrame(record, "batch string, source string").coalesce(1).write.parquet(f"{table}/_rewritten/{name}")
    _take_over(spark, table, f"{table}/{name}")
    spark.sql(f"ALTER TABLE {table_name(table)} SET LOCATION '{table}/{name}'")
    _take_over(spark, table, f"{table}/{name}")
    return read_raw_table(spark, table, schema)


def seed_table(spark: SparkSession, rows: DataFrame, table: str, batch: str = "seed", day: Column | None = None) -> None:
    """Add stored history to a table as it is, under a batch label; ``day`` tells the partition of a row."""
    folder = location(spark, table, rows.schema)
    dated = rows.withColumn("day", F.lit(None).cast("date") if day is None else day)
    dated.write.mode("overwrite").partitionBy("day").parquet(f"{folder}/batch={batch}")
