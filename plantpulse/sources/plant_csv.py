"""Plant history CSV exports: one file per export, one line per minute.

Exports come with ``;`` or ``,`` separators (the header line shows which),
with or without a UTF-8 BOM, with LF or CRLF line ends, and with dirt: empty
cells, short lines, ``--`` for a missing temperature, a minute exported twice
and the header repeated in the middle.  Daily exports are read whole
(``wholetext``) and split into physical lines with ``posexplode``, one task a
file.  :func:`export_lines` reads exports of any size, each by as many tasks as
it has blocks, and gives the same lines with the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.functions.clock import plant_time
from plantpulse.operators.readings import rows_where
from plantpulse.sinks.tables import stage

# Header of a plant export, in file order: the plant clock FECHA and thirteen
# numeric instrument columns.  'ª' is U+00AA.
PLANT_COLUMNS = (
    "FECHA",
    "Valv reguladora vacio SW",
    "Agitador",
    "Par agitador",
    "Bba Extraccion SW",
    "Q Alim SW kg/h",
    "Q sda Cristalizador m3/h",
    "Nivel Membrana SW %",
    "P abs SW mb",
    "Q alim CV (sda SW)",
    "SP Presión absoluta mb",
    "SP Tª masa SW",
    "Tª masa",
    "Tª SW",
)
#: Plant column feeding each monitored metric.
METRIC_SOURCES = {"motor_power": "Par agitador", "pressure": "P abs SW mb", "temperature": "Tª SW"}

BOM = "\ufeff"


def read_plant_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Plant exports from a folder of CSV files as (path, body), one row per file."""
    df = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def _clean(line: Column) -> Column:
    # Drop a BOM at the start and a CR at the end of a physical line.
    no_bom = F.regexp_replace(line, "^" + BOM, "")
    return F.regexp_replace(no_bom, "\r$", "")


def plant_lines(files: DataFrame) -> DataFrame:
    """Every physical line of every export, classified.

    Columns: path, line_no (1-based physical line), separator, has_bom,
    kind ('header', 'empty' or 'data'), fields (array of cell texts),
    header (array of header names of the file).
    """
    # Header text and line count come from the body itself, so lines are
    # classified without any shuffle.
    pieces = F.split(F.col("body"), "\n")
    per_file = files.select(
        "path",
        F.startswith(F.col("body"), F.lit(BOM)).alias("has_bom"),
        _clean(F.substring_index(F.col("body"), "\n", 1)).alias("_header_text"),
        pieces.alias("_pieces"),
    )
    raw = per_file.select(
        "path",
        "has_bom",
        "_header_text",
        F.size("_pieces").alias("_n_pieces"),
        F.posexplode("_pieces").alias("_pos", "_line"),
    )
    # A body ending in a line break leaves one empty piece after it, which is
    # not a line of the file.  An empty file counts as an empty header.
    lines = raw.where(~((F.col("_pos") > 0) & (F.col("_pos") == F.col("_n_pieces") - 1) & (F.col("_line") == "")))
    return _classified(lines.withColumn("line_no", F.col("_pos") + 1))


def _classified(lines: DataFrame) -> DataFrame:
    # Physical lines (path, line_no, has_bom, _header_text, _line) split into cells.
    lines = lines.withColumn("text", _clean(F.col("_line")))
    sep = F.when(F.col("_header_text").contains(";"), F.lit(";")).otherwise(F.lit(","))
    lines = lines.withColumn("separator", sep)
    kind = (
        F.when(F.col("text") == F.col("_header_text"), F.lit("header"))
        .when(F.col("text") == "", F.lit("empty"))
        .otherwise(F.lit("data"))
    )
    pattern = F.when(F.col("separator") == ";", F.lit(";")).otherwise(F.lit(","))
    return lines.select(
        "path",
        F.col("line_no").cast("int").alias("line_no"),
        "separator",
        "has_bom",
        kind.alias("kind"),
        F.split(F.col("text"), pattern).alias("fields"),
        F.split(F.col("_header_text"), pattern).alias("header"),
    )


def export_lines(spark: SparkSession, folder: str, staging: str, pattern: str = "*.csv") -> DataFrame:
    """Every physical line of the uncompressed exports in a folder, as :func:`plant_lines` gives them.

    Spark deals each file to tasks in blocks, and no task knows how many lines
    precede its block.  The lines are therefore written once to ``staging``
    with their block; a line's number is its place in the block plus the lines
    of the blocks before, a running sum over one row a block.  Empty files give
    no line.
    """
    text = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    lines = stage(
        text.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("_size"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("_line"),
        ),
        f"{staging}/lines",
    )
    per_block = lines.groupBy("path", "_size", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"), F.sum(F.octet_length("_line") + 1).alias("_bytes")
    )
    in_file = Window.partitionBy("path")
    before = in_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = per_block.select(
        "path",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        # The line reader drops a BOM; its three bytes are what the lines and their ends leave of the file's size.
        (F.col("_size") - F.sum("_bytes").over(in_file) >= 2).alias("has_bom"),
    )
    # Read back, the table of blocks has a known size, by which Spark chooses to broadcast it or not.
    blocks = stage(blocks, f"{staging}/blocks")
    top = lines.where("_block = 0").join(blocks.where("_block = 0").select("path", "_first"), "path").where("_row = _first")
    headers = stage(top.select("path", _clean(F.col("_line")).alias("_header_text")), f"{staging}/headers")
    numbered = lines.join(blocks, ["path", "_block"]).join(headers, "path")
    return _classified(numbered.withColumn("line_no", F.col("_before") + F.col("_row") - F.col("_first") + 1))


def data_lines(files: DataFrame) -> DataFrame:
    """The data lines of every export (headers and empty lines left out)."""
    return only_data(plant_lines(files))


def only_data(lines: DataFrame) -> DataFrame:
    """The data lines among classified lines.

    Filtered through a generator, so the line cleaning is not repeated under
    a pushed-down filter.
    """
    return rows_where(lines, F.col("kind") == "data", ["path", "line_no", "separator", "has_bom", "fields", "header"])


def cell(fields: Column, header: Column, name: str) -> Column:
    """Text of the cell under header ``name``; NULL when the line is too short."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def number(text: Column) -> Column:
    """DOUBLE of a cell, NULL when it is empty or not a number (such as '--')."""
    return F.when(text.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"), text.try_cast("double"))


def plant_readings(files: DataFrame) -> DataFrame:
    """Typed readings from plant exports, one per data line; columns as in :func:`line_readings`."""
    return line_readings(data_lines(files))


def line_readings(data: DataFrame) -> DataFrame:
    """Typed readings from data lines, one each (repeats included).

    Columns: path, line_no, time (FECHA text), event_ts (UTC, NULL when
    unreadable), motor_power, pressure, temperature.
    """
    fecha = F.col("fields")[0]
    return data.select(
        "path",
        "line_no",
        fecha.alias("time"),
        plant_time(fecha).alias("event_ts"),
        *[number(cell(F.col("fields"), F.col("header"), src)).alias(m) for m, src in METRIC_SOURCES.items()],
    )
