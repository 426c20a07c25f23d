"""plantpulse: machine-monitoring analytics on Apache Spark.

Sensor readings from an industrial crystallizer arrive as broker messages,
plant CSV exports and one-record snapshot files.  The library parses and
validates them, stores them in a typed append-only table, averages
temperature, pressure and motor power over tumbling windows, rates each mean
green, yellow or red against operating bands, and publishes and archives the
resulting alerts.  Every job is written with the DataFrame and Structured
Streaming APIs, so the same logic serves stored history and live streams.

Layout:

* ``functions``  column expressions: payload parsing, band rating, exact means,
  clock parsing, JSON encoding.
* ``sources``    readers for message tables and streams, plant CSV exports,
  snapshot files, pushed alerts and the small reference tables.
* ``operators``  DataFrame -> DataFrame building blocks (readings, windows,
  alerts, reports, resampling).
* ``sinks``      writers for the raw table, message topics and snapshots.
* ``streaming``  the continuous jobs (window close, deduplication, monitoring).
* ``plans``      ready-made jobs that read a folder of tables and return a
  result DataFrame, one per named query.
"""

__version__ = "0.1.0"
