"""Web archives in which equal payloads are stored once.

Pages are written as WARC 1.1 records through Spark's text writer, so the
archives are made by all executors and survive the loss of any.  Pages are
brought together by the digest of their payload; one becomes the response,
the others become revisit records that refer to it.  Reading an archive
parses the records and resolves the revisits again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.columns import byte_size
from plantpulse.session import new_run_dir
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_table

#: Payloads of fewer bytes are always stored in full.
MIN_REVISIT_BYTES = 1000
END = "\r\n\r\n"


def _first_lines(run: str) -> str:
    """First two lines of every record of a run.

    The second names the run by a random number drawn after the payloads were
    made, so no payload can hold these lines.
    """
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{run}>\r\n"


def _record_id(run: str, page_id: Column) -> Column:
    h = F.md5(F.concat_ws("/", F.lit(run), page_id.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, run: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every page as gzipped WARC files.

    Of pages with equal payloads of at least MIN_REVISIT_BYTES, the one with
    the largest page_id is stored and the others refer to it.  A null html is
    an empty payload; a null url is left out of the headers.  Rows that repeat
    the largest page_id are all stored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    size = byte_size(F.col("html"))
    stored = (
        pages.where(size >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Only digests and ids meet by digest, which thousands of pages may share; payloads are joined by page.
    ids = pages.where(size >= MIN_REVISIT_BYTES).select("page_id", "digest").distinct()
    revisits = ids.join(stored, "digest").select(F.col("page_id").alias("id"), F.col("digest").alias("own"), "original")
    page_id, original = F.col("page_id"), F.col("original")
    revisit = original.isNotNull() & ~page_id.eqNullSafe(original)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, F.col("html")))
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(run, page_id)),
        F.concat(F.lit("WARC-Page-ID: "), page_id),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(run, original))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To-Page-ID: "), original)),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    named = F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("own"))
    records = pages.join(revisits, named, "left").withColumn("block", block)
    records = records.select(F.concat(F.lit(_first_lines(run)), header, F.lit(END), F.col("block")))
    records.write.option("lineSep", END).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Records of the archives of a run, one row each.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page
    that a revisit refers to) and ``payload`` (bytes, null in revisits).
    """
    header = F.substring_index("value", END, 1)
    field = lambda name: F.nullif(F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    # The HTTP header holds ASCII only, so its length in characters is its length in bytes.
    http = F.substring_index(F.decode(F.expr("substring(block, 1, 1000)"), "ISO-8859-1"), END, 1)
    return (
        spark.read.option("lineSep", _first_lines(run))
        .text(folder)
        .where("value != ''")
        .withColumn("header", header)
        .withColumns({"at": F.octet_length("header") + len(END) + 1, "length": field("Content-Length").cast("int")})
        .withColumn("block", F.expr("substring(cast(value AS binary), at, length)"))
        .withColumn("http_end", F.length(http) + len(END))
        .select(
            field("WARC-Page-ID").cast("long").alias("page_id"),
            field("WARC-Target-URI").alias("url"),
            field("WARC-Type").alias("record_type"),
            field("WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
            F.when(F.col("length") > 0, F.expr("substring(block, http_end + 1)")).alias("payload"),
        )
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list every record.

    Size and digest of a payload are taken from its stored bytes; a revisit
    takes them from the response that it refers to.
    """
    run, folder = str(uuid.uuid4()), new_run_dir(spark, "page_archive")
    write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/warc", run)
    records = read_archives(spark, f"{folder}/warc", run).select(
        "page_id",
        "record_type",
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    records = stage(records, f"{folder}/records")
    stored = records.where("record_type = 'response'")
    named = records.where("record_type = 'revisit'").select(F.col("refers_to").alias("page_id")).distinct()
    originals = stored.join(named, "page_id").dropDuplicates(["page_id"])
    originals = originals.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(originals, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return stored.select(columns).unionByName(revisits.select(columns))
