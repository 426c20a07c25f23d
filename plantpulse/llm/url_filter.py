"""Allow and block rules for URLs, found by a range join over sorted hosts.

A host is turned around label by label (``blog.example.net`` becomes
``net.example.blog.``), so a rule's host and all of its subdomains form one
interval of keys.  Intervals are nested or apart.  Rule boundaries and URLs
are sorted together by key, and a sweep carries the stack of rules whose
interval is open to every URL; the URL's path then picks among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.columns import free_name
from plantpulse.session import new_run_dir
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_table

#: Host, path prefix, verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STACK = "array<struct<length:int,rule:string,path:string,verdict:string,host:string>>"


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules as a DataFrame with the columns ``host``, ``path`` and ``verdict``."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """A row for each key at which the stack of open rules changes, with the new stack."""
    r = rules.select(
        host_key(F.col("host")).alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "path", "verdict", "host"
        ).alias("r"),
    )
    labels = F.split(F.rtrim(F.col("key"), F.lit(".")), r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    hosts = r.select("key").distinct().select(F.col("key").alias("own"), F.explode(outer).alias("key"))
    stacks = hosts.join(r, "key").groupBy("own").agg(F.sort_array(F.collect_set("r")).alias("stack"))
    inner = F.filter("stack", lambda x: host_key(x["host"]) != F.col("own"))
    # "/" directly follows "." in byte order, so this key ends the interval of the host.
    end = F.concat(F.rtrim(F.col("own"), F.lit(".")), F.lit("/"))
    both = F.array(F.struct(F.col("own").alias("key"), F.col("stack").alias("stack")), F.struct(end.alias("key"), inner.alias("stack")))
    return stacks.select(F.inline(both)).select("key", F.col("stack").cast(STACK).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", name: str = "judged") -> DataFrame:
    """``pages`` with a struct of ``host``, ``path``, ``rule`` and ``verdict`` for its column ``url``.

    A rule fits its host and all subdomains if the path begins with the
    rule's; the longest fitting rule (host and path together) decides, and
    ``default`` where none fits.  A column of that name is replaced.  A null url, or one without ``://``, has an
    empty host and path and fits no rule.  All rows stay, repeated ones too.
    Rows are sorted in even ranges, so a host with most of the pages is spread
    over many tasks.
    """
    pages = pages.drop(name)
    spark, row = pages.sparkSession, free_name(pages, "row")
    urls = pages.select(
        host_key(url_host(F.col("url"))).alias("key"),
        F.xxhash64("url", F.monotonically_increasing_id()).alias("tie"),
        F.lit(None).cast(STACK).alias("stack"),
        F.struct(*pages.columns).alias(row),
    )
    first = F.lit(-(2**63)).cast("long").alias("tie")  # a boundary comes before the URLs with its key
    marks = _boundaries(rules).select("key", first, "stack", F.lit(None).cast(urls.schema[row].dataType).alias(row))
    ranged = urls.unionByName(marks).repartitionByRange("key", "tie").withColumn("range", F.spark_partition_id())
    ranged = stage(ranged, f"{new_run_dir(spark, 'judge_urls')}/ranges")

    sweep = Window.partitionBy("range").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, 0)
    # One row per range: the stack that is open when the next range begins.
    ends = ranged.groupBy("range").agg(F.expr("max_by(stack, struct(key, tie)) FILTER (WHERE stack IS NOT NULL)").alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("range", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    open_rules = F.coalesce(F.last("stack", ignorenulls=True).over(sweep), F.col("carried"), F.array().cast(STACK))
    path = F.col("path")
    best = F.array_max(F.filter("open", lambda r: path.startswith(r["path"])))
    return (
        ranged.join(carried, "range")
        .withColumn("open", open_rules)
        .where(F.col(row).isNotNull())
        .withColumns({"host": url_host(F.col(f"{row}.url")), "path": url_path(F.col(f"{row}.url"))})
        .withColumn("best", best)
        .select(
            f"{row}.*",
            F.struct(
                "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
            ).alias(name),
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "judged.*")
