"""Mix sources to target shares by entropy balancing.

Every source gets a target number of words.  Among all document rates that
meet the targets, entropy balancing takes those closest to one copy of each
document; they have the form ``exp(tilt * size)``, with one tilt per source.
The tilts are the minimum of a convex function and are found by Newton steps,
each a distributed sum over the corpus.  Rates are then rounded to whole
copies so that each source's total lands on its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.columns import free_name, word_count
from plantpulse.session import BROADCAST_ROW_LIMIT, new_run_dir
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_table

#: No document is taken more often than this.
MAX_COPIES = 3
#: Newton steps stop when every source's expected words are this close to its target.
TOLERANCE = 1e-3
MAX_STEPS = 40
#: Each rounding pass narrows the threshold of a source to one of so many bins.
BINS, PASSES = 4096, 2
#: What the first selection of a source misses is filled from smaller documents, so often.
FILLS = 4


def cyclic_targets(totals: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``target`` to the per-source totals (``source``, ``total``).

    Sources in code point order, null last, take the weights in turn and share
    the sum of all totals.  No target exceeds MAX_COPIES times the total of its
    source; the excess goes to the others by weight.  All windows run over one
    row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    # Sources fill up in the order of limit per weight.  The level of the others
    # is what the full ones leave, per weight; the highest level that the next one's limit allows holds.
    by_limit = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.desc("fill"), F.col("source").desc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    level = (F.sum("total").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", F.col("total") * MAX_COPIES)
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")))
        .withColumn("target", F.coalesce("target", F.col("limit").cast("double")))
        .select("source", "total", "target")
    )


def _key(source: Column) -> Column:
    """Join key of a source, never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _rate(size: Column) -> Column:
    """Copies wanted of a document, before rounding."""
    return F.least(F.lit(float(MAX_COPIES)), F.exp(F.least(F.lit(50.0), F.col("tilt") * size / F.col("scale"))))


def _score(size: Column, draw: Column) -> Column:
    """Documents get one more copy in ascending order of this; from 1 on they get none."""
    rate = _rate(size)
    return F.when(rate < MAX_COPIES, draw - (rate - F.floor(rate))).otherwise(2.0)


def _chosen(size: Column, score: Column) -> Column:
    return F.exists("fills", lambda f: (size <= f["largest"]) & (score < f["below"]))


class Mix:
    """Rates for one corpus: a small table with a row per source, and how to apply it."""

    def __init__(self, docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)):
        """Plan the mix of ``docs`` (columns ``doc_id``, ``source``, ``text``).

        Only sizes are staged and summed; texts are read once and not shuffled.
        """
        self._folder, self._step = new_run_dir(docs.sparkSession, "mix"), 0
        sizes = docs.select(_key(F.col("source")).alias("key"), "source", word_count(F.col("text")).alias("size"), _draw().alias("draw"))
        self._sizes = self._stage(sizes)
        # Rates depend on source and size only, so the Newton sums run over their counts.
        self._counts = self._stage(self._sizes.groupBy("key", "source", "size").agg(F.count("*").alias("n")))
        totals = self._counts.groupBy("key", "source").agg(
            F.sum(F.col("size") * F.col("n")).alias("total"),
            F.greatest(F.sum(F.col("size") * F.col("n")) / F.sum("n"), F.lit(1.0)).alias("scale"),
        )
        targets = cyclic_targets(totals.select("source", "total"), weights).select(_key(F.col("source")).alias("key"), "target")
        self.table = self._stage(totals.join(targets, "key"))
        # The table has a row per source; beyond the row limit it is joined by shuffle.
        self._near = F.broadcast if totals.count() <= BROADCAST_ROW_LIMIT else lambda table: table
        self._tilt()
        self._round()

    def _stage(self, df: DataFrame) -> DataFrame:
        self._step += 1
        return stage(df, f"{self._folder}/{self._step}")

    def _tilt(self) -> None:
        """Newton steps for the tilt of every source, kept inside a bracket."""
        none = F.lit(None).cast("double")
        state = self._stage(self.table.withColumns({"tilt": F.lit(0.0), "low": none, "high": none, "error": F.lit(1.0)}))
        size, tilt, low, high = F.col("size"), F.col("tilt"), F.col("low"), F.col("high")
        rate, target = _rate(size), F.col("target")
        for _ in range(MAX_STEPS):
            slope = F.when(rate < MAX_COPIES, size / F.col("scale")).otherwise(0.0)
            sums = (
                self._counts.join(self._near(state.drop("source")), "key")
                .groupBy("key")
                .agg(F.sum(F.col("n") * size * rate).alias("words"), F.sum(F.col("n") * size * rate * slope).alias("slope"))
            )
            newton = tilt - (F.col("words") - target) / F.nullif(F.col("slope"), F.lit(0.0))
            inside = newton.isNotNull() & (F.coalesce(low, newton - 1) < newton) & (newton < F.coalesce(high, newton + 1))
            split = F.when(low.isNull(), 2 * high - 1).when(high.isNull(), 2 * low + 1).otherwise((low + high) / 2)
            state = (
                state.join(sums, "key")
                .withColumn("error", F.abs(F.col("words") - target) / F.greatest(target, F.lit(1.0)))
                .withColumns({"low": F.when(F.col("words") < target, tilt).otherwise(low), "high": F.when(F.col("words") >= target, tilt).otherwise(high)})
                .withColumn("tilt", F.when(F.col("error") <= TOLERANCE, tilt).when(inside, newton).otherwise(split))
                .drop("words", "slope")
            )
            state = self._stage(state)
            if (state.agg(F.max("error")).first()[0] or 0.0) <= TOLERANCE:
                break
        self.table = state.drop("low", "high", "error")

    def _round(self) -> None:
        """Find the scores below which documents get one more copy.

        The threshold is narrowed by histograms of the scores.  It stops before
        the document that would exceed the target, and smaller ones fill the
        rest.  Only the last fill may exceed the target, if that comes nearer.
        """
        size, draw, need = F.col("size"), F.col("draw"), F.col("need")
        sizes = self._sizes.drop("source")
        joined = sizes.join(self._near(self.table.drop("source")), "key")
        taken = joined.groupBy("key").agg(F.sum(size * F.floor(_rate(size))).alias("whole"))
        fills = F.array().cast("array<struct<largest:double,below:double>>")
        state = self.table.join(taken, "key").withColumns({"need": F.col("target") - F.col("whole"), "fills": fills}).drop("whole")
        state = self._stage(state)
        for fill in range(FILLS):
            slack = 2 if fill == FILLS - 1 else 1
            largest = F.lit(float("inf")) if fill == 0 else slack * need
            state = state.withColumns({"largest": largest, "low": F.lit(-1.0), "width": F.lit(2.0), "last": F.lit(0)})
            for _ in range(PASSES):
                place = F.floor((_score(size, draw) - F.col("low")) / F.col("width") * BINS)
                bins = (
                    sizes.join(self._near(state.drop("source")), "key")
                    .where((size <= F.col("largest")) & ~_chosen(size, _score(size, draw)))
                    .withColumn("bin", place)
                    .where((F.col("bin") >= 0) & (F.col("bin") < BINS))
                    .groupBy("key", "bin")
                    .agg(F.sum("size").alias("in_bin"))
                )
                before = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
                # At most BINS rows per source.
                found = (
                    bins.withColumn("before", F.coalesce(F.sum("in_bin").over(before), F.lit(0)))
                    .join(state.select("key", "need"), "key")
                    .groupBy("key")
                    .agg(
                        F.expr("min_by(struct(bin, before, in_bin), bin) FILTER (WHERE before + in_bin > need)").alias("cut"),
                        F.sum("in_bin").alias("all"),
                    )
                )
                every = F.struct(F.lit(BINS).cast("long").alias("bin"), F.coalesce("all", F.lit(0)).alias("before"), F.lit(0).cast("long").alias("in_bin"))
                state = self._stage(
                    state.join(found, "key", "left")
                    .withColumn("cut", F.coalesce("cut", every))
                    .withColumns(
                        {
                            "low": F.col("low") + F.col("cut.bin") * F.col("width") / BINS,
                            "width": F.col("width") / BINS,
                            "need": need - F.col("cut.before"),
                            "last": F.col("cut.in_bin"),
                        }
                    )
                    .drop("cut", "all")
                )
            fits = F.col("last") <= slack * need
            below = F.col("low") + F.when(fits, F.col("width")).otherwise(0.0)
            chosen = F.struct(F.col("largest").cast("double").alias("largest"), below.alias("below"))
            state = state.withColumns({"fills": F.array_append("fills", chosen), "need": need - F.when(fits, F.col("last")).otherwise(0)})
        self.table = self._stage(state.select("key", "total", "target", "scale", "tilt", "fills"))

    def apply(self, docs: DataFrame, name: str = "mix") -> DataFrame:
        """``docs`` with a struct of ``size``, ``source_size``, ``target`` and ``copies``."""
        plan = self.table.select("key", F.struct("total", "target", "scale", "tilt", "fills").alias(name + "_plan"))
        own = F.struct(word_count(F.col("text")).alias("size"), _draw().alias("draw")).alias("own")
        row = docs.select(F.struct(*docs.columns).alias("row"), _key(F.col("source")).alias("key"), own)
        joined = row.join(self._near(plan), "key").select("row", "own.*", f"{name}_plan.*")
        size = F.col("size")
        copies = F.floor(_rate(size)) + _chosen(size, _score(size, F.col("draw"))).cast("long")
        result = F.struct("size", F.col("total").alias("source_size"), "target", copies.alias("copies"))
        return joined.select("row.*", result.alias(name))


def _draw() -> Column:
    """A number from 0 to 1 that is fixed for a document."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / float(1 << 53)


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, columns unchanged.

    Null and empty texts have size 0 and add nothing to a source; a null
    source is a source of its own.  Equal rows are treated alike.  An empty
    input gives an empty result.
    """
    name = free_name(docs, "mix")
    rows = Mix(docs, weights).apply(docs, name).where(F.col(f"{name}.copies") > 0)
    again = free_name(rows, "again")
    return rows.withColumn(again, F.explode(F.array_repeat(F.lit(0), F.col(f"{name}.copies").cast("int")))).drop(again, name)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return Mix(docs).apply(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "mix.copies")
