"""Groups of near-duplicate texts by bottom-k sketches.

A text is the set of its five-word shingles, hashed with one function.  The
smallest hashes are its sketch.  Inverted lists of sketch values say which
texts overlap; the sketch of the union of two texts estimates their
similarity; the full sets confirm it.

A list may hold thousands of copies of one text, so its members are not all
paired.  Equal sets are merged first.  Each member of a list is then compared
with one hub, the member that shares most of its shingles.  Texts that stay
outside the hub's component can still be similar to others around the hub.  As
they share too little with the hub, they must share something that the hub
lacks, so they meet by their rarest shingles outside it.  Only texts shorter
than the hub can be similar by what they share with it alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.columns import add_struct, free_name, map_batches
from plantpulse.llm.components import components
from plantpulse.llm.hashing import find_words, groups_of, mix, shingles, text_buffer
from plantpulse.session import broadcast_if_small, new_run_dir
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_table

SHINGLE_WORDS = 5
#: Texts are linked from this share of common shingles on, in percent.
SIMILAR_PERCENT = 75
#: Hashes in a sketch, and how many of them have inverted lists.
SKETCH, LISTED = 64, 32
#: Of two similar texts each holds 75 % of the other's shingles.  Of 32 drawn
#: ones fewer than 10 are common with a chance below one in ten million.
MIN_SHARED = 10
#: Estimates from 64 hashes lie this far below 75 % with a like chance.
MIN_ESTIMATE = 0.45

NEAR_HUB = {c: "long" for c in ("id", "hub", "n", "hub_n")} | {"bits": "array<long>", "rarest": "array<long>", "common": "int", "rest": "int"}
SKETCH_SCHEMA = "n long, print_a long, print_b long, sketch array<long>"


def shingle_sets(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of a group of texts, and where each text's begin."""
    data, offsets = text_buffer(text)
    for i, j in groups_of(offsets, 2 << 20):
        words = find_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], lower=True)
        at, h = shingles(words, SHINGLE_WORDS)
        rows = [words.row[at]]
        hashes = [h]
        count = np.bincount(words.row, minlength=j - i)
        for n in range(1, SHINGLE_WORDS):  # a shorter text is one shingle
            short = np.flatnonzero(count[words.row] == n)[::n]
            few, h = shingles(words, n, short)
            rows.append(words.row[few])
            hashes.append(mix(h + np.uint64(n)))
        row, h = np.concatenate(rows), np.concatenate(hashes).view(np.int64)
        order = np.lexsort((h, row))
        row, h = row[order], h[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
        yield h[new], np.searchsorted(row[new], np.arange(j - i + 1))


def _lists(parts: list[tuple[np.ndarray, np.ndarray]], most: int | None = None) -> pa.Array:
    """List array of the first ``most`` hashes of every text."""
    sizes, values = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for h, start in parts:
        n = np.diff(start)
        place = np.arange(len(h)) - np.repeat(start[:-1], n)
        values.append(h if most is None else h[place < most])
        sizes.append(n if most is None else np.minimum(n, most))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(values)))


def _sketches(text: pa.Array) -> pa.Array:
    parts = list(shingle_sets(text))
    columns = [np.concatenate([np.diff(s) for _, s in parts]) if parts else np.zeros(0, np.int64)]
    for salt in (1, 2):
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(h.view(np.uint64) * np.uint64(2) + np.uint64(salt)))]) for h, _ in parts]
        own = [(t[s[1:]] - t[s[:-1]]).view(np.int64) for t, (_, s) in zip(sums, parts)]
        columns.append(np.concatenate(own) if own else np.zeros(0, np.int64))
    arrays = [*map(pa.array, columns), _lists(parts, SKETCH)]
    return pa.StructArray.from_arrays(arrays, ["n", "print_a", "print_b", "sketch"])


def _sets(text: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([_lists(list(shingle_sets(text)))], ["shingles"])


def _against_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which of its hub's shingles a text has, as bits, how many, and those outside the hub that it must share with a similar text.

    Shingles arrive in one order for all texts, rarest first.  A text with
    ``rest`` shingles outside the hub that has to share ``k`` of them with
    another shares one of the first ``rest - k + 1``.
    """
    for b in batches:
        bits, common, rest, rarest = [], [], [], []
        for own, hub, n in zip(b.column("shingles"), b.column("hub_shingles"), b.column("n").to_pylist()):
            own, hub = own.values.to_numpy(), hub.values.to_numpy()
            packed = np.packbits(np.isin(hub, own, assume_unique=True))
            bits.append(np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.int64))
            outside = own[~np.isin(own, hub, assume_unique=True)]
            common.append(len(own) - len(outside))
            rest.append(len(outside))
            least = max(1, -(-SIMILAR_PERCENT * n // 100) - common[-1])
            rarest.append(outside[: max(0, len(outside) - least + 1)])
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (bits, rarest)]
        counts = [pa.array(x, pa.int32()) for x in (common, rest)]
        yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("id", "hub", "n", "hub_n")), *lists, *counts], [*NEAR_HUB])


def _estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets from the bottom-k sketch of their union."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose full sets are similar enough.

    Shingles that stand in one text only are counted, not compared.
    """
    side = lambda df, c, x: df.select(F.col("id").alias(x), F.col(c).alias(f"{c}_{x}"))
    likely = (
        pairs.join(side(texts, "sketch", "a"), "a")
        .join(side(texts, "sketch", "b"), "b")
        .where(_estimate(F.col("sketch_a"), F.col("sketch_b")) >= MIN_ESTIMATE)
        .select("a", "b")
    )
    full = lambda x: texts.select(F.col("id").alias(x), F.col("shingles").alias(f"shingles_{x}"), F.col("n").alias(f"n_{x}"))
    both = likely.join(full("a"), "a").join(full("b"), "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.col("n_a") + F.col("n_b") - common
    return both.where(100 * common >= SIMILAR_PERCENT * union).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group of every document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` needs ``doc_id`` (integer) and ``text``.  Words end at ASCII white
    space and A-Z count as a-z.  A group is what links of similar texts
    connect; its smallest doc_id names it and is kept.  Null and empty texts
    are groups of their own.  Rows that repeat a doc_id are kept or dropped
    together.  An empty input gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "near_duplicates")
    docs = docs.select("doc_id", "text")
    sketched = add_struct(docs, "s", SKETCH_SCHEMA, _sketches).select("doc_id", "s.*")
    sketched = stage(sketched, f"{folder}/sketches")

    # Texts with the same set are one text from here on, under their smallest id.
    same = ["n", "print_a", "print_b"]
    classes = stage(
        sketched.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), f"{folder}/classes"
    )
    listed = classes.select("id", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    shared = listed.groupBy("value").count().where("count > 1").select("value")
    lists = stage(listed.join(shared, "value"), f"{folder}/lists")
    enough = F.least(F.lit(MIN_SHARED), F.ceil(F.col("n") * SIMILAR_PERCENT / 100))
    found = lists.groupBy("id").count().join(classes.select("id", "n"), "id").where(F.col("count") >= enough).select("id", "n")
    found = stage(found, f"{folder}/found")

    # A text can only be similar to another if three quarters of its shingles occur elsewhere.
    wanted = docs.join(broadcast_if_small(found.select(F.col("id").alias("doc_id"))), "doc_id")
    sets = add_struct(wanted, "s", "shingles array<long>", _sets).select(F.col("doc_id").alias("id"), "s.shingles")
    sets = stage(sets, f"{folder}/sets")
    single = sets.select("id", F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").count().where("count > 1")
    ranked = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias("shingles")
    known = single.join(common, "shingle").groupBy("id").agg(ranked).withColumn("known", F.size("shingles"))
    texts = known.join(found, "id").where(100 * F.col("known") >= SIMILAR_PERCENT * F.col("n")).join(classes.select("id", "sketch"), "id")
    texts = stage(texts, f"{folder}/texts")
    members = lists.join(texts.select("id", "n", "known"), "id")

    best = F.struct(F.col("known") / F.col("n"), -F.col("id"))
    hubs = members.groupBy("value").agg(F.max_by("id", best).alias("hub"))
    pairs = members.join(hubs, "value").where("id != hub").select("id", "hub").distinct()
    of_hub = texts.select(F.col("id").alias("hub"), F.col("n").alias("hub_n"), F.col("shingles").alias("hub_shingles"))
    both = pairs.join(texts.select("id", "n", "shingles"), "id").join(of_hub, "hub")
    near = map_batches(both, _against_hub, ", ".join(f"{c} {t}" for c, t in NEAR_HUB.items()))
    near = stage(near, f"{folder}/near_hub")
    linked = (100 + SIMILAR_PERCENT) * F.col("common") >= SIMILAR_PERCENT * (F.col("n") + F.col("hub_n"))
    links = near.where(linked).select(F.col("id").alias("a"), F.col("hub").alias("b"))
    groups = components(links, f"{folder}/hub_groups")

    # What a hub did not take in is compared with the others around it.
    group_of = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    own = [F.coalesce(f"{c}_group", c).alias(f"{c}_group") for c in ("id", "hub")]
    placed = near.join(group_of("id"), "id", "left").join(group_of("hub"), "hub", "left").select(*NEAR_HUB, *own)
    placed = stage(placed, f"{folder}/placed")
    side = lambda df, x, *more: df.select("hub", *more, *[F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "bits", "rest", "id_group")])
    shared_bits = F.zip_with("bits_a", "bits_b", lambda p, q: F.bit_count(p.bitwiseAND(q)))
    shared = F.aggregate(shared_bits, F.lit(0), lambda total, x: total + x)
    apart = (F.col("id_group_a") != F.col("id_group_b")) & (100 * F.least("n_a", "n_b") >= SIMILAR_PERCENT * F.greatest("n_a", "n_b"))
    enough = lambda common: (100 + SIMILAR_PERCENT) * common >= SIMILAR_PERCENT * (F.col("n_a") + F.col("n_b"))
    pair = [F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")]
    left, outside = placed.where("id_group != hub_group"), F.explode("rarest").alias("shingle")
    by_rest = side(left, "a", outside).join(side(placed, "b", outside), ["hub", "shingle"])
    by_rest = by_rest.where(apart & enough(shared + F.least("rest_a", "rest_b"))).select(*pair)
    by_hub = side(left, "a").join(side(placed.where("n < hub_n"), "b"), "hub").where(apart & enough(shared)).select(*pair)
    more = stage(_confirm(by_rest.unionByName(by_hub).distinct(), texts), f"{folder}/other_links")
    groups = components(links.unionByName(more), f"{folder}/groups")

    named = classes.drop("sketch").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select(*same, F.coalesce("component", "id").alias("component_id"))
    full = sketched.drop("sketch").join(named, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return full.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar texts, that with the smallest doc_id.

    Rows are told apart by a key of their own, so doc_ids may repeat or be null;
    a null one is kept only if its group has no other.
    """
    folder, key = new_run_dir(docs.sparkSession, "near_duplicates"), free_name(docs, "row_key")
    rows = stage(docs.withColumn(key, F.monotonically_increasing_id()), f"{folder}/rows")
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    groups = stage(groups, f"{folder}/row_groups")
    shared = groups.where(F.col(key) != F.col("component_id"))
    members = shared.unionByName(shared.select(F.col("component_id").alias(key), "component_id").distinct())
    members = members.join(rows.select(key, "doc_id"), key)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(key).alias("key")))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first.key").alias(key))
    dropped = stage(members.select(key).join(kept, key, "left_anti"), f"{folder}/dropped")
    return rows.join(broadcast_if_small(dropped), key, "left_anti").drop(key)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
