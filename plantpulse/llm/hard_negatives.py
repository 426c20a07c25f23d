"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

Rows are indexed in a tree.  Each node has several split points and hands
every row to the nearest one, and so on down to the leaves.  For every split
point the tree stores how near and how far the rows of each subtree around it
are.  A search wants rows whose score lies in a window, that is, rows in a ring
around the anchor.  If the ring cannot meet the stored range of a subtree, the
subtree is passed over.  All rows of the leaves that remain are compared, so
results are exact.

The tree is fitted on a bounded sample and holds every row.  The rows are
stored in the order of its leaves.  Anchors go to the tasks in blocks of
bounded size, and each task returns its few best rows for every anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.session import new_run_dir
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_table

#: Positives for each anchor, and negatives for each positive.
POSITIVES, NEGATIVES = 5, 5
#: A negative scores between this share of the positive's score, in percent, and the whole.
LEAST_PERCENT = 80
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Rows that the tree is fitted on, and split points of a node.
SAMPLE, FANOUT = 4096, 16
#: Anchors searched for in one pass over the index.
ANCHOR_BLOCK = 1 << 15
#: Anchors and rows compared at once.
TILE_ANCHORS, TILE_ROWS = 1024, 2048

NO_ID = np.iinfo(np.int64).max
FOUND = "anchor_id long, slot int, id long, score long"


class Rows(NamedTuple):
    id: np.ndarray
    label: np.ndarray
    x: np.ndarray  #: one row per vector


def _rows(table: pa.RecordBatch | pa.Table) -> Rows:
    lists = table["x"].combine_chunks() if isinstance(table, pa.Table) else table["x"]
    x = lists.flatten().to_numpy()
    return Rows(table["id"].to_numpy(), table["label"].to_numpy(), x.reshape(len(table), -1) if len(table) else x.reshape(0, 0))


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    x, points = x.astype(float), points.astype(float)
    square = (x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * x @ points.T
    return np.sqrt(np.maximum(square, 0))


def _far_apart(x: np.ndarray) -> np.ndarray:
    """Up to FANOUT different rows, each as far as possible from those before it."""
    chosen, near = [0], _distances(x, x[:1])[:, 0]
    while len(chosen) < FANOUT and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _distances(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


class Tree(NamedTuple):
    root: np.ndarray  #: split points of the root
    nodes: list[np.ndarray]  #: split points of each of its subtrees

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """Leaf of every row of ``x``."""
        branch = _distances(x, self.root).argmin(1)
        out = np.zeros(len(x), np.int32)
        for b in np.unique(branch):
            own = branch == b
            out[own] = b * FANOUT + _distances(x[own], self.nodes[b]).argmin(1)
        return out

    def to_points(self, x: np.ndarray, leaf: int) -> np.ndarray:
        """Distances from ``x`` to the split points on the way to a leaf."""
        return _distances(x, np.concatenate([self.root, self.nodes[leaf // FANOUT]]))


def fit(x: np.ndarray) -> Tree:
    """Tree whose split points are drawn from the rows of ``x``."""
    root = _far_apart(x)
    branch = _distances(x, root).argmin(1)
    return Tree(root, [_far_apart(x[branch == b]) if (branch == b).any() else root[b : b + 1] for b in range(len(root))])


class Ranges(NamedTuple):
    """What is known of the rows of a leaf: nearest and farthest from each split point, and their squared lengths."""

    low: np.ndarray
    high: np.ndarray
    square: tuple[float, float]


def _ranges(tree: Tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, leaves = _rows(b), b["leaf"].to_numpy()
            for leaf in np.unique(leaves):
                x = rows.x[leaves == leaf]
                # The squared length is kept as one more distance.
                d = np.column_stack([tree.to_points(x, leaf), (x.astype(float) ** 2).sum(1)])
                columns = [pa.array(np.full(d.shape[1], leaf, np.int32)), pa.array(np.arange(d.shape[1], dtype=np.int32)), pa.array(d.min(0)), pa.array(d.max(0))]
                yield pa.RecordBatch.from_arrays(columns, ["leaf", "point", "low", "high"])

    return run


class Search(NamedTuple):
    """Anchors with the windows that scores must lie in, one column for each slot, and whether labels must agree."""

    anchors: Rows
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    most: int


def _possible(search: Search, held: np.ndarray, to_points: np.ndarray, known: Ranges) -> np.ndarray:
    """Anchors whose ring around them may hold rows of a leaf that are better than those held."""
    own = (search.anchors.x.astype(float) ** 2).sum(1)
    low = np.maximum(search.low, held[:, :, -1]).min(1).astype(float)
    slack = 1e-6 * (1 + own + known.square[1])  # for rounding
    far = np.sqrt(np.maximum(own + known.square[1] - 2 * low + slack, 0))
    near = np.sqrt(np.maximum(own + known.square[0] - 2 * search.high.max(1).astype(float) - slack, 0))
    least = np.maximum(to_points - known.high, known.low - to_points).max(1)
    most = (to_points + known.high).min(1)
    return np.flatnonzero((least <= far + 1e-6 * (1 + most)) & (most >= near - 1e-6 * (1 + most)))


def _keep_best(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, rows: np.ndarray) -> None:
    """Merge new rows into the best ones held of each anchor, in place.

    ``scores`` and ``ids`` hold the best so far; ``fits`` are the new scores, minus infinity where a row does not count.
    """
    worst, last = scores[:, -1:], ids[:, -1:]
    anchor, row = np.nonzero((fits > worst) | ((fits == worst) & (rows < last) & (fits > -np.inf)))
    if not len(anchor):
        return
    some = np.unique(anchor)
    most = scores.shape[1]
    who = np.concatenate([anchor, np.repeat(some, most)])
    score = np.concatenate([fits[anchor, row], scores[some].ravel()])
    found = np.concatenate([rows[row], ids[some].ravel()])
    order = np.lexsort((found, -score, who))
    start = np.searchsorted(who[order], some)
    take = order[start[:, None] + np.arange(most)]
    scores[some], ids[some] = score[take], found[take]


def _searcher(tree: Tree, known: dict[int, Ranges], search: Search):
    """The best rows of a task's part of the index for every anchor and slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, slots = search.anchors, search.low.shape[1]
        # Products of 64-bit numbers need the longer floating point type, which is exact up to 64 bits.
        largest = np.abs(a.x).max(initial=0).astype(float) * max((k.square[1] for k in known.values()), default=0) ** 0.5 * a.x.shape[1]
        kind = np.float64 if largest < 2**52 else np.longdouble
        held = np.full((len(a.id), slots, search.most), -np.inf, kind)
        ids = np.full(held.shape, NO_ID)
        own = a.x.astype(kind)
        for b in batches:
            rows, leaves = _rows(b), b["leaf"].to_numpy()
            for leaf in np.unique(leaves):
                possible = _possible(search, held, tree.to_points(a.x, leaf), known[leaf])
                at = np.flatnonzero(leaves == leaf)
                for i in range(0, len(at), TILE_ROWS):
                    part = at[i : i + TILE_ROWS]
                    x, id_, label = rows.x[part].astype(kind).T, rows.id[part], rows.label[part]
                    for j in range(0, len(possible), TILE_ANCHORS):
                        who = possible[j : j + TILE_ANCHORS]
                        score = own[who] @ x
                        counts = (label == a.label[who, None]) == search.same_label
                        counts &= id_ != a.id[who, None]
                        for slot in range(slots):
                            inside = counts & (score >= search.low[who, slot, None]) & (score <= search.high[who, slot, None])
                            if inside.any():
                                best, named = held[who, slot], ids[who, slot]
                                _keep_best(best, named, np.where(inside, score, -np.inf), id_)
                                held[who, slot], ids[who, slot] = best, named
        who, slot, place = np.nonzero(ids != NO_ID)
        score = np.clip(held[who, slot, place], -(2.0**63), np.nextafter(2.0**63, 0)).astype(np.int64)
        columns = [pa.array(a.id[who]), pa.array(slot.astype(np.int32)), pa.array(ids[who, slot, place]), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "slot", "id", "score"])

    return run


def _best(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of each anchor and slot over all tasks, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: str = "id % 100 = 0") -> DataFrame:
    """Hard negatives of the rows that meet the condition ``anchors``.

    ``vectors`` has ``id``, ``label`` and ``vector``.  Components are multiplied
    by SCALE and rounded down; the score of two rows is the inner product of
    these whole numbers, which saturates at 64 bits.  Higher scores come first,
    and smaller ids among equal ones.  The positives of an anchor are its first
    POSITIVES other rows of its label.  The negatives of a positive are the
    first NEGATIVES rows of other labels that score at most as high as it and
    at least LEAST_PERCENT of that.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.  Rows with a null id, label or
    vector, or with a null or non-finite component, take no part.  Rows that
    repeat an id count as one, that with the smallest label and vector.  Shorter
    vectors are filled up with zeros.  Other columns are ignored, and an empty
    input gives an empty result.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "hard_negatives")
    sound = "id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("x")
    rows = vectors.where(sound).select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole)
    rows = stage(rows.groupBy("id").agg(F.min(F.struct("label", "x")).alias("r")).select("id", "r.*"), f"{folder}/rows")
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.expr(f"concat(x, array_repeat(0L, {size} - size(x)))"))
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size:
        return spark.createDataFrame([], result)

    sample = _rows(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow())
    tree = fit(sample.x)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("leaf", pa.array(tree.leaf(_rows(b).x)))

    index = rows.mapInArrow(assign, "id long, label long, x array<long>, leaf int")
    index = stage(index.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id"), f"{folder}/index")
    ranges = index.mapInArrow(_ranges(tree), "leaf int, point int, low double, high double")
    ranges = ranges.groupBy("leaf", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("leaf", "point").toPandas()
    known = {leaf: Ranges(r["low"].to_numpy()[:-1], r["high"].to_numpy()[:-1], (r["low"].iloc[-1], r["high"].iloc[-1])) for leaf, r in ranges.groupby("leaf")}

    wanted = index.where(anchors)
    blocks = -(-wanted.count() // ANCHOR_BLOCK)
    out = None
    for block in range(blocks):
        mine = _rows(wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        no_limit = np.full((len(mine.id), 1), np.inf)
        near = index.mapInArrow(_searcher(tree, known, Search(mine, -no_limit, no_limit, True, POSITIVES)), FOUND)
        positives = _best(near, POSITIVES).select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        positives = stage(positives, f"{folder}/positives-{block}")

        # An anchor without a positive for a slot has an empty window there.
        found = positives.toArrow()
        at = np.argsort(mine.id)
        who, slot = at[np.searchsorted(mine.id, found["anchor_id"].to_numpy(), sorter=at)], found["slot"].to_numpy()
        low, high = np.full((len(mine.id), POSITIVES), np.inf), np.full((len(mine.id), POSITIVES), -np.inf)
        score = found["positive_score"].to_numpy()
        low[who, slot], high[who, slot] = -(-LEAST_PERCENT * score // 100), score
        search = Search(mine, low, high, False, NEGATIVES)
        far = _best(index.mapInArrow(_searcher(tree, known, search), FOUND), NEGATIVES)
        far = far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        named = far.join(positives, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        named = stage(named, f"{folder}/negatives-{block}")
        out = named if out is None else out.unionByName(named)
    return spark.createDataFrame([], result) if out is None else out


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh row first gets the next label, so that labels are not just those of the nearest group.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings")
    return hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector")))
