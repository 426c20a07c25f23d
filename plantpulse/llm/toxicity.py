"""Toxicity scores from logistic regression over hashed words and word pairs.

Features are the hashes of single words, neighbouring pairs and pairs with one
word between them.  Training uses FTRL-proximal updates: each feature has its
own learning rate, and an L1 penalty keeps most
weights at zero, so the model is small enough to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.columns import add_struct
from plantpulse.llm.hashing import PUNCTUATION, find_words, groups_of, mix, text_buffer
from plantpulse.sources.tables import read_table

#: The model is fitted on at most so many labelled documents, drawn by a hash of their id.
MAX_TRAINING_DOCS = 10_000
#: Features that occur less often in the training documents say nothing about others.
MIN_COUNT = 4
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 2.0, 0.1
#: From this score on a document is called toxic.
THRESHOLD = 0.3


def _features(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of texts, then text and hash of every feature, for one group of texts after another."""
    data, offsets = text_buffer(text)
    for i, j in groups_of(offsets, 2 << 20):
        words = find_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], PUNCTUATION, lower=True)
        rows, hashes = [words.row], [words.hash]
        for step in (1, 2):
            same = words.row[:-step] == words.row[step:]
            pair = mix(words.hash[:-step] * np.uint64(2 * step + 1) + words.hash[step:])
            rows.append(words.row[:-step][same])
            hashes.append(pair[same])
        yield j - i, np.concatenate(rows), np.concatenate(hashes)


def ftrl(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Weights of ``size`` features and a constant term, one update per document.

    ``rows`` ascends and says which document has the feature at the same place.
    """
    z, n, penalty = np.zeros(size + 1), np.zeros(size + 1), np.full(size + 1, L1)
    penalty[size] = 0.0  # the constant term

    def weight(i: np.ndarray) -> np.ndarray:
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty[i], 0) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    docs = np.split(features, np.searchsorted(rows, np.arange(1, len(labels))))
    docs = [np.append(d, size) for d in docs]
    for _ in range(EPOCHS):
        for i, label in zip(docs, labels):
            w = weight(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weight(np.arange(size + 1))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on documents with ``text`` and ``label``; returns the weights that are not zero."""
    rows, hashes, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
    for b in batches:
        done = len(labels)
        labels += b.column("label").to_pylist()
        for n, row, h in _features(b.column("text")):
            rows.append(row + done)
            hashes.append(h)
            done += n
    row, h = np.concatenate(rows), np.concatenate(hashes)
    known, count = np.unique(h, return_counts=True)
    known = known[count >= MIN_COUNT]
    at = np.searchsorted(known, h)
    found = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == h) if len(known) else at[:0]
    key = np.unique(row[found] * len(known) + at[found])  # a document has each feature once
    size = max(1, len(known))
    w = ftrl(key // size, key % size, np.array(labels), len(known)) if labels else np.zeros(1)
    used = np.flatnonzero(w[:-1])
    # The constant term goes under hash 0.
    out = np.append(known[used], np.uint64(0)).view(np.int64), np.append(w[:-1][used], w[-1])
    yield pa.RecordBatch.from_arrays([*map(pa.array, out)], ["feature", "weight"])


class Model(NamedTuple):
    features: np.ndarray  #: ascending hashes
    weights: np.ndarray
    constant: float

    def score(self, text: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        scores = [np.zeros(0)]
        bits = np.zeros(1 << 20, bool)  # most features are ruled out by 20 bits of their hash
        bits[self.features & np.uint64((1 << 20) - 1)] = True
        for n, row, h in _features(text):
            maybe = np.flatnonzero(bits[h & np.uint64((1 << 20) - 1)])
            at = np.searchsorted(self.features, h[maybe])
            hit = at < len(self.features)
            hit[hit] = self.features[at[hit]] == h[maybe][hit]
            key = np.unique(row[maybe[hit]] * len(self.features) + at[hit])
            size = max(1, len(self.features))
            total = np.bincount(key // size, weights=self.weights[key % size], minlength=n) + self.constant
            scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return np.concatenate(scores)


def fit(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> Model:
    """Learn from ``doc_id``, ``text`` and ``label`` (0 or 1).

    At most ``max_docs`` rows are used, those with the smallest hash of their
    id, in one task.  Rows without a label are left out.  Without any row the
    model is empty and every score is one half.
    """
    order = F.xxhash64("doc_id")
    sample = labelled.where("label IS NOT NULL").withColumn("order", order).orderBy("order", "text").limit(max_docs)
    rows = sample.repartition(1).sortWithinPartitions("order", "text").select("text", F.col("label").cast("int").alias("label"))
    found = rows.mapInArrow(_fit, "feature long, weight double").toPandas().sort_values("weight")
    features, weights = found["feature"].to_numpy().view(np.uint64), found["weight"].to_numpy()
    constant, order = weights[features == 0].sum(), np.argsort(features)
    order = order[features[order] != 0]
    return Model(features[order], weights[order], float(constant))


def with_toxicity(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column holding ``score``, from 0 to 1, for its column ``text``.

    Null and empty texts get the score of the constant term.  All rows and
    columns stay, and equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batch(text: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(shared.value.score(text))], ["score"])

    return add_struct(docs, name, "score double", batch)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    # Draw the ids before their texts are fetched.
    drawn = labels.select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id")).limit(MAX_TRAINING_DOCS)
    scored = with_toxicity(docs, fit(docs.join(F.broadcast(drawn), "doc_id")))
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
