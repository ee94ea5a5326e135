"""Document quality from boosted trees over counts that describe a text's form.

The counts are put into bins once; each tree level adds up gradients per bin and picks
the split with the largest gain.  The finished trees are complete binary trees stored in
flat arrays, so a batch of documents walks down all of them by array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.statistics import describe
from ridelake.llm.storage import other_fields, stored
from ridelake.llm.toxicity import training_fold
from ridelake.llm.words import text_blocks
from ridelake.sources.tables import read_table

TRAINING_ROWS = 100_000
FEATURES = 14


def document_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``FEATURES`` numbers per text: its size and the shares of what it is made of."""
    c = describe(data, offsets).counts
    words, chars, letters = (np.maximum(c[k], 1) for k in ("n_words", "n_chars", "n_letters"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        c["n_repeat_words"] / words, c["n_letters"] / chars, c["n_upper"] / letters, c["n_digits"] / chars,
        c["n_exclaims"] / words, c["n_bars"] / words, c["n_ends"] / words, c["n_lines"] / words, c["n_distinct"] / words,
        c["n_stutters"] / words,
    ])


@dataclass
class Trees:
    """Complete binary trees: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Boost ``trees`` trees for the logistic loss of labels ``y`` (0 or 1)."""
    inner, leaves = 2**depth - 1, 2**depth
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    out = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return out
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    total = np.full(len(y), out.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = y - p, p * (1 - p), np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for k, column in enumerate(binned.T):
                cell = (node - first) * bins + column
                g, h = (np.bincount(cell, weights=v, minlength=width * bins).reshape(width, bins).cumsum(axis=1) for v in (gradient, weight))
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = gain[:, : len(edges[k])]
                if not gain.size:
                    continue
                cut = gain.argmax(axis=1)
                better = gain[np.arange(width), cut] > best
                best = np.where(better, gain[np.arange(width), cut], best)
                at = first + np.flatnonzero(better)
                out.feature[tree, at], out.threshold[tree, at] = k, edges[k][cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[tree][node]] > out.threshold[tree][node])
        leaf = node - inner
        g, h = (np.bincount(leaf, weights=v, minlength=leaves) for v in (gradient, weight))
        out.value[tree] = rate * g / (h + ridge)
        total += out.value[tree][leaf]
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.drop_columns(["text"])
        for first, last, data, offsets in text_blocks(batch.column("text")):
            features = document_features(data, offsets).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1, dtype=np.int32) * FEATURES), pa.array(features))
            yield pa.RecordBatch.from_arrays([*(c[first:last] for c in rest.columns), lists], names=[*rest.schema.names, "features"])


def _apply(trees: Trees, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
        rest = batch.drop_columns(["features"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(trees.score(x))], names=[*rest.schema.names, "score"])


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Replace ``text`` of ``docs`` by ``score`` (0 to 1, higher: better) and ``predicted`` (score >= ``threshold``).

    ``labels (doc_id, quality)`` marks some documents with 1 or 0.  The trees are fitted on at
    most ``TRAINING_ROWS`` labelled documents, drawn by a hash of their id; every document
    is scored.  A null text counts as an empty one, null labels are left out, other columns
    are returned unchanged, one row per row.  With labels of one class only, or none,
    every score is the share of 1 among them (a half without labels).
    """
    docs = docs.drop("score", "predicted", "features")
    fields = other_fields(docs, "text")
    measured = stored(docs.mapInArrow(_measure, ", ".join([*fields, "features array<double>"])), "document-features")
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    known = (
        measured.select("doc_id", "features").join(labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "features").limit(TRAINING_ROWS).select("features", "label").toArrow()
    )
    x = known["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
    trees = fit_trees(x, known["label"].to_numpy().astype(float))
    scored = measured.mapInArrow(lambda batches: _apply(trees, batches), ", ".join([*fields, "score double"]))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(training_fold())
    return score_quality(docs, labels).select("doc_id", F.coalesce(~training_fold(), F.lit(False)).alias("held_out"), "score", "predicted")
