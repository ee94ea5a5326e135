"""Pack whole documents into as few training windows as possible, by patterns of lengths.

Only the histogram of lengths is packed, never single documents, so the plan covers the
whole corpus and its size depends on the window alone.  A pattern names the lengths that
share a window.  All patterns of a few length classes that fill a window are enumerated, and
non-negative least squares says how often to repeat each so that the classes are used up as
they occur.  The repeats are rounded down; the last document of each window is the longest
that still fits.  The lengths left over are packed longest first, each window again filled
with the longest that fits.  Documents then take their places by their rank among those of
the same length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.packing import fillings, non_negative_least_squares, token_ids
from ridelake.llm.storage import stored
from ridelake.operators.joins import join_bounded
from ridelake.sources.tables import read_table

CLASSES = 64
MOST_DOCUMENTS = 3
RANK_BITS = 48

_PIECES = "doc_id long, piece int, start long, length long, ids binary, task int, place long"
_PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def _cut(ranks_path: str, window: int, separator: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenise texts and cut long ones; ``place`` counts the task's pieces of the same length."""
    end = np.array([separator], dtype=np.uint32)
    task, seen = TaskContext.get().partitionId(), np.zeros(window + 1, dtype=np.int64)
    schema = ["doc_id", "piece", "start", "length", "ids", "task", "place"]
    rows: list[tuple] = []
    held = 0

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema)

    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.concatenate((token_ids(ranks_path, text.as_py() or ""), end)).astype("<u4")
            first = len(ids) % window or window
            cuts = [0, *range(first, len(ids) + 1, window)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                rows.append((doc, piece, a, b - a, ids[a:b].tobytes(), task, int(seen[b - a])))
                seen[b - a] += 1
                held += b - a
                if held >= 1 << 20:
                    yield batch_of(rows)
                    rows, held = [], 0
    if rows:
        yield batch_of(rows)


def plan_patterns(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths that share a window, number of such windows)``, using up ``histogram[length]``."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def longest(most: int, taken: Counter) -> int:
        """The longest length up to ``most`` of which some are left beside those ``taken``; 0 if none."""
        for length in np.flatnonzero(left[: most + 1])[::-1].tolist():
            if left[length] > taken[length]:
                return length
        return 0

    def add(pattern: list[int], most: int) -> int:
        times = min([most, *(int(left[n]) // k for n, k in Counter(pattern).items())])
        for n in pattern:
            left[n] -= times
        plan.append((tuple(pattern), times))
        return times

    step = window / CLASSES
    kind = np.minimum(np.ceil(np.arange(window + 1) / step), CLASSES).astype(int)
    limits = [int(np.flatnonzero(kind <= k)[-1]) for k in range(CLASSES + 1)]
    ways = fillings(CLASSES, MOST_DOCUMENTS)
    matrix = np.array([[way.count(k) for way in ways] for k in range(1, CLASSES + 1)], dtype=float)
    repeats = non_negative_least_squares(matrix, np.bincount(kind, weights=left, minlength=CLASSES + 1)[1:])
    for way, times in zip(ways, np.floor(repeats + 1e-6).astype(int).tolist()):
        while times > 0:
            pattern: list[int] = []
            for k in way[:-1]:
                length = longest(limits[k], Counter(pattern))
                if kind[length] != k:
                    break
                pattern.append(length)
            last = longest(window - sum(pattern), Counter(pattern)) if len(pattern) == len(way) - 1 else 0
            if kind[last] < way[-1]:
                break  # the rest of these classes is left to the residual windows
            times -= add([*pattern, last], times)
    while left.any():
        pattern = []
        while length := longest(window - sum(pattern), Counter(pattern)):
            pattern.append(length)
        add(pattern, int(left.max()))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], window: int) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go, as runs of ranks sorted by ``length << RANK_BITS | first rank``.

    Rank ``first + i`` of a run of ``k`` equal lengths per window lies in window
    ``sequence + i // k`` at ``offset + i % k * length``.
    """
    used, sequence, runs = np.zeros(window + 1, dtype=np.int64), 0, []
    for pattern, times in plan:
        offset = 0
        for length, k in Counter(pattern).items():
            runs.append(((length << RANK_BITS) + int(used[length]), sequence, k, offset))
            used[length] += times * k
            offset += length * k
        sequence += times
    return tuple(np.array(c, dtype=np.int64) for c in zip(*sorted(runs)))


def _place(places: tuple[np.ndarray, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, sequence, per_window, offset = places
    for batch in batches:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        key = (length << RANK_BITS) + rank
        run = np.searchsorted(first, key, side="right") - 1
        window, slot = np.divmod(key - first[run], per_window[run])
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["rank"]).columns, pa.array(sequence[run] + window), pa.array(offset[run] + slot * length)],
            names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
        )


def pack_whole_documents(docs: DataFrame, ranks_path: str | None = None, window: int = 2048, separator: int = 0) -> DataFrame:
    """Tokenise ``docs (doc_id, text)``, each ended by ``separator``, and pack them into few windows.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian 32-bit token ids), ``sequence_id`` and ``offset``
    in that sequence.  Only documents longer than ``window`` are cut; all their pieces but
    the first are full.  ``ranks_path`` is as in ``pack_documents``.

    A null or empty text is a separator alone.  Repeated rows are packed once each, and a
    null ``doc_id`` stays null.  Further columns are ignored; no rows give no pieces.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _cut(ranks_path, window, separator, batches), _PIECES),
        "token-pieces",
    )
    counts = stored(pieces.groupBy("length", "task").count(), "piece-counts")
    histogram = np.zeros(window + 1, dtype=np.int64)
    for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row per length
        histogram[r["length"]] = r["n"]
    if not histogram.any():
        return docs.sparkSession.createDataFrame([], _PACKED)
    places = _places(plan_patterns(histogram, window), window)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = join_bounded(pieces, starts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("place") + F.col("before")).alias("rank")
    )
    return ranked.mapInArrow(lambda batches: _place(places, batches), _PACKED)


def densely_packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of the whole ``documents`` table, with a checksum in place of the token ids."""
    return pack_whole_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
