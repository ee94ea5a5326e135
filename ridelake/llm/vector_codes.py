"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by k-means on whole numbers, so results are the same on every
cluster.  The nearest entry is found by Orchard's search: every entry keeps a list of the
others sorted by distance.  A query starts at one entry and walks down its list; when an
entry is nearer, the walk goes on in that entry's list, past entries it has met before.  It
ends at the first entry more than twice as far from the current one as the query is, since
by the triangle inequality no entry from there on can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import other_fields, stored
from ridelake.operators.joins import join_bounded
from ridelake.sources.tables import read_table

SCALE = 4096  # components are rounded down to multiples of 1 / SCALE
LARGEST = 2.0**90  # a component beyond this counts as not finite; sums of others fit 38 digits
_FAST = 2.0**26  # up to this rounded size 64-bit arithmetic is exact
_LONG = 2**63 - 1


@dataclass
class Codebook:
    """Entries for one part of the vectors, each with the others in order of distance."""

    entries: np.ndarray

    def __post_init__(self) -> None:
        between = ((self.entries[:, None] - self.entries[None]) ** 2).sum(axis=2)
        self.order = np.argsort(between, axis=1, kind="stable")
        self.distances = np.take_along_axis(between, self.order, axis=1)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each query and its squared distance; ties go to the lower number."""
        n, size = len(queries), len(self.entries)
        best = np.zeros(n, dtype=np.int64)
        distance = ((queries - self.entries[0]) ** 2).sum(axis=1)
        met = np.zeros((n, size), dtype=bool)
        met[:, 0] = True
        place = np.zeros(n, dtype=np.int64)
        walking = np.arange(n)
        while len(walking):
            here, step = best[walking], place[walking]
            on = self.distances[here, step] <= 4 * distance[walking]
            walking, entry = walking[on], self.order[here, step][on]
            place[walking] += 1
            new = ~met[walking, entry]
            query, entry = walking[new], entry[new]
            met[query, entry] = True
            found = ((queries[query] - self.entries[entry]) ** 2).sum(axis=1)
            better = (found < distance[query]) | ((found == distance[query]) & (entry < best[query]))
            query = query[better]
            best[query], distance[query], place[query] = entry[better], found[better], 0
            walking = walking[place[walking] < size]
        return best, distance


def _whole(vectors: pa.Array, length: int) -> np.ndarray:
    """The components as whole numbers, one row per vector; large ones as Python's, which never overflow."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    scaled = np.floor(values * SCALE)
    if not scaled.size or np.abs(scaled).max() < _FAST:
        return scaled.astype(np.int64)
    return np.array([[int(v) for v in row] for row in scaled.tolist()], dtype=object)


def _bounds(length: int, parts: int) -> list[tuple[int, int]]:
    cuts = [i * length // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def usable(vector: str) -> Column:
    """Whether a vector is there and has finite components only."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def _sum_parts(books: list[Codebook], bounds: list[tuple[int, int]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part, entry and component: the sum over the parts nearest to that entry, and their number."""
    sums = [np.zeros((len(b.entries), high - low), dtype=object) for b, (low, high) in zip(books, bounds)]
    counts = [np.zeros(len(b.entries), dtype=np.int64) for b in books]
    for batch in batches:
        whole = _whole(batch.column(0), bounds[-1][1])
        for part, (book, (low, high)) in enumerate(zip(books, bounds)):
            entry, _ = book.nearest(whole[:, low:high])
            counts[part] += np.bincount(entry, minlength=len(book.entries))
            for e in np.unique(entry).tolist():
                sums[part][e] += whole[entry == e, low:high].sum(axis=0).astype(object)
    rows = [
        (part, e, place, Decimal(int(total)), int(counts[part][e]))
        for part in range(len(books)) for e in np.flatnonzero(counts[part]).tolist() for place, total in enumerate(sums[part][e])
    ]
    if rows:
        part, entry, place, total, count = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(place), pa.array(total, pa.decimal128(38)), pa.array(count)],
            names=["part", "entry", "place", "total", "n"],
        )


def learn_codebooks(
    vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6
) -> list[Codebook]:
    """Learn one codebook per part from all usable vectors; an empty list without any.

    Codebooks start as the vectors with the smallest ids (repeated ids by content, null
    ids last).  Each round assigns every vector and moves each entry to the mean of its
    parts, rounded down; an entry without parts stays.  Only sums per entry leave the
    tasks.  Vectors of another length than the first are left out.
    """
    vectors = vectors.where(usable(vector)).select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").first()
    if first is None:
        return []
    length = len(first["vector"])
    vectors = vectors.where(F.size("vector") == length)
    seeds = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    start = _whole(pa.array([r["vector"] for r in seeds]), length)
    bounds = _bounds(length, parts)
    books = [Codebook(start[:, low:high]) for low, high in bounds]
    for _ in range(rounds):
        sums = (
            vectors.select("vector").mapInArrow(
                lambda batches, books=books: _sum_parts(books, bounds, batches),
                "part long, entry long, place long, total decimal(38,0), n long",
            )
            .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        )
        moved = [b.entries.astype(object) for b in books]
        for r in sums:
            moved[r["part"]][r["entry"], r["place"]] = int(r["total"]) // r["n"]
        small = all(abs(v) < _FAST for m in moved for v in m.flat)
        books = [Codebook(m.astype(np.int64) if small else m) for m in moved]
    return books


def _encode(books: list[Codebook], bounds: list[tuple[int, int]], vector: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, rest = batch.column(vector), batch.drop_columns([vector])
        codes, errors = [None] * len(vectors), [None] * len(vectors)
        fits = np.flatnonzero(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == bounds[-1][1])
        if len(fits):
            whole = _whole(vectors.take(pa.array(fits)), bounds[-1][1])
            found = [book.nearest(whole[:, low:high]) for book, (low, high) in zip(books, bounds)]
            total = sum(distance.astype(object) for _, distance in found)
            for row, code, error in zip(fits.tolist(), np.stack([f[0] for f in found], axis=1).tolist(), total):
                codes[row], errors[row] = code, int(error) if error <= _LONG else None
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(codes, pa.list_(pa.int32())), pa.array(errors, pa.int64())], names=[*rest.schema.names, "code", "error"]
        )


def encode_vectors(vectors: DataFrame, books: list[Codebook], vector: str = "embedding") -> DataFrame:
    """Replace each usable vector by ``code``, its entry per part, and ``error``, the squared distance to them.

    Rows whose vector is null, empty or not finite are dropped.  A vector of another
    length than the codebooks' has a null code and error; an error too large for a long
    is null.  Other columns stay, but for ones named ``code`` or ``error``.
    """
    vectors = vectors.where(usable(vector)).drop(*({"code", "error"} - {vector}))
    fields = ", ".join([*other_fields(vectors, vector), "code array<int>", "error long"])
    if not books:
        return vectors.sparkSession.createDataFrame([], fields)
    sizes = np.cumsum([0, *(b.entries.shape[1] for b in books)]).tolist()
    bounds = list(zip(sizes, sizes[1:]))
    return vectors.mapInArrow(lambda batches: _encode(books, bounds, vector, batches), fields)


def decode(code: list[int], books: list[Codebook]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([b.entries[c] for b, c in zip(books, code)]).astype(np.float64) / SCALE


def fingerprint(books: list[Codebook]) -> str:
    """A checksum of all components of all entries, in order of part, entry and position."""
    return hashlib.sha256(",".join(str(v) for b in books for v in b.entries.flat).encode()).hexdigest()


def corpus_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` for every usable vector of ``embeddings``.

    ``code`` has two hexadecimal digits per part; ``label_error`` sums the errors of all
    vectors with the same label.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    books = learn_codebooks(vectors)
    coded = stored(encode_vectors(vectors, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return join_bounded(coded, totals, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256")
    )
