"""Mine collocations: phrases whose words occur together far more often than their parts suggest.

Candidates are found as in the Apriori algorithm: a phrase can only be frequent if all its
parts are.  A first pass adds up occurrences in hashed buckets, so a bucket's total is never
less than the count of a phrase in it.  A second pass takes the phrases all of whose parts
lie in buckets with enough occurrences.  The candidates of a few megabytes of text go into a
double-array trie, which counts them in that text: the positions of a block start in the trie's
root and take one byte per step together, and the states reached at the ends of words are
counted.  The counts of all these groups of texts are then summed.  However many candidates
there are, the texts are read twice and a task holds one trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.byte_trie import Trie, build_trie
from ridelake.llm.storage import stored
from ridelake.llm.words import LOWER, SPACE, Words, mix, shingle_hashes, split_words, text_blocks
from ridelake.sources.tables import read_table

SLICE_BITS = 22  # buckets are added up in slices of this many
MOST_SLICES = 512  # a quarter of a gigabyte of marks; beyond it buckets are shared by more phrases
BYTES_PER_BUCKET = 3  # of text, so that there are more buckets than words
TRIE_BYTES = 6 << 20  # of phrases in one trie; its arrays take up to 14 times as much
GROUP_BYTES = 16 << 20  # of text counted with one trie, where phrases repeat often
SALTS = 64
_HELD = 1 << 20
_AFTER_LANGUAGE = b"\xff"  # a byte that no text holds
_SPACE, _BREAK = 32, 10
_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

_SIGNS = LOWER.copy()
_SIGNS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_SIGNS[9] = _SPACE


@dataclass
class Pieces:
    """The words of a block; ``breaks[i]`` counts the ends of pieces before word ``i``."""

    words: Words
    breaks: np.ndarray
    text: np.ndarray  # number of the text of each word

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Pieces:
        data = _SIGNS[data]
        words = split_words(data, offsets, lower=False)
        text = words.word_text()
        signs = np.concatenate(([0], np.cumsum(data == _BREAK, dtype=np.int64)))
        last = (signs[words.starts[1:]] > signs[words.ends[:-1]]) | (text[1:] != text[:-1])
        return cls(words, np.concatenate(([0], np.cumsum(last))), text)

    def phrases(self, longest: int, language: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``longest`` words: the hash of the phrase at each word, and whether it lies within a piece."""
        hashes, n = self.words.hashes(), len(self.text)
        for k in range(1, min(longest, n) + 1):
            here = slice(0, n - k + 1)
            yield mix(shingle_hashes(hashes, k) + language[self.text[here]] + np.uint64(k)), self.breaks[k - 1 :][: n - k + 1] == self.breaks[here]

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """All words, each followed by a space or, at the end of its piece, a line feed; and where each starts."""
        lengths = self.words.ends - self.words.starts
        starts = np.concatenate(([0], np.cumsum(lengths + 1)))
        out = np.empty(starts[-1], dtype=np.uint8)
        inside = np.ones(len(out), dtype=bool)
        ends = starts[1:] - 1
        inside[ends] = False
        out[ends] = np.where(np.diff(self.breaks, append=np.inf) > 0, _BREAK, _SPACE)
        out[inside] = self.words.data[~SPACE[self.words.data]]
        return out, starts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Pieces, list[str], np.ndarray]]:
    """Blocks of text: ``(pieces, distinct languages, number of each text's language)``."""
    for batch in batches:
        kinds = pc.dictionary_encode(batch.column("lang"))
        names, number = kinds.dictionary.to_pylist(), kinds.indices.to_numpy()
        for first, last, data, offsets in text_blocks(batch.column("text")):
            pieces = Pieces.of(data, offsets)
            if len(pieces.text):
                yield pieces, names, number[first:last]
        pa.default_memory_pool().release_unused()


def _salts(names: list[str]) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names], dtype=np.uint64)


def _bucket(hashes: np.ndarray, slices: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(slices << SLICE_BITS) >> np.uint64(32)).astype(np.uint32)


def _fill_buckets(slices: int, longest: int, support: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences per bucket, sorted and cut by slice; counts stop at ``support``, which is all that matters."""
    kind = np.min_scalar_type(support)

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        bucket, times = np.unique(np.concatenate(held), return_counts=True)
        times = np.minimum(times, support).astype(kind)
        cuts = np.searchsorted(bucket, np.arange(slices + 1) << SLICE_BITS).tolist()
        low = (bucket & np.uint32((1 << SLICE_BITS) - 1)).astype("<u4")
        rows = [(s, low[a:b].tobytes(), times[a:b].tobytes()) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=["slice", "bucket", "times"])

    held: list[np.ndarray] = []
    for pieces, names, number in _blocks(batches):
        for hashes, whole in pieces.phrases(longest, _salts(names)[number]):
            if whole.any():
                held.append(_bucket(hashes[whole], slices))
        if sum(map(len, held)) >= _HELD:
            yield flush(held)
            held = []
    if held:
        yield flush(held)


def _mark_buckets(support: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit per bucket of a slice: whether its total reaches ``support``.  Rows come sorted by slice."""
    kind = np.min_scalar_type(support)
    current, total = None, np.zeros(0)

    def marks() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(total >= support).tobytes()])], names=["slice", "marks"])

    for batch in batches:
        for slice_, bucket, times in zip(*(batch.column(c) for c in ("slice", "bucket", "times"))):
            if slice_.as_py() != current:
                if current is not None:
                    yield marks()
                current, total = slice_.as_py(), np.zeros(1 << SLICE_BITS, dtype=np.min_scalar_type(2 * support))
            at = np.frombuffer(bucket.as_buffer(), dtype="<u4")  # no bucket twice in a row
            total[at] = np.minimum(total[at] + np.frombuffer(times.as_buffer(), dtype=kind), support)
    if current is not None:
        yield marks()


def _may_be_frequent(pieces: Pieces, marks: np.ndarray, slices: int, longest: int, language: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases all of whose parts lie in full buckets: ``(hash, first word, number of words)`` of each occurrence."""
    frequent, found = np.zeros(0, dtype=bool), []
    for k, (hashes, whole) in enumerate(pieces.phrases(longest, language), 1):
        bucket = _bucket(hashes, slices)
        may = whole & (marks[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8) & 1 > 0)
        if k > 1:
            may &= frequent[:-1] & frequent[1:]
        at = np.flatnonzero(may)
        found.append((hashes[at], at, np.full(len(at), k)))
        frequent = may
    hashes, at, k = (np.concatenate(c) for c in zip(*found))
    return hashes, at, k


class _Group:
    """Consecutive blocks of text whose candidates share a trie."""

    def __init__(self) -> None:
        self.seen = np.zeros(0, dtype=np.uint64)
        self.keys: list[pa.Table] = []  # the candidates, each once
        self.walks: list[tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]] = []
        self.key_bytes = self.text_bytes = 0

    def add(self, pieces: Pieces, names: list[str], number: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        out, starts = pieces.spaced()
        hashes, at, k = found
        begins = at[k == 1]
        self.walks.append((out, starts[begins].astype(np.int32 if len(out) < 1 << 31 else np.int64), number[pieces.text[begins]], names))
        self.text_bytes += len(out)
        hashes, once = np.unique(hashes, return_index=True)
        if len(self.seen):
            new = self.seen[np.minimum(np.searchsorted(self.seen, hashes), len(self.seen) - 1)] != hashes
            hashes, once = hashes[new], once[new]
        self.seen = np.sort(np.concatenate((self.seen, hashes)))
        at, k = at[once], k[once]
        begin, size = starts[at], starts[at + k] - 1 - starts[at]
        offsets = np.concatenate(([0], np.cumsum(size)))
        text = out[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)]
        phrases = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text))
        language = pa.array(names, pa.large_string()).take(pa.array(number[pieces.text[at]]))
        self.keys.append(pa.table({"lang": language, "phrase": phrases}))
        self.key_bytes += len(text)

    def counts(self) -> Iterator[pa.RecordBatch]:
        """Occurrences of each candidate in the group's texts."""
        phrases = pa.concat_tables(self.keys)
        self.keys, self.seen = [], self.seen[:0]
        phrases, trie = _grow_trie(phrases)
        times = np.zeros(len(phrases), dtype=np.int64)
        for out, at, number, names in self.walks:
            roots = np.array([trie.find(name.encode() + _AFTER_LANGUAGE) for name in names])
            states, held = roots[number], []
            at, states = at[states >= 0], states[states >= 0]
            while len(at):
                signs = out[at]
                keys = trie.key[states[(signs == _SPACE) | (signs == _BREAK)]]
                held.append(keys[keys >= 0])
                alive, states = trie.step(states, signs)
                at = at[alive] + 1
            if held:
                times += np.bincount(np.concatenate(held), minlength=len(times))
        yield from phrases.append_column("n", pa.array(times)).cast(_COUNTED).to_batches(max_chunksize=1 << 16)


def _grow_trie(phrases: pa.Table) -> tuple[pa.Table, Trie]:
    """The phrases in order, and their trie; each is numbered by its row."""
    keys = pc.binary_join_element_wise(*(phrases.column(c).cast(pa.large_binary()) for c in ("lang", "phrase")), pa.scalar(_AFTER_LANGUAGE, pa.large_binary()))
    order = pc.sort_indices(keys)
    keys = pa.concat_arrays(keys.take(order).chunks)
    _, offsets, data = keys.buffers()
    return phrases.take(order), build_trie(np.frombuffer(data, dtype=np.uint8), np.frombuffer(offsets, dtype=np.int64)[: len(keys) + 1])


def _count_candidates(marks, slices: int, longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases that may be frequent, for each group of texts; rows without a phrase count the words."""
    marks, group = marks.value, _Group()
    for pieces, names, number in _blocks(batches):
        words = np.bincount(number[pieces.text], minlength=len(names))
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.nulls(len(names), pa.string()), pa.array(words)], schema=_COUNTED)
        found = _may_be_frequent(pieces, marks, slices, longest, _salts(names)[number])
        if len(found[0]):
            group.add(pieces, names, number, found)
        if group.key_bytes >= TRIE_BYTES or group.text_bytes >= GROUP_BYTES:
            yield from group.counts()
            group = _Group()
    if group.walks:
        yield from group.counts()


@contextmanager
def _short_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python workers a thousand rows at a time, so that these hold little text at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1000")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def count_frequent_phrases(docs: DataFrame, longest: int = 3, support: int = 10) -> tuple[DataFrame, DataFrame]:
    """Count phrases of up to ``longest`` words in ``docs (lang, text)``.

    Returns ``(lang, phrase, a)`` for every phrase with ``a >= support`` occurrences, single
    words included, and ``(lang, n)``, the words of each language.  See ``mine_phrases`` for
    what a word and a phrase are.
    """
    with _short_batches(docs.sparkSession):
        return _count_frequent(docs, longest, support)


def _count_frequent(docs: DataFrame, longest: int, support: int) -> tuple[DataFrame, DataFrame]:
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = min(MOST_SLICES, 1 + size // BYTES_PER_BUCKET >> SLICE_BITS) or 1
    totals = docs.mapInArrow(lambda b: _fill_buckets(slices, longest, support, b), "slice int, bucket binary, times binary")
    filled = totals.repartition("slice").sortWithinPartitions("slice").mapInArrow(lambda b: _mark_buckets(support, b), "slice int, marks binary")
    marks = np.zeros(slices << SLICE_BITS - 3, dtype=np.uint8)
    for r in filled.toLocalIterator():
        marks[r["slice"] << SLICE_BITS - 3 :][: 1 << SLICE_BITS - 3] = np.frombuffer(r["marks"], dtype=np.uint8)
    shared = spark.sparkContext.broadcast(marks)
    parts = docs.mapInArrow(lambda b: _count_candidates(shared, slices, longest, b), "lang string, phrase string, n long")
    counted = parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= support))
    counted = stored(counted, "frequent-phrases")
    shared.destroy()
    return counted.where("phrase IS NOT NULL").select("lang", "phrase", F.col("n").alias("a")), counted.where("phrase IS NULL").select("lang", "n")


def mine_phrases(docs: DataFrame, longest: int = 3, support: int = 10, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words in each language of ``docs (lang, text)``.

    Texts count in lower case (A-Z).  ``. , ; : ! ?`` and line ends separate pieces, spaces
    and tabs words; a phrase lies within a piece.  ``a`` is its number of occurrences, at
    least ``support``.  Cutting it in two gives parts with ``l`` and ``r`` occurrences and the
    ``score`` a² / (l r) in millionths; the cut with the lowest score counts, then the first.
    A phrase is left out if a longer one that holds it occurs at least half as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts the language's words.
    A null text is empty and a null language ``und``; repeated rows count as often as they
    occur, and further columns are ignored.  No texts give no rows.
    """
    counted, words = count_frequent_phrases(docs, longest, support)
    parts = F.split("phrase", " ")
    phrases = counted.withColumn("words", parts).where(F.size("words") > 1)
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")), " ").alias("tail"),
    )
    heads = counted.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = counted.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    score = F.expr("CAST(a AS DECIMAL(16)) * CAST(a AS DECIMAL(16)) * 1000000 DIV (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")
    scored = (
        cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))")
    within = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).alias("salt"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for group in (["lang", "salt"], ["lang"]):  # the first keeps a large language out of a single task
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return rows.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the whole ``documents`` table."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
