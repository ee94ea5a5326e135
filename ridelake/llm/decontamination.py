"""Find passages of benchmark items in training documents.

Every item gets a 64-bit SimHash of its leading words and one of its trailing words, a long
item also of windows spaced over all of it, and so does every window of that many words in
every document.  The fingerprint is cut into four blocks of 16 bits: two
fingerprints within 11 bits of each other agree in one of them up to two bits, so a
look-up per block finds all of them.  What they find is confirmed by the similarity of
the five-word shingles, weighted by how few of the benchmark's texts share a shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import stored
from ridelake.llm.words import Words, mix, shingle_hashes, shingle_sets, split_words, text_blocks, text_buffer
from ridelake.sources.tables import read_table

RADIUS = 11
BLOCKS = 4
ITEMS_AT_ONCE = 20_000
LONGEST_WINDOW = 100
SHINGLE = 5
_LANES = np.uint64(0x0101010101010101)
_NEAR = np.array([0, *(1 << i for i in range(16)), *(1 << i | 1 << j for i, j in combinations(range(16), 2))], dtype=np.uint64)

FOUND = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def window_size(words: int) -> int:
    """The largest usual window of at most ``words`` words: sizes grow by about a fifth."""
    size = 1
    while (larger := size + max(1, size // 5)) <= min(words, LONGEST_WINDOW):
        size = larger
    return size


def bit_sums(hashes: np.ndarray) -> list[np.ndarray]:
    """Running sums of each bit of the hashes, eight bits to a number, with room for 255 each.

    Sums overflow into their neighbours, but the difference of two that are at most 255
    words apart is exact.
    """
    sums = []
    for k in range(8):
        upto = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum((hashes >> np.uint64(k)) & _LANES, out=upto[1:])
        sums.append(upto)
    return sums


def fingerprints(sums: list[np.ndarray], size: int) -> np.ndarray:
    """SimHash of each window of ``size`` words: the bits that more than half of them have."""
    over = np.uint64(127 - size // 2) * _LANES
    prints = np.zeros(max(len(sums[0]) - size, 0), dtype=np.uint64)
    for k, upto in enumerate(sums):
        lanes = upto[size:] - upto[:-size]
        lanes += over
        lanes >>= np.uint64(7)
        lanes &= _LANES
        lanes <<= np.uint64(k)
        prints |= lanes
    return prints


@dataclass
class Index:
    """Parts of items of one window size: for each value of a block, the parts within two bits of it.

    A part begins ``skipped`` words after the start of its item.
    """

    size: int
    items: np.ndarray
    skipped: np.ndarray
    prints: np.ndarray
    first: list[np.ndarray]
    near: list[np.ndarray]

    @staticmethod
    def of(size: int, items: np.ndarray, skipped: np.ndarray, prints: np.ndarray) -> Index:
        first, near = [], []
        for block in range(BLOCKS):
            values = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF))[:, None] ^ _NEAR
            order = np.argsort(values.ravel(), kind="stable")
            first.append(np.searchsorted(values.ravel()[order], np.arange(65537, dtype=np.uint64)).astype(np.int32))
            near.append((order // len(_NEAR)).astype(np.int32))
        return Index(size, items, skipped, prints, first, near)

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ``(window, item, words skipped)`` whose fingerprints differ in at most ``RADIUS`` bits."""
        windows, parts = [], []
        blocks = prints.astype("<u8").view("<u2").reshape(-1, BLOCKS)
        for block, (first, near) in enumerate(zip(self.first, self.near)):
            hit = np.flatnonzero((first[1:] > first[:-1])[blocks[:, block]])
            value = blocks[hit, block].astype(np.int64)
            start, count = first[value], first[value + 1] - first[value]
            window = np.repeat(hit, count)
            part = near[np.arange(len(window)) + np.repeat(start - np.cumsum(count) + count, count)]
            close = np.bitwise_count(prints[window] ^ self.prints[part]) <= RADIUS
            windows.append(window[close])
            parts.append(part[close])
        pairs = np.unique(np.concatenate(windows) * len(self.items) + np.concatenate(parts))
        window, part = pairs // len(self.items), pairs % len(self.items)
        return window, self.items[part], self.skipped[part]


@dataclass
class Benchmark:
    """Searchable items: their shingles, the weights of these, and an index for each window size."""

    ids: list[int]
    sizes: np.ndarray
    shingles: list[np.ndarray]
    weighed: np.ndarray
    weights: np.ndarray
    indexes: list[Index]

    @staticmethod
    def of(ids: list[int], texts: list[str], common: np.ndarray, texts_with: np.ndarray) -> Benchmark:
        """``texts_with`` counts the texts of the whole benchmark that hold each shingle of ``common``; others are in one."""
        words = split_words(*text_buffer(pc.utf8_lower(pa.array(texts, pa.string()))))
        sizes = np.diff(words.first_word)
        shingles = shingle_sets(words)
        weighed = np.unique(np.concatenate([*shingles, np.zeros(0, np.uint64)]))
        counts = np.ones(len(weighed))
        _, at, which = np.intersect1d(weighed, common, assume_unique=True, return_indices=True)
        counts[at] = texts_with[which]
        sums, windows = bit_sums(words.hashes()), np.array([window_size(n - n // 12) if n else 0 for n in sizes])
        indexes = []
        for size in np.unique(windows[windows > 0]).tolist():
            # Parts start half a window apart, which leaves just the first and the last of items of up to 1.5 windows.
            parts = [(i, at) for i in np.flatnonzero(windows == size) for at in (*range(0, sizes[i] - size, max(1, size // 2)), sizes[i] - size)]
            items, skipped = np.array(parts, dtype=np.int64).T
            indexes.append(Index.of(size, items, skipped, fingerprints(sums, size)[words.first_word[items] + skipped]))
        return Benchmark(ids, sizes, shingles, weighed, 1 / counts, indexes)

    def held(self, hashes: np.ndarray) -> np.ndarray:
        """Running sum of the weights of those shingles in a row of words that some item has."""
        shingles = shingle_hashes(hashes, SHINGLE)
        upto = np.zeros(len(hashes) + 1)
        if len(self.weighed):
            short = np.zeros(1 << 16, dtype=bool)
            short[self.weighed & np.uint64(0xFFFF)] = True
            maybe = np.flatnonzero(short[shingles & np.uint64(0xFFFF)])
            at = np.minimum(np.searchsorted(self.weighed, shingles[maybe]), len(self.weighed) - 1)
            upto[maybe + 1] = np.where(self.weighed[at] == shingles[maybe], self.weights[at], 0.0)
        return np.cumsum(upto)

    def weight(self, shingles: np.ndarray, other: float = 0.0) -> float:
        """Weighted size of a set; a shingle of no item weighs ``other``."""
        if not len(self.weighed):
            return other * len(shingles)
        at = np.minimum(np.searchsorted(self.weighed, shingles), len(self.weighed) - 1)
        return float(np.where(self.weighed[at] == shingles, self.weights[at], other).sum())


def _similarity(benchmark: Benchmark, item: int, words: Words, text: int, first: int) -> float:
    """Weighted Jaccard similarity of an item and the words of a text from ``first`` on.

    A shingle of no item weighs as much as the item's average one, so an edit costs the
    same however many items share the passage.
    """
    last = min(first + int(benchmark.sizes[item]), int(words.first_word[text + 1]))
    part = Words(words.data, np.array([0, len(words.data)]), words.starts[first:last], words.ends[first:last], np.array([0, last - first]), words.sums)
    found, own = shingle_sets(part)[0], benchmark.shingles[item]
    shared, whole = benchmark.weight(np.intersect1d(found, own, assume_unique=True)), benchmark.weight(own)
    return shared / (benchmark.weight(found, whole / len(own)) + whole - shared)


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text, with a number that equal sets of shingles have in common."""
    for batch in batches:
        for _, _, data, offsets in text_blocks(pc.utf8_lower(batch.column("text"))):
            sets = shingle_sets(split_words(data, offsets))
            texts = np.repeat(np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64), [len(s) for s in sets])
            shingles = np.concatenate(sets)
            yield pa.RecordBatch.from_arrays([pa.array(texts.view(np.int64)), pa.array(shingles.view(np.int64))], names=["text_id", "shingle"])


def _search(benchmark, least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: Benchmark = benchmark.value
    needed = np.array([least * known.weight(s) if n >= SHINGLE else 0.0 for s, n in zip(known.shingles, known.sizes)])
    for batch in batches:
        ids = batch.column("doc_id")
        for row, _, data, offsets in text_blocks(pc.utf8_lower(batch.column("text"))):
            words = split_words(data, offsets)
            hashes, text = words.hashes(), words.word_text()
            sums, held = bit_sums(hashes), known.held(hashes)
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for index in known.indexes:
                windows, items, skipped = index.search(fingerprints(sums, index.size))
                whole = text[windows] == text[windows + index.size - 1]
                first = np.maximum(windows - skipped, words.first_word[text[windows]])
                # A passage whose shingles weigh too little in all cannot be similar.
                whole &= held[np.minimum(first + known.sizes[items], len(text))] - held[first] >= needed[items] - 1e-9
                for window, item in set(zip(first[whole].tolist(), items[whole].tolist())):
                    similarity = _similarity(known, item, words, int(text[window]), window)
                    if similarity >= least:
                        key = int(text[window]), item
                        best[key] = max(best.get(key, (0.0, 0)), (similarity, -window))
            if best:
                rows = [
                    (ids[row + t].as_py(), known.ids[item], -at - int(words.first_word[t]), int(known.sizes[item]), similarity)
                    for (t, item), (similarity, at) in sorted(best.items())
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.float64()])],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.75) -> DataFrame:
    """Return each ``(doc_id, item_id)`` where a document holds a passage like a benchmark item.

    ``first_word`` and ``n_words`` give the best such passage of the document, and
    ``similarity`` its weighted shingle similarity to the item, at least ``least``.  Words are
    cut at ASCII white space and compared in lower case.  ``benchmark (item_id, text)`` is
    searched for in blocks of ``ITEMS_AT_ONCE`` items, so what a task holds is bounded.  Null or
    blank texts and items match nothing; repeated rows are each reported; an item
    longer than the document is not found in it.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    pairs = "text_id long, shingle long"
    common = stored(
        items.select("text").mapInArrow(_item_shingles, pairs).distinct().groupBy("shingle").count().where("count > 1"), "common-shingles"
    )
    found = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = chosen.orderBy("item_id", "text").collect()
        counts = common.join(chosen.select("text").mapInArrow(_item_shingles, pairs), "shingle", "left_semi").toArrow()
        shared = spark.sparkContext.broadcast(
            Benchmark.of([r.item_id for r in rows], [r.text for r in rows], counts["shingle"].to_numpy().view(np.uint64), counts["count"].to_numpy())
        )
        found.append(docs.mapInArrow(lambda batches, shared=shared: _search(shared, least, batches), FOUND))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def corpus_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
