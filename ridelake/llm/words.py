"""Words of many texts at once: boundaries, hashes and shingles as numpy arrays.

A column of texts arrives from Arrow as one byte buffer plus offsets.  Words are the
runs of bytes between ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return), which never occur inside a multi-byte character, so the
buffer can be cut without decoding it.  A word's 64-bit hash is a polynomial in the
random values of its bytes; differences of one running sum give the hash of every
word, or of any part of a word, without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACE = _RANDOM.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, name: str, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size - 1``, kept between calls."""
    if name not in _powers or len(_powers[name]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts of one buffer.

    ``first_word`` has one entry more than there are texts: text ``i`` holds the words
    ``first_word[i]`` up to ``first_word[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    sums: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hashes of each word's first ``length`` bytes (the whole word where it is shorter)."""
        return self._hashes(np.minimum(self.starts + length, self.ends))

    def hashes(self) -> np.ndarray:
        return self._hashes(self.ends)

    def _hashes(self, ends: np.ndarray) -> np.ndarray:
        inverse = _power(_STEP_INVERSE, "inverse", len(self.data) + 1)
        return mix((self.sums[ends] - self.sums[self.starts]) * inverse[self.starts])

    def word_text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.texts), np.diff(self.first_word))


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Find the words of the texts ``data[offsets[i]:offsets[i + 1]]``; A-Z count as a-z if ``lower``."""
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts_here[edges] |= inside[edges + 1]
    ends_here[edges - 1] |= inside[edges]
    starts = np.flatnonzero(starts_here)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_STEP, "step", len(data)), out=sums[1:])
    return Words(data, offsets, starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, offsets), sums)


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that start at each word (those of the last ones cross the end and are left out)."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = word_hashes[:n] * _PLACE[0]
    for k in range(1, width):
        total += word_hashes[k : k + n] * _PLACE[k]
    return mix(total)


def shingle_sets(words: Words, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a shorter text is one shingle, one without words has none."""
    hashes = words.hashes()
    shingles = shingle_hashes(hashes, width)
    sets = []
    bounds = words.first_word.tolist()
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= width:
            found = np.sort(shingles[a : b - width + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            short = (hashes[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a column of texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into blocks ``(first row, last row + 1, bytes, offsets)`` of whole texts.

    Each holds about ``block_bytes``, or one text where a single text is longer, which
    bounds the memory of the arrays that are built from it.
    """
    if not len(column):
        return
    data, offsets = text_buffer(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
