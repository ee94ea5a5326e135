"""Pack tokenised documents into training windows of equal length with next to no padding.

Each task packs its own share of the rows.  A document is cut into full windows and one
remainder.  The remainders are sorted into classes by length; every way to fill a window
with at most four classes is one column of a matrix, and non-negative least squares says
how often to use each so that the classes are used up as they occur.  The counts are
rounded down, and what is left over fills the small gaps and then whole windows.  The
tail of a batch is cut into powers of two, which need no padding either.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table

# How this vocabulary's training text was cut before pairs of bytes were merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# White space so long that the split pattern would run out of memory on it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
CLASSES = 16
MOST_PIECES = 4
BATCH_TOKENS = 8 << 20

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.cache
def tokenizer(ranks_path: str, split_pattern: str = SPLIT_PATTERN):
    """The byte-pair encoder whose tokens and ranks are listed in ``ranks_path``."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte-bpe", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_ids(ranks_path: str, text: str) -> np.ndarray:
    """The token ids of ``text``.

    Long white space is encoded by itself.  It ends before its last character, which belongs
    to the word that follows, unless the text or an end-of-text mark follows.
    """
    encode, found, at = tokenizer(ranks_path).encode_to_numpy, [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end()
        if end < len(text) and not text.startswith(END_OF_TEXT, end):
            end -= 1
        found.append(encode(text[at : space.start()], allowed_special="all"))
        found.append(tokenizer(ranks_path, r"\s+").encode_to_numpy(text[space.start() : end]))
        at = end
    found.append(encode(text[at:], allowed_special="all"))
    return np.concatenate(found) if len(found) > 1 else found[0]


def fillings(total: int, most: int, largest: int | None = None) -> list[tuple[int, ...]]:
    """The ways to write ``total`` as a sum of at most ``most`` whole numbers, largest first."""
    if total == 0:
        return [()]
    if most == 0:
        return []
    top = min(total, largest or total)
    return [(part, *rest) for part in range(top, 0, -1) for rest in fillings(total - part, most - 1, part)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` for which ``a @ x`` comes closest to ``b`` (active-set method)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).sum())
    for _ in range(10 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        if active.all() or gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (best <= 0)
            if not below.any():
                x = best
                break
            x += np.min(x[below] / np.maximum(x[below] - best[below], 1e-300)) * (best - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def plan_windows(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Choose which remainders share a window; returns those windows and the remainders left over."""
    step = window / CLASSES
    kind = np.ceil(lengths / step).astype(int)
    members = [np.flatnonzero(kind == k).tolist() for k in range(CLASSES + 1)]
    ways = fillings(CLASSES, MOST_PIECES)
    matrix = np.array([[way.count(k) for way in ways] for k in range(1, CLASSES + 1)], dtype=float)
    repeats = np.floor(non_negative_least_squares(matrix, np.array([len(m) for m in members[1:]], dtype=float)) + 1e-6)
    windows = []
    for way, times in zip(ways, repeats.astype(int)):
        for _ in range(times):
            if any(len(members[k]) < way.count(k) for k in set(way)):
                break
            windows.append([members[k].pop() for k in way])
    return windows, [i for m in members for i in m]


def pack(sizes: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut documents of ``sizes`` tokens into windows: ``(document, start, length, sequence, offset)``.

    Every token lies in exactly one piece, and offsets within a sequence have no gaps.
    Sequences hold ``window`` tokens; those of the tail hold a power of two.
    """
    sequence = 0
    for doc in np.flatnonzero(sizes >= window).tolist():
        for start in range(0, int(sizes[doc]) - window + 1, window):
            yield doc, start, window, sequence, 0
            sequence += 1
    left = sizes % window
    docs = np.flatnonzero(left)
    starts, left = (sizes - left)[docs].tolist(), left[docs]
    windows, spare = plan_windows(left, window)
    left, docs = left.tolist(), docs.tolist()

    def fill(room: int, offset: int) -> Iterator[tuple[int, int, int, int, int]]:
        while room:
            piece = spare[-1]
            taken = min(room, left[piece])
            yield docs[piece], starts[piece], taken, sequence, offset
            starts[piece] += taken
            left[piece] -= taken
            offset += taken
            room -= taken
            if not left[piece]:
                spare.pop()

    waiting = sum(left[i] for i in spare)
    while windows:
        pieces = windows.pop()
        used = sum(left[i] for i in pieces)
        if waiting < window - used:  # too little is left to fill the gap, so these fill those of others
            spare += pieces
            waiting += used
            continue
        offset = 0
        for piece in pieces:
            yield docs[piece], starts[piece], left[piece], sequence, offset
            offset += left[piece]
        yield from fill(window - used, used)
        waiting -= window - used
        sequence += 1
    while waiting:
        size = min(window, 1 << (waiting.bit_length() - 1)) if waiting < window else window
        yield from fill(size, 0)
        waiting -= size
        sequence += 1


def _pack_partition(ranks_path: str, window: int, separator: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    end = np.array([separator], dtype=np.uint32)
    first_sequence = TaskContext.get().partitionId() << 33

    def packed(ids: list, tokens: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        nonlocal first_sequence
        sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        pieces = list(pack(sizes, window))
        for first in range(0, len(pieces), 4096):
            doc, start, length, sequence, offset = (np.array(c) for c in zip(*pieces[first : first + 4096]))
            cut = [tokens[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[d] for d in doc.tolist()], pa.int64()), pa.array(start), pa.array(length),
                 pa.array(cut, pa.binary()), pa.array(sizes[doc]), pa.array(sequence + first_sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
        first_sequence += 1 + max(p[3] for p in pieces)

    ids, tokens, held = [], [], 0
    seen: dict[str, np.ndarray] = {}
    for batch in batches:
        ids += batch.column("doc_id").to_pylist()
        for text in batch.column("text"):
            text = text.as_py() or ""
            if (found := seen.get(text)) is None:
                found = np.concatenate((token_ids(ranks_path, text), end))
                seen[text] = found
            tokens.append(found)
            held += len(found)
            if held >= BATCH_TOKENS:
                yield from packed(ids[: len(tokens)], tokens)
                ids, tokens, held = ids[len(tokens) :], [], 0
                seen.clear()
    if tokens:
        yield from packed(ids, tokens)


def pack_documents(docs: DataFrame, ranks_path: str | None = None, window: int = 1024, separator: int = 0) -> DataFrame:
    """Tokenise ``docs (doc_id, text)`` and pack the tokens, each document ended by ``separator``.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian 32-bit token ids), ``doc_tokens`` (with the
    separator), ``sequence_id`` and ``offset`` in that sequence.  ``ranks_path`` names the
    vocabulary on every executor and defaults to the byte-level one in ``TOKENIZER_DIR``.

    A null or empty text is a separator alone.  Repeated rows are packed once each, and a
    null ``doc_id`` stays null.  Further columns are ignored; no rows give no pieces.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pack_partition(ranks_path, window, separator, batches), PIECES
    )


def packing_report(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` with a checksum in place of the token ids."""
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of the whole ``documents`` table."""
    return packing_report(read_table(spark, tables_dir, "documents"))
