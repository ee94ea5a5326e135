"""Whole-document packing: an exact round trip, and windows counted against plain best-fit decreasing."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm.pattern_packing import pack_whole_documents, plan_patterns

DOCS = "doc_id long, text string, length string, rank string"


def _best_fit(lengths: list[int], window: int) -> int:
    rooms: list[int] = []
    opened = 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        opened += at == len(rooms)
        room = (rooms.pop(at) if at < len(rooms) else window) - length
        bisect.insort(rooms, room)
    return opened


@pytest.mark.parametrize("spread", ["short", "even", "same", "full"])
def test_plans_use_every_length_in_few_windows(spread):
    draw = np.random.default_rng(8)
    lengths = {
        "short": np.clip(draw.lognormal(5, 1, 6000), 1, 2048), "even": draw.uniform(1, 2048, 3000),
        "same": np.full(4000, 700), "full": np.full(30, 2048),
    }[spread].astype(int)
    histogram = np.bincount(lengths, minlength=2049)
    used = np.zeros_like(histogram)
    plan = plan_patterns(histogram, 2048)
    for pattern, times in plan:
        assert sum(pattern) <= 2048 and times > 0
        np.add.at(used, list(pattern), times)
    assert used.tolist() == histogram.tolist()
    assert sum(times for _, times in plan) <= 1.005 * _best_fit(lengths.tolist(), 2048) + 1


def test_packing_is_an_exact_round_trip(spark):
    draw = np.random.default_rng(3)
    texts = [" ".join(["word"] * n) for n in draw.integers(1, 700, 120)] + [None, "", "é😀 \n\n x", "same", "same"]
    docs = spark.createDataFrame([(i, t, "l", "r") for i, t in enumerate(texts)] + [(None, "no id", "l", "r")], DOCS).repartition(5)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_whole_documents(docs, window=256).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, dtype="<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = []
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(pieces.pop(i))
        assert [t for *_, part in parts for t in part] == ids
        assert [p[0] for p in parts] == list(range(-(-len(ids) // 256)))
        assert all(length == 256 for _, _, length, _ in parts[1:]) and [p[1] for p in parts] == [sum(q[2] for q in parts[:k]) for k in range(len(parts))]
        lengths += [p[2] for p in parts]
    assert not pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= _best_fit(lengths, 256) + 1
    assert pack_whole_documents(docs.limit(0)).count() == 0
