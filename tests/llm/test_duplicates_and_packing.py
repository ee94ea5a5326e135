"""Near-duplicate groups, benchmark passages and packing against plain versions on made-up texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from ridelake.llm.decontamination import find_benchmark_passages
from ridelake.llm.ngram_join import near_duplicate_groups
from ridelake.llm.packing import fillings, non_negative_least_squares, pack, pack_documents, token_ids
from ridelake.llm.signature_tree import similar_groups

DOCS = "doc_id long, text string, source string, keys string"


def _shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _families(seed: int, families: int, copies: int) -> list[str]:
    """Made-up texts in families whose members differ in a few words."""
    draw = random.Random(seed)
    texts = []
    for _ in range(families):
        words = [f"w{draw.randrange(4000)}" for _ in range(draw.randrange(3, 120))]
        for _ in range(copies):
            own = list(words)
            for _ in range(draw.randrange(0, 4)):
                own[draw.randrange(len(own))] = f"v{draw.randrange(4000)}"
            texts.append(" ".join(own))
    return texts


def _expected(texts: list[str | None]) -> dict[int, int]:
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("chunk_texts", [20_000, 5])
def test_groups_equal_brute_force(spark, chunk_texts):
    texts = [*_families(3, 12, 8), None, "", " \t\n", "one two", "One  TWO", "one two three", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "s", "k") for i, t in enumerate(texts)], DOCS)
    rows = near_duplicate_groups(docs, chunk_texts=chunk_texts).collect()
    assert {r.doc_id: r.component_id for r in rows} == _expected(texts)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(_shingles(t)) for i, t in enumerate(texts)}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b c d e f", "s", "k")] * 3 + [(None, "a b c d e f", "s", "k")], DOCS)
    assert [r.component_id for r in near_duplicate_groups(docs).collect()] == [7] * 4
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_without_an_id_link_others(spark):
    words = [f"w{i}" for i in range(60)]
    start, middle, end = (" ".join(words[a : a + 50]) for a in (0, 5, 10))  # only neighbours are similar enough
    docs = spark.createDataFrame([(1, start, "s", "k"), (None, middle, "s", "k"), (3, end, "s", "k")], DOCS)
    assert [r.component_id for r in near_duplicate_groups(docs).collect()] == [1, 1, 1]


def test_signature_tree_finds_every_link():
    draw = np.random.default_rng(5)
    bases = [draw.integers(0, 2**63, 60, dtype=np.uint64) for _ in range(9)]
    sets = []
    for _ in range(150):
        own = bases[draw.integers(9)].copy()
        own[: draw.integers(0, 16)] = draw.integers(0, 2**63)
        sets.append(np.unique(own))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 75 * (len(a) + len(b) - shared):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert similar_groups(sets).tolist() == group


def test_passages_are_found_and_clean_documents_left(spark):
    items = _families(11, 6, 1)
    items = [t for t in items if len(t.split()) >= 12]
    filler = _families(12, 6, 1)
    changed = items[0].split()
    changed[2] = "other"
    texts = [f"{filler[0]} {items[0]} {filler[1]}", f"{filler[2]} {items[1].upper()}", " ".join(changed), *filler, None, ""]
    docs = spark.createDataFrame([(i, t, "s", "k") for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_passages(docs, benchmark).collect()}
    assert {(0, 0), (1, 1)} <= set(found) <= {(0, 0), (1, 1), (2, 0)}
    assert found[0, 0].first_word == len(filler[0].split()) and found[0, 0].similarity == 1
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("items_at_once", [20_000, 2])
def test_edited_copies_of_repeated_items_are_found(spark, monkeypatch, items_at_once):
    monkeypatch.setattr("ridelake.llm.decontamination.ITEMS_AT_ONCE", items_at_once)
    words = [f"w{i}" for i in range(50)]
    edited = " ".join([*words[:25], "other", *words[26:]])
    docs = spark.createDataFrame([(1, edited, "s", "k")], DOCS)
    longer = [(i, " ".join([*words, *(f"x{i}_{k}" for k in range(8))])) for i in (6, 7)]  # these share the passage
    benchmark = spark.createDataFrame([*((i, " ".join(words)) for i in range(5)), *longer], "item_id long, text string")
    found = {r.item_id: r.similarity for r in find_benchmark_passages(docs, benchmark).collect()}
    assert set(range(5)) <= set(found) and all(found[i] == pytest.approx(41 / 51) for i in range(5))


def test_the_middle_of_a_long_item_is_found(spark):
    words, filler = [f"w{i}" for i in range(1000)], " ".join(f"f{i}" for i in range(200))
    texts = [" ".join(words[60:940]), f"{filler} {' '.join(words[60:940])} {filler}", f"{filler} {' '.join(words[300:700])} {filler}"]
    docs = spark.createDataFrame([(i, t, "s", "k") for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert {r.doc_id for r in find_benchmark_passages(docs, benchmark).collect()} == {0, 1}


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [*_families(21, 20, 3), None, "", "é😀 <|endoftext|> \n\n x", "long " * 3000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "s", "k") for i, t in enumerate(texts)], DOCS).repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, window=256).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, dtype="<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        assert [t for _, part in sorted(pieces[i]) for t in part] == ids
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0  # no padding
    assert pack_documents(docs.limit(0)).count() == 0


def test_long_white_space_has_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [" " * 2_000_000, "\n" * 1_000_000 + "end", "a" + "\t " * 3000 + "<|endoftext|>" + " " * 4096 + "b", " " * 4097 + "\u3000" * 5000 + "7"]
    for text in texts:
        assert token_ids(os.path.join(folder, "byte_bpe_50k.tiktoken"), text).tolist() == encoder.encode(text, add_special_tokens=False).ids


def test_least_squares_and_fillings():
    assert fillings(4, 2) == [(4,), (3, 1), (2, 2)]
    a = np.array([[1.0, 0.0, 1.0], [0.0, 1.0, 1.0]])
    x = non_negative_least_squares(a, np.array([3.0, 5.0]))
    assert (x >= 0).all() and np.allclose(a @ x, [3, 5])
    assert non_negative_least_squares(np.eye(2), np.array([-1.0, 2.0])).tolist() == [0, 2]
    assert sum(p[2] for p in pack(np.array([1, 5000, 300, 300, 1023]), 1024)) == 6624
