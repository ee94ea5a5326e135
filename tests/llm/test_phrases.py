"""Phrase mining against plain counting on made-up texts, and the trie against a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelake.llm import phrases
from ridelake.llm.byte_trie import build_trie
from ridelake.llm.phrases import mine_phrases

DOCS = "doc_id long, lang string, text string, phrase string, id string, n string"


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _plain(rows, longest, support, most):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", _lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        longer = defaultdict(int)
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        rows = []
        for p, a in candidates.items():
            if 100 * longer[p] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                rows.append((score, a, " ".join(p), left, right))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, i, p, a, left, right, n[lang], score) for i, (score, a, p, left, right) in enumerate(rows[:most], 1)]
    return sorted(out)


def _texts(seed: int, count: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["The", "of", "Zürich", "new", "york", "city", "a", "b", "日本", "x\x01y", "É", "é"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", "\n", ".", " \n ", " ", "\x0b"]
    rows = []
    for i in range(count):
        text = "".join(draw.choice(["new york city", *words]) + draw.choice(gaps) for _ in range(draw.randrange(60)))
        rows.append((i, draw.choice(["en", "en", "en", "de", None, ""]), text))
    return [*rows, (900, "en", None), (901, "xx", ""), (902, "xx", " ., "), (903, "en", "long " * 50_000), *rows[:5]]


@pytest.mark.parametrize(("longest", "support", "most", "trie_bytes"), [(3, 10, 2000, 1 << 24), (4, 3, 15, 700)])
def test_phrases_equal_plain_counting(spark, monkeypatch, longest, support, most, trie_bytes):
    monkeypatch.setattr(phrases, "TRIE_BYTES", trie_bytes)  # the second case needs several tries
    rows = _texts(6, 300)
    docs = spark.createDataFrame([(*r, "p", "i", "n") for r in rows], DOCS).repartition(3)
    found = mine_phrases(docs, longest, support, most)
    assert sorted(map(tuple, found.collect())) == _plain([r[1:] for r in rows], longest, support, most)


def test_texts_are_read_as_often_with_many_tries(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(*r, "p", "i", "n") for r in _texts(7, 100)], DOCS).repartition(3).mapInArrow(counted, DOCS)
    times = []
    for trie_bytes in (1 << 24, 200):
        monkeypatch.setattr(phrases, "TRIE_BYTES", trie_bytes)
        before = read.value
        mine_phrases(docs).collect()
        times.append(read.value - before)
    assert times[0] == times[1] > 0


def test_no_texts_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert mine_phrases(spark.createDataFrame([(1, "en", " ", "", "", "")], DOCS)).count() == 0


def test_trie_knows_its_keys_and_no_others():
    draw = random.Random(2)
    keys = {bytes(draw.choice(b"abc ") for _ in range(draw.randrange(9))) for _ in range(3000)}
    keys = sorted(keys | {bytes([a, b]) for a in range(256) for b in range(0, 256, 5)})
    trie = build_trie(np.frombuffer(b"".join(keys), dtype=np.uint8), np.cumsum([0, *map(len, keys)]))
    assert all(trie.key[trie.find(k)] == i for i, k in enumerate(keys))
    known = set(keys)
    for _ in range(5000):
        other = bytes(draw.choice(b"abcd \xff") for _ in range(draw.randrange(9)))
        state = trie.find(other)
        assert (state >= 0 and trie.key[state] >= 0) == (other in known)
