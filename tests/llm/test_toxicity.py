"""Toxicity models on made-up texts: against plain counting, with rare words, expressions and several tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from ridelake.llm import toxicity
from ridelake.llm.toxicity import fit_models, score_toxicity

DOCS = "doc_id long, text string, of_text string, text_key string, balance string, words string"


def _labelled(seed: int, count: int, toxic_part: str) -> list[tuple[str, int]]:
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = [f"w{int(400 * draw.random() ** 2)}" for _ in range(40)]
        if i % 4 == 0:
            for _ in range(3):
                words[draw.randrange(40)] = toxic_part
        rows.append((" ".join(words), int(i % 4 == 0)))
    return rows


def _plain_weights(rows):
    """The weights of all pairs, contexts and words, from the formulas and without leaving out any."""
    count = defaultdict(lambda: [0, 0])
    for text, label in rows:
        words = ["", *text.split()]
        for pair in set(zip(words, words[1:])):
            count[pair][label] += 1
    follows, context = defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0, 0, 0, 0])
    for (v, w), (o, t) in count.items():
        for k, n in enumerate((o, t)):
            follows[w][k] += n > 0
            context[v][k] += n
            context[v][2 + k] += n > 0
        follows[w][2] += 1
        context[v][4] += 1
    every = [sum(f[k] for f in follows.values()) for k in range(3)]
    kinds = [sum(f[k] > 0 for f in follows.values()) for k in range(2)]
    word = {w: math.log((max(f[1] - 1, 0) + kinds[1] * f[2] / every[2]) / every[1]) - math.log((max(f[0] - 1, 0) + kinds[0] * f[2] / every[2]) / every[0])
            - math.log(kinds[1] / every[1]) + math.log(kinds[0] / every[0]) for w, f in follows.items()}
    before = {v: math.log((c[3] / c[1] if c[1] else 1) / (c[2] / c[0] if c[0] else 1)) for v, c in context.items()}
    pair = {}
    for (v, w), n in count.items():
        c = context[v]
        shared = (sum(n) - 1 + c[4] * follows[w][2] / every[2]) / (c[0] + c[1])
        pair[v, w] = math.log(1 + max(n[1] - 1, 0) / max(c[3], 1) / shared) - math.log(1 + max(n[0] - 1, 0) / max(c[2], 1) / shared)
    return sorted(round(x, 4) for part in (word, before, pair) for x in part.values() if abs(x) > 1e-6)


def test_models_equal_plain_counting(spark):
    rows = _labelled(3, 120, "awful")
    found = fit_models(spark.createDataFrame(rows, "text string, toxic int").repartition(3)).collect()
    assert sorted(round(r["weight"], 4) for r in found if abs(r["weight"]) > 1e-6) == pytest.approx(_plain_weights(rows), abs=2e-4)


@pytest.mark.parametrize(("toxic_part", "entries"), [("awful", 8_000_000), ("w1 w2 w1 w2", 8_000_000), ("awful", 300)])
def test_toxic_words_and_expressions_are_found(spark, monkeypatch, toxic_part, entries):
    monkeypatch.setattr(toxicity, "TABLE_ENTRIES", entries)  # the last case needs several tables
    rows = _labelled(5, 600, toxic_part)
    docs = [(i, text, "a", "b", "c", "d") for i, (text, _) in enumerate(rows)]
    docs += [(900, None, "a", "b", "c", "d"), (901, "", "a", "b", "c", "d"), (None, rows[0][0], "a", "b", "c", "d"), docs[0]]
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows) if i % 3], "doc_id long, toxic int")
    scored = score_toxicity(spark.createDataFrame(docs, DOCS), labels)
    assert scored.columns == ["doc_id", "of_text", "text_key", "balance", "words", "score", "predicted"]
    found = scored.collect()
    assert len(found) == len(docs) and all(r["of_text"] == "a" and r["text_key"] == "b" for r in found)
    unseen = [(r["predicted"], rows[r["doc_id"]][1]) for r in found if r["doc_id"] is not None and r["doc_id"] < 600 and r["doc_id"] % 3 == 0]
    assert sum(a == b for a, b in unseen) >= 0.95 * len(unseen)
    assert all(r["predicted"] == 0 for r in found if r["doc_id"] in (900, 901))


def test_a_rare_toxic_word_keeps_its_weight_as_the_corpus_grows(spark):
    def weight(others: int) -> float:
        rows = [(f"you x{i} vile y{i}", 1) for i in range(6)] + [(f"a{i} b{i} c{i % 97} d{i % 89}", i % 10 == 0) for i in range(others)]
        weights = fit_models(spark.createDataFrame([(t, int(l)) for t, l in rows], "text string, toxic int"))
        return weights.agg({"weight": "max"}).first()[0]

    assert weight(20_000) >= weight(500) - 0.5
