"""Vector codes against plain k-means with full search on made-up vectors."""

from __future__ import annotations

import math

import numpy as np

from ridelake.llm.vector_codes import Codebook, corpus_vector_codes, decode, encode_vectors, fingerprint, learn_codebooks

SCHEMA = "vec_id long, embedding array<double>, label int, code string, error string, vector string"


def _plain(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry, in Python's whole numbers."""
    kept = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(rows)}
    size = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in list(kept)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_full_search(spark):
    draw = np.random.default_rng(4)
    for scale in (1.0, 2.0**40):  # the second needs whole numbers beyond 64 bits
        rows = [(i, (draw.integers(-3, 4, 16) / 8 * scale).tolist()) for i in range(150)]  # few values, so many ties
        odd = [(900, None), (901, [1.0, None] * 8), (902, [math.nan] * 16), (903, [math.inf] * 16), (904, [])]
        data = [(i, v, i % 3, "c", "e", "v") for i, v in rows + odd]
        vectors = spark.createDataFrame(data, SCHEMA).repartition(3)
        books = learn_codebooks(vectors)
        coded = encode_vectors(vectors, books)
        assert coded.columns == ["vec_id", "label", "vector", "code", "error"]
        expected, expected_books = _plain(rows)
        assert [b.entries.tolist() for b in books] == expected_books
        found = {r.vec_id: (r.code, r.error) for r in coded.collect()}
        assert found == {i: (c, e if e < 2**63 else None) for i, (c, e) in expected.items()}


def test_search_equals_full_search():
    draw = np.random.default_rng(9)
    book = Codebook(draw.integers(-20, 20, (70, 3)))
    queries = draw.integers(-25, 25, (2000, 3))
    distances = ((queries[:, None] - book.entries[None]) ** 2).sum(axis=2)
    best, distance = book.nearest(queries)
    assert best.tolist() == distances.argmin(axis=1).tolist() and distance.tolist() == distances.min(axis=1).tolist()


def test_few_repeated_and_missing_vectors(spark):
    rows = [(5, [1.0, 2.0, 3.0], None, "", "", "")] * 3 + [(None, [1.0, 2.0, 4.0], 1, "", "", ""), (6, [1.0], 1, "", "", "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    books = learn_codebooks(vectors, parts=2)  # three components cannot be cut evenly
    coded = encode_vectors(vectors, books).collect()
    assert [r.error for r in coded if r.vec_id != 6] == [0] * 4
    assert [(r.code, r.error) for r in coded if r.vec_id == 6] == [(None, None)]
    assert decode(next(r.code for r in coded if r.vec_id is None), books).tolist() == [1.0, 2.0, 4.0]
    assert learn_codebooks(vectors.limit(0)) == [] and encode_vectors(vectors, []).count() == 0


def test_whole_table(spark, tmp_path):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=16).tolist(), None if i % 4 == 0 else i % 4) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = [(i, np.array(v, dtype=np.float32).astype(float).tolist()) for i, v, _ in rows]
    expected, _ = _plain(stored)
    labels = {i: label for i, _, label in rows}
    found = corpus_vector_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == {i: ("".join(f"{c:02x}" for c in code), e) for i, (code, e) in expected.items()}
    for r in found:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r.vec_id])
    assert {r.codebooks_sha256 for r in found} == {fingerprint(learn_codebooks(spark.read.parquet(f"{tmp_path}/embeddings.parquet")))}
