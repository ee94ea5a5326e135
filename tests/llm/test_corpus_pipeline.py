"""The whole pipeline on tables with nulls and repeated rows."""

from __future__ import annotations

from corpus_pipeline import STAGES, drop_benchmark_passages, drop_near_duplicates, run


def test_stages_pass_on_documents_and_pack_them(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = docs
    for _, stage in STAGES[:2]:
        kept = stage(spark, kept, odd_dir)
        assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
    pieces = run(spark, odd_dir)
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()


def test_rows_are_dropped_by_their_text(spark, workdir):
    def text(name, edited=""):
        return " ".join([*(f"{name}{i}" for i in range(50)), edited])

    spark.createDataFrame([(1, text("q"))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    rows = [
        (1, text("a")), (2, text("a", "more")), (2, text("b")), (2, text("b")), (None, text("a", "again")), (None, text("c")),
        (None, text("c", "more")), (3, text("q")), (3, text("d")), (None, text("q", "more")), (4, ""), (5, ""), (None, None), (None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = drop_benchmark_passages(spark, docs, workdir)
    assert sorted(map(str, clean.collect())) == sorted(str(r) for r in docs.collect() if "q1 " not in (r.text or ""))
    kept = [(r.doc_id, (r.text or "")[:1]) for r in drop_near_duplicates(spark, clean, workdir).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a"), (2, "b"), (None, "c"), (3, "d"), (4, ""), (5, ""), (None, ""), (None, "")], key=str)
