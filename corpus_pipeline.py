"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mask and pack its documents.

``STAGES`` lists the steps in order.  Each takes the documents that the one before it kept
and returns documents with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import find_benchmark_passages
from ridelake.llm.ngram_join import near_duplicate_groups
from ridelake.llm.packing import packing_report
from ridelake.llm.personal_data import mask_personal_data
from ridelake.llm.storage import stored
from ridelake.llm.toxicity import score_toxicity
from ridelake.operators.joins import join_bounded
from ridelake.sources.tables import read_table


def _short_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a thousand rows at a time, since rows of whole documents are large.

    The setting stays on the session, as the stages run only when their result is used.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _free_driver_memory(spark: SparkSession) -> None:
    """Let the driver drop what finished jobs left behind: their plans and broadcast tables.

    Python keeps plans alive in the driver's JVM until it collects its own garbage.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose text is scored as toxic; models are trained on the ``labels`` table."""
    _short_batches(spark)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    scored = score_toxicity(keyed, read_table(spark, tables_dir, "labels"))
    rejected = stored(scored.where("predicted = 1").select("text_key").distinct(), "toxic-texts")
    del scored
    _free_driver_memory(spark)
    return join_bounded(docs, rejected, F.xxhash64(docs["text"]) == rejected["text_key"], "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Groups are of texts, so rows that repeat an id are told apart by their text; a
    repeated row is kept once.  A row without an id stays only where no other document
    can stand for its group.  Blank texts are in no group.
    """
    _short_batches(spark)
    text_key = F.xxhash64("text").alias("text_key")
    groups = stored(
        near_duplicate_groups(docs.select(F.xxhash64("text").alias("doc_id"), "text")).where("n_shingles > 0")
        .select(F.col("doc_id").alias("text_key"), F.col("component_id").alias("group_id")).distinct(),
        "duplicate-groups",
    )
    _free_driver_memory(spark)
    rows = docs.select("doc_id", text_key).groupBy("doc_id", "text_key").count()
    rows = stored(join_bounded(rows, groups, "text_key", "left"), "grouped-rows")
    first = rows.where("group_id IS NOT NULL").groupBy("group_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("first"), F.count("*").alias("members")
    )
    others = join_bounded(rows, stored(first.where("members > 1"), "first-of-groups"), "group_id")
    dropped = stored(
        others.where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))).select("doc_id", "text_key"),
        "near-duplicates",
    )

    def among(some: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(some["doc_id"]) & (F.xxhash64(docs["text"]) == some["text_key"])

    kept = join_bounded(docs, dropped, among(dropped), "left_anti")
    repeated = stored(
        rows.where("count > 1 AND (doc_id IS NOT NULL OR group_id IS NOT NULL)").select("doc_id", "text_key"), "repeated-rows"
    )
    if repeated.isEmpty():
        return kept
    again = join_bounded(kept, repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return join_bounded(kept, repeated, among(repeated), "left_anti").unionByName(again)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose text holds a passage of an item of the ``benchmark`` table."""
    _short_batches(spark)
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_benchmark_passages(keyed, read_table(spark, tables_dir, "benchmark"))
    leaks = stored(found.select(F.col("doc_id").alias("text_key")).distinct(), "leaks")
    return join_bounded(docs, leaks, F.xxhash64(docs["text"]) == leaks["text_key"], "left_anti")


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and count characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training windows."""
    _short_batches(spark)
    return packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing the result of each for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
