"""Link documents whose five-word shingles overlap, and name the group each belongs to.

1. Documents with the same set of shingles become one *text*; from here on a family of
   exact copies costs one row.
2. Every text gets 34 keys of three min-hashes each.  Two texts at a similarity of 0.75
   share none of them with a probability of 1e-8, and less the more alike they are.
   Texts that are connected through shared keys form a cluster, so every link lies
   within a cluster.
3. The shingle sets of a cluster meet in one task, which finds the linked texts with a
   signature tree (``signature_tree``).  Clusters above ``chunk_texts`` texts are dealt
   out over several tasks: each chunk is joined together with the cluster's first text,
   and only texts that are not connected to it then meet the other chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.signature_tree import similar_groups
from ridelake.llm.storage import stored
from ridelake.llm.words import mix, shingle_sets, split_words, text_blocks
from ridelake.operators.graph import connected_components
from ridelake.operators.joins import join_bounded
from ridelake.sources.tables import read_table

BANDS, ROWS = 34, 3
_FACTORS, _MASKS = (
    np.random.default_rng(seed).integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1) for seed in (7, 8)
)


def _text_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number per set of shingles; -1 for an empty set."""
    sizes = np.array([len(s) for s in sets], dtype=np.uint64)
    sums = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
    return np.where(sizes > 0, (mix(sums + sizes) >> np.uint64(1)).astype(np.int64), -1)


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS`` keys for each non-empty set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    flat = (np.concatenate(sets) >> np.uint64(16)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat((flat ^ m) * f, starts) for f, m in zip(_FACTORS, _MASKS)], axis=1)
    least = least.reshape(len(sets), BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys + (least[:, :, row] << np.uint64(8)))
    return keys.astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column("text")):
            sets = shingle_sets(split_words(data, offsets))
            full = [s for s in sets if len(s)]
            bounds = np.cumsum([0] + [BANDS * bool(len(s)) for s in sets]).astype(np.int32)
            keys = _band_keys(full).ravel() if full else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[first:last],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(_text_ids(sets)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys)),
                ],
                names=["doc_id", "n_shingles", "text_id", "keys"],
            )


def _collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text")):
            sets = shingle_sets(split_words(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_text_ids(sets)), pa.array([s.tobytes() for s in sets], pa.large_binary())],
                names=["text_id", "shingles"],
            )


def _link_blocks(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each text's group within its block; rows arrive sorted by block."""

    def linked(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        order = np.argsort(np.array(ids, dtype=np.int64), kind="stable")
        ids = np.array(ids, dtype=np.int64)[order]
        groups = similar_groups([sets[i] for i in order], percent)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[groups])], names=["text_id", "group_id"])

    block, ids, sets = None, [], []
    for batch in batches:
        for key, text_id, shingles in zip(*(batch.column(c).to_pylist() for c in ("block", "text_id", "shingles"))):
            if key != block and ids:
                yield linked(ids, sets)
                ids, sets = [], []
            block = key
            ids.append(text_id)
            sets.append(np.frombuffer(shingles, dtype=np.uint64))
    if ids:
        yield linked(ids, sets)


def _linked_in_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Join the texts of each ``block`` of ``(block, text_id, shingles)``; returns ``(text_id, group_id)``."""
    return (
        rows.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(lambda batches: _link_blocks(percent, batches), "text_id long, group_id long")
    )


def near_duplicate_groups(docs: DataFrame, percent: int = 75, chunk_texts: int = 20_000) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, one row per row of ``docs (doc_id, text)``.

    Two documents link when their distinct shingles share at least ``percent`` (75 or
    more) of their union; ``component_id`` is the smallest ``doc_id`` reachable over
    links.  Words are cut at ASCII white space with A-Z in lower case; a text of fewer
    than five words is one shingle.  A null or blank text has no shingles and keeps its own
    id.  Rows may repeat: each gets the same answer.  A row without an id is linked like
    any other and takes its group's id, null if the group has none.  Further columns of
    ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    described = stored(
        docs.mapInArrow(_describe, "doc_id long, n_shingles long, text_id long, keys array<long>"), "shingle-keys"
    )
    texts = described.where("text_id >= 0").groupBy("text_id").agg(F.min("doc_id").alias("first_doc"))
    by_key = (
        described.where("text_id >= 0")
        .select("text_id", F.explode("keys").alias("key"))
    )
    hubs = by_key.groupBy("key").agg(F.min("text_id").alias("hub"), F.max("text_id").alias("last")).where("hub < last")
    edges = (
        by_key.join(hubs, "key")
        .where("text_id != hub")
        .select(F.col("text_id").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )
    clusters = stored(
        connected_components(edges).select(F.col("node").alias("text_id"), F.col("component").alias("cluster")),
        "candidate-clusters",
    )
    groups = _groups_of_clusters(docs, texts, clusters, percent, chunk_texts)
    named = (
        texts.join(groups, "text_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "text_id"))
    )
    names = named.groupBy("group_id").agg(F.min("first_doc").alias("component_id"))
    named = named.join(names, "group_id").select("text_id", "component_id")
    return described.join(named, "text_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("text_id") < 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def _groups_of_clusters(docs: DataFrame, texts: DataFrame, clusters: DataFrame, percent: int, chunk_texts: int) -> DataFrame:
    """Exact groups ``(text_id, group_id)`` of the clustered texts."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / chunk_texts).alias("chunks"))
    large = stored(sizes.where("chunks > 1"), "large-clusters")
    # One document stands for each text, which keeps families of copies small; texts without any id are read from all
    # rows that lack one.  What else these rows hold is left out by the join with the clusters.
    chosen = clusters.join(texts, "text_id").select(F.col("first_doc").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    known = join_bounded(docs, chosen, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))
    sets = join_bounded(known.mapInArrow(_collect_sets, "text_id long, shingles binary"), clusters, "text_id")
    if large.isEmpty():
        blocks = sets.select(F.col("cluster").alias("block"), "text_id", "shingles").dropDuplicates(["block", "text_id"])
        return stored(_linked_in_blocks(blocks, percent), "linked-texts")

    def chunk(n: str) -> F.Column:
        return F.pmod(F.xxhash64("text_id"), F.col(n))

    sets = stored(
        sets.dropDuplicates(["text_id"]).join(F.broadcast(large), "cluster", "left").fillna(1, ["chunks"]), "cluster-sets"
    )
    everywhere = F.sequence(F.lit(0), F.col("chunks") - 1)
    first = sets.withColumn(
        "chunk", F.explode(F.when(F.col("text_id") == F.col("cluster"), everywhere).otherwise(F.array(chunk("chunks"))))
    )
    first = first.select(F.xxhash64("cluster", "chunk").alias("block"), "text_id", "shingles")
    links = stored(_linked_in_blocks(first, percent).distinct(), "linked-in-chunks")
    apart = (
        sets.where("chunks > 1").join(links.groupBy("text_id").agg(F.min("group_id").alias("group_id")), "text_id")
        .where("group_id != cluster")
    )
    slices = apart.groupBy("cluster").agg(F.ceil(F.count("*") / chunk_texts).alias("slices"))
    every_slice = F.sequence(F.lit(0), F.col("slices") - 1)
    columns = ["cluster", "chunk", "slice", "text_id", "shingles"]
    rest = sets.join(slices, "cluster")
    members = rest.withColumn("chunk", chunk("chunks")).withColumn("slice", F.explode(every_slice)).select(columns)
    guests = (
        apart.join(slices, "cluster").withColumn("slice", chunk("slices"))
        .withColumn("chunk", F.explode(everywhere)).select(columns)
    )
    second = members.unionByName(guests).dropDuplicates(["cluster", "chunk", "slice", "text_id"])
    second = second.select(F.xxhash64("cluster", "chunk", "slice").alias("block"), "text_id", "shingles")
    links = links.unionByName(_linked_in_blocks(second, percent))
    return stored(
        connected_components(links.select(F.col("text_id").alias("src"), F.col("group_id").alias("dst")))
        .select(F.col("node").alias("text_id"), F.col("component").alias("group_id")),
        "linked-texts",
    )


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
