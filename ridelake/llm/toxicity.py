"""Toxicity from class-conditional language models that share their back-off counts.

Each class of labelled documents has two Kneser-Ney models.  One weighs words by how many
different words they follow, the other predicts a word from the one before it.  Both fall
back on the same counts over both classes, so a rare expression says nothing for or against
a text.  The discount is one: a sequence that a class has in a single document leaves all its
weight to the back-off.  The models therefore need no entry for it, and nothing else is left
out, however large the corpus.  Counts are of documents, not of repetitions.

The log-likelihood ratio of a text is a sum of entries for words, for words as context and
for pairs.  They are looked up in tables of bounded size, one after another, whose sums add
up.  A document is judged by this ratio per word and by how much of it comes from words and
pairs that are toxic by themselves, also per word; a logistic curve fitted on labelled
documents that the models have not seen turns the two into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import stored
from ridelake.llm.words import LOWER, Words, mix, split_words, text_blocks
from ridelake.operators.joins import join_bounded
from ridelake.sources.tables import read_table

TABLE_ENTRIES = 8_000_000  # of the models in one broadcast, at twelve bytes each
CALIBRATION_ROWS = 50_000
COUNTED_BYTES = 1 << 20  # texts are counted together in blocks of this size, which saves rows
TOXIC_WEIGHT = 2.0  # from which a word or a pair counts as toxic by itself
EVIDENCE = ["balance", "toxic"]
_ANY = 0xFFFFFFFF  # in place of a word: whatever comes before or after
_START = 0
_PLAIN = LOWER.copy()  # lower case, with ASCII punctuation as white space
_PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word, and of each word with the one before it in its text."""
    word = np.clip(words.hashes() >> np.uint64(32), 1, _ANY - 1)
    before = np.empty_like(word)
    before[1:] = word[:-1]
    first = words.first_word[:-1]
    before[first[first < len(word)]] = _START
    return word, before << np.uint64(32) | word


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of texts: documents of each class that hold a pair of words."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for first, last, data, offsets in text_blocks(batch.column("text"), COUNTED_BYTES):
            words = split_words(_PLAIN[data], offsets, lower=False)
            if not len(words.starts):
                continue
            _, pair = _pairs(words)
            text = words.word_text()
            _, once = np.unique(mix(pair) + mix(text.astype(np.uint64)), return_index=True)
            pair, inverse = np.unique(pair[once], return_inverse=True)
            is_toxic = toxic[first:last][text[once]]
            sums = [np.bincount(inverse, weights=w).astype(np.int64) for w in (is_toxic, 1 - is_toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), *map(pa.array, sums)], names=["pair", "t", "o"])
        pa.default_memory_pool().release_unused()


def fit_models(labelled: DataFrame) -> DataFrame:
    """Fit both models to ``labelled (text, toxic)``, toxic being 1 or 0.

    Returns ``(entry, weight)``: what a word, a context or a pair of words adds to the
    log-likelihood ratio of a text beyond a word that neither class knows.
    """
    pairs = stored(
        labelled.mapInArrow(_count, "pair long, t long, o long").groupBy("pair").agg(F.sum("t").cast("int").alias("t"), F.sum("o").cast("int").alias("o")),
        "word-pairs",
    )
    before, word = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(F.lit(_ANY))
    kinds = [F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in "to"]
    contexts = pairs.groupBy(before.alias("before")).agg(
        F.sum("t").alias("all_t"), F.sum("o").alias("all_o"), *kinds, F.count(F.lit(1)).alias("follow")
    ).withColumns({f"pass_{c}": F.when(F.col(f"all_{c}") > 0, F.col(f"kinds_{c}") / F.col(f"all_{c}")).otherwise(1.0) for c in "to"})
    words = stored(pairs.groupBy(word.alias("word")).agg(*kinds, F.count(F.lit(1)).alias("kinds")), "words")
    all_ = words.agg(*(F.sum(f"kinds_{c}").alias(f"all_{c}") for c in "to"), *(F.count_if(F.col(f"kinds_{c}") > 0).alias(c) for c in "to"), F.sum("kinds").alias("all")).first()
    if not all_["all_t"] or not all_["all_o"]:
        return labelled.sparkSession.createDataFrame([], "entry long, weight float")
    shared = F.col("kinds") / all_["all"]
    words = words.withColumn("shared", shared).withColumns({f"p_{c}": (F.greatest(F.col(f"kinds_{c}") - 1, F.lit(0)) + all_[c] * shared) / all_[f"all_{c}"] for c in "to"})
    unknown = float(np.log(all_["t"] / all_["all_t"]) - np.log(all_["o"] / all_["all_o"]))

    both = (F.greatest(F.col("t") + F.col("o") - 1, F.lit(0)) + F.col("follow") * F.col("shared")) / (F.col("all_t") + F.col("all_o"))

    def gain(c: str) -> Column:
        """How much likelier the class makes a pair than the shared counts that it falls back on."""
        return F.log(1 + F.greatest(F.col(c) - 1, F.lit(0)) / F.greatest(F.col(f"kinds_{c}"), F.lit(1)) / both)

    known = pairs.where("t > 1 OR o > 1").withColumns({"before": before, "word": word}).join(contexts, "before").join(words.select("word", "shared"), "word")
    entries = (
        known.select(F.col("pair").alias("entry"), (gain("t") - gain("o")).alias("weight"))
        .unionByName(contexts.select(F.shiftleft("before", 32).bitwiseOR(F.lit(_ANY)).alias("entry"), F.log(F.col("pass_t") / F.col("pass_o")).alias("weight")))
        .unionByName(words.where("kinds_t > 1 OR kinds_o > 1").select(
            (F.col("word").bitwiseOR(F.lit(-1 << 32))).alias("entry"), (F.log(F.col("p_t") / F.col("p_o")) - unknown).alias("weight")))
    )
    return stored(entries.where("weight != 0").select("entry", F.col("weight").cast("float")), "toxicity-models")


def _weigh(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the entries of one table add to each text: to its log-likelihood ratio, and to what is toxic by itself."""
    entries, weights = shared.value

    def look_up(keys: np.ndarray) -> np.ndarray:
        keys, inverse = np.unique(keys, return_inverse=True)
        place = np.minimum(np.searchsorted(entries, keys), len(entries) - 1)
        return np.where(entries[place] == keys, weights[place], 0)[inverse]

    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column("text")):
            words = split_words(_PLAIN[data], offsets, lower=False)
            start, size = words.first_word[:-1], np.diff(words.first_word)
            found = [np.zeros(len(size))] * 2
            if len(words.starts):
                word, pair = _pairs(words)
                alone, paired = look_up(word | np.uint64(_ANY << 32)), look_up(pair)
                weights_of = alone + paired + look_up(pair | np.uint64(_ANY)), sum(np.maximum(w - TOXIC_WEIGHT, 0) for w in (alone, paired))
                found = [np.where(size > 0, np.add.reduceat(np.append(w, 0), start), 0) for w in weights_of]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key")[first:last], pa.array(size), *(pa.array(f.astype(np.float64)) for f in found)],
                names=["text_key", "words", *EVIDENCE],
            )
        pa.default_memory_pool().release_unused()


def _evidence(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """``(text_key, balance, toxic)`` for each distinct text of ``docs (text_key, text)``; null without words."""
    spark, tables = docs.sparkSession, max(1, -(-entries.count() // TABLE_ENTRIES))
    every = None
    for table in range(tables):
        held = entries.where(F.pmod(F.xxhash64("entry"), F.lit(tables)) == table).toArrow()
        keys, weights = held["entry"].to_numpy().view(np.uint64), held["weight"].to_numpy()
        order = np.argsort(keys)
        keys, weights = (keys[order], weights[order]) if len(keys) else (np.zeros(1, np.uint64), np.zeros(1, np.float32))
        shared = spark.sparkContext.broadcast((keys, weights))
        del held, keys, weights, order
        pa.default_memory_pool().release_unused()
        said = docs.mapInArrow(lambda b, shared=shared: _weigh(shared, b), "text_key long, words long, balance double, toxic double")
        said = stored(said.groupBy("text_key").agg(*(F.first(c).alias(c) for c in said.columns[1:])), "toxicity-evidence")
        shared.destroy()
        every = said if every is None else every.unionByName(said)
    balance, toxic = (F.sum(c) / F.nullif(F.max("words"), F.lit(0)) for c in EVIDENCE)
    return every.groupBy("text_key").agg(balance.alias("balance"), F.log(toxic + 0.001).alias("toxic"))


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method; the last coefficient is the constant."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace ``text`` of ``docs`` by ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (score >= 0.5).

    ``labels (doc_id, toxic)`` marks some documents of ``docs`` with 1 or 0; other rows of
    ``docs`` are only scored.  All other columns of ``docs`` are returned unchanged, one row
    per row, and only the text decides the score.  A text that is null or
    has no words scores 0; null labels and repeated ones are left out.  Without labels of both
    classes every score is 0.
    """
    docs = docs.drop("score", "predicted")
    text = F.coalesce("text", F.lit(""))
    labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most").select("doc_id", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("held"))
    )
    fitted = join_bounded(docs.select("doc_id", "text"), labels.where("NOT held").select("doc_id", "toxic"), "doc_id")
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    evidence = stored(_evidence(texts, fit_models(fitted.select("text", "toxic"))), "text-evidence")
    held = join_bounded(docs.select("doc_id", F.xxhash64(text).alias("text_key")), labels.where("held").select("doc_id", F.col("toxic").alias("label")), "doc_id")
    known = (
        join_bounded(held, evidence, "text_key").select(*EVIDENCE, "label").dropna()
        .orderBy(F.xxhash64(*EVIDENCE), "label").limit(CALIBRATION_ROWS).toPandas()
    )
    score = F.lit(0.0)
    if known.label.nunique() == 2:
        *slopes, constant = map(float, _fit_curve(known[EVIDENCE].to_numpy(), known.label.to_numpy(dtype=float)))
        score = F.coalesce(1 / (1 + F.exp(-sum((F.col(c) * slope for c, slope in zip(EVIDENCE, slopes)), F.lit(constant)))), F.lit(0.0))
    scores = stored(evidence.select(F.col("text_key").alias("of_text"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")), "text-scores")
    return join_bounded(docs, scores, F.xxhash64(text) == scores["of_text"]).drop(scores["of_text"]).drop("text")


def training_fold(doc_id: str = "doc_id") -> F.Column:
    """Whether labels of this document may be learned from; the other fifth is held out to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document of the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(training_fold())
    return score_toxicity(docs, labels).select("doc_id", F.coalesce(~training_fold(), F.lit(False)).alias("held_out"), "score", "predicted")
