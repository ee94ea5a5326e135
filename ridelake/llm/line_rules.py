"""Keep documents that are mostly content: a conditional random field reads them line by line.

Each line is content or boilerplate.  The field weighs how a line looks and which label
the line before it has, so a short line amid prose stays content and the same line in a
menu does not.  Viterbi decoding finds the best labels of the whole sequence, and the
share of words in content lines decides whether the document stays.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.statistics import describe, line_features
from ridelake.llm.words import text_blocks, text_buffer
from ridelake.llm.storage import other_fields
from ridelake.sources.tables import read_table

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LEAST_CONTENT = 0.5
LEAST_WORDS = 50

# Made-up pages for training: each line with its label, C for content and B for boilerplate.
LABELLED_PAGES = (
    """C|The river had risen again in the night, and the lower fields lay under a sheet of brown water.
C|Nobody spoke.
C|Later the farmer walked along the dyke with a lamp, counting the posts that were still to be seen above the flood.
C|By noon the sun was out, and children came down from the village to sail their boats between the hedges.""",
    """B|Home | News | Sport | Weather | Contact | About us | Log in
B|Share *** Print *** Save ***
C|A new bridge will link both banks of the harbour by next autumn, the town council said on Monday evening.
C|It will carry a cycle path, a tram line and two lanes for cars.
B|Terms & conditions | Privacy | Help
B|Terms & conditions | Privacy | Help""",
    """B|BUY NOW!! BEST PRICES!! FREE DELIVERY!! ORDER TODAY!! LIMITED OFFER!!
B|BUY NOW!! BEST PRICES!! FREE DELIVERY!! ORDER TODAY!! LIMITED OFFER!!
B|$$$ SAVE 50% $$$ SAVE 50% $$$""",
    """C|Stir the flour into the butter until the mixture no longer sticks to the bowl, then add the milk in three parts.
C|Season well.
C|
C|Bake for forty minutes.
C|The crust should be golden and sound hollow when you tap it with a spoon, as a good loaf of bread does.
B|Recipes | Videos | Shop | Newsletter""",
    """B|10 20 30 | 11 21 31 | 12 22 32 | 13 23 33
B|14 24 34 | 15 25 35 | 16 26 36 | 17 27 37
B|Total % | 40 | 50 | 60""",
    """B|one&&& two%%% three### four*** five$$$ six&&& seven%%% eight### nine*** ten$$$ eleven&&& twelve%%%
B|more### of*** the$$$ same&&& noise%%% in### every*** word$$$ of&&& the%%% line### until*** it$$$ ends&&&
C|After the noise there is a plain sentence again, which anyone can read from its beginning to its end.""",
    """C|Chapter two
C|When they reached the pass the guide turned round and pointed at the clouds that were piling up in the west.
C|"We should hurry," she said.
C|They did, and the first drops fell as they closed the door of the hut behind them.
C|The end.""",
)


def _features_of(lines: list[str]) -> np.ndarray:
    data, offsets = text_buffer(pa.array(["\n".join(lines)]))
    return line_features(describe(data, offsets))


@functools.cache
def trained_field(steps: int = 400, rate: float = 0.1, ridge: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field to ``LABELLED_PAGES`` by gradient ascent on the likelihood of whole label sequences.

    Returns the weight of each feature for content against boilerplate and the weight of
    each pair of neighbouring labels.
    """
    pages = [[line.split("|", 1) for line in page.split("\n")] for page in LABELLED_PAGES]
    pages = [(_features_of([text for _, text in page]), np.array([label == "C" for label, _ in page], int)) for page in pages]
    weights, moves = np.zeros(pages[0][0].shape[1]), np.zeros((2, 2))
    for _ in range(steps):
        toward, toward_moves = -ridge * weights, -ridge * moves
        for x, y in pages:
            score = np.column_stack((np.zeros(len(x)), x @ weights))
            ahead, behind = score.copy(), np.zeros_like(score)
            for i in range(1, len(x)):
                ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + moves, axis=0)
                behind[-i - 1] = np.logaddexp.reduce(moves + score[-i] + behind[-i], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            toward = toward + x.T @ (y - np.exp(ahead + behind - total)[:, 1])
            for i in range(1, len(x)):
                toward_moves = toward_moves - np.exp(ahead[i - 1][:, None] + moves + score[i] + behind[i] - total)
                toward_moves[y[i - 1], y[i]] += 1
        weights, moves = weights + rate * toward, moves + rate * toward_moves
    return weights, moves


def content_lines(scores: np.ndarray, first_line: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Viterbi decoding: the likeliest label (true for content) of each line, text by text."""
    (bb, bc), (cb, cc) = moves.tolist()
    labels = np.zeros(len(scores), dtype=bool)
    values, bounds = scores.tolist(), first_line.tolist()
    for start, end in zip(bounds, bounds[1:]):
        if end == start:
            continue
        boiler, content = 0.0, values[start]
        back = []
        for value in values[start + 1 : end]:
            from_b, from_c = content + cb > boiler + bb, content + cc >= boiler + bc
            back.append((from_b, from_c))
            boiler, content = (
                content + cb if from_b else boiler + bb,
                (content + cc if from_c else boiler + bc) + value,
            )
        label = content >= boiler
        labels[end - 1] = label
        for at in range(end - 2, start - 1, -1):
            label = back[at - start][label]
            labels[at] = label
    return labels


def _rule_batches(weights: np.ndarray, moves: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.drop_columns(["text"])
        for first, last, data, offsets in text_blocks(batch.column("text")):
            form = describe(data, offsets)
            lines, counts = form.lines, form.counts
            content = content_lines(line_features(form) @ weights, lines.first_line, moves)
            words = np.bincount(lines.text, weights=lines.words * content, minlength=form.words.texts)
            share = words / np.maximum(counts["n_words"], 1)
            failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
            yield pa.RecordBatch.from_arrays(
                [*(c[first:last] for c in rest.columns), *(pa.array(counts[c].astype(np.int64)) for c in BASE_COUNTS),
                 pa.array(share), pa.array(failed), pa.array(~failed & (share >= LEAST_CONTENT))],
                names=[*rest.schema.names, *BASE_COUNTS, "content_share", "base_failed", "kept"],
            )


def apply_line_rules(docs: DataFrame) -> DataFrame:
    """Replace ``text`` of ``docs`` by its counts, ``content_share``, ``base_failed`` and ``kept``.

    ``n_words`` to ``n_repeat_words`` count words (cut at ASCII white space), the
    characters in them, symbols, repeated lines and words in repeated three-word windows.
    A document fails the base rules with fewer than 50 words or more than half of them in
    such windows; otherwise it is kept if at least half of its words are in content lines.
    A null text counts as an empty one and fails.  Other columns are returned unchanged,
    one row per row.
    """
    weights, moves = trained_field()
    docs = docs.drop(*BASE_COUNTS, "content_share", "base_failed", "kept")
    fields = other_fields(docs, "text")
    fields += [f"{c} long" for c in BASE_COUNTS] + ["content_share double", "base_failed boolean", "kept boolean"]
    return docs.mapInArrow(lambda batches: _rule_batches(weights, moves, batches), ", ".join(fields))


def corpus_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and verdict for every document of the ``documents`` table."""
    return apply_line_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
