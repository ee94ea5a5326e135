"""The main text of web pages: flat blocks of text, told apart by a decision tree.

A page becomes a list of text blocks between block-level tags.  A tree, trained on the
small table below, sees for each block its number of words and the share of them in
links, the same of the blocks before and after, and whether the block lies in a part of
the page that is marked as the article or as something else.  Marks of a wrapper around
the whole article, such as a form or ``<div class="no-sidebar">``, do not count.
"""

from __future__ import annotations

import collections
import dataclasses
import functools
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.storage import other_fields
from ridelake.sources.tables import read_table

# A comment, a tag with its attributes, a declaration, or a tag that the page ends in.  Quotes delimit only the
# values of attributes, and no part is read twice, so the time is in proportion to the page.
TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+)>"""
    r"""|[!?/][^>]*+>|[a-zA-Z!?/].*\Z)""",
    re.S,
)
SKIPPED = frozenset("script style noscript template textarea select svg title iframe".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article aside body dialog div footer form header main menu nav ol section table ul".split())
OTHER_PARTS = frozenset("aside dialog footer form header menu nav".split())
NAMING = re.compile(r"""(?<![^\s"'/])(?:class|id|role|aria-label)\s*+=\s*+("[^"]*"|'[^']*'|[^\s>]*)""", re.I)
OTHER_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer"
    r"|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social"
    r"|sponsor\w*|subscri\w*|widget)(?![a-z])",
    re.I,
)

# Made-up blocks for training.  Columns: words, share of words in links, both for the block before and the
# block after, marked as article, marked as another part; then 1 for main text.
LABELLED_BLOCKS = np.array([
    # marked as the article
    [6, 0.0, 0, 0.0, 40, 0.0, 1, 0, 1], [40, 0.0, 6, 0.0, 55, 0.1, 1, 0, 1], [1, 0.0, 60, 0.0, 30, 0.0, 1, 0, 1],
    [3, 1.0, 40, 0.0, 25, 0.0, 1, 0, 1], [120, 0.1, 1, 0.0, 3, 1.0, 1, 0, 1], [2, 0.0, 3, 0.0, 0, 0.0, 1, 0, 1],
    [2, 0.0, 60, 0.0, 2, 1.0, 1, 0, 1], [6, 0.0, 35, 0.0, 3, 1.0, 1, 0, 1], [4, 0.0, 3, 1.0, 5, 0.9, 1, 0, 1],
    # marked as another part
    [1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0], [1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0], [12, 0.0, 1, 1.0, 7, 0.0, 0, 1, 0],
    [45, 0.0, 9, 0.0, 30, 0.1, 0, 1, 0], [8, 0.3, 70, 0.0, 0, 0.0, 0, 1, 0], [90, 0.0, 40, 0.0, 60, 0.0, 0, 1, 0],
    [30, 0.0, 80, 0.0, 30, 0.0, 0, 1, 0], [60, 0.0, 45, 0.0, 50, 0.0, 0, 1, 0], [9, 0.0, 50, 0.0, 45, 0.0, 0, 1, 0],
    [35, 0.1, 30, 0.0, 0, 0.0, 0, 1, 0], [110, 0.0, 6, 0.0, 70, 0.0, 0, 1, 0], [28, 0.0, 0, 0.0, 65, 0.0, 0, 1, 0],
    # whole sentences and long paragraphs without a mark, whatever is beside them
    [35, 0.0, 8, 0.0, 50, 0.0, 0, 0, 1], [60, 0.1, 35, 0.0, 20, 0.0, 0, 0, 1], [15, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1],
    [45, 0.0, 30, 0.0, 2, 1.0, 0, 0, 1], [90, 0.0, 2, 1.0, 3, 1.0, 0, 0, 1], [32, 0.1, 4, 1.0, 6, 0.9, 0, 0, 1],
    [60, 0.0, 5, 1.0, 8, 0.5, 0, 0, 1], [14, 0.0, 2, 1.0, 2, 1.0, 0, 0, 1], [70, 0.2, 0, 0.0, 3, 1.0, 0, 0, 1],
    # short ones and headings beside long text
    [18, 0.0, 45, 0.0, 38, 0.1, 0, 0, 1], [7, 0.0, 2, 1.0, 48, 0.0, 0, 0, 1], [5, 0.0, 33, 0.0, 41, 0.0, 0, 0, 1],
    [12, 0.0, 40, 0.0, 4, 1.0, 0, 0, 1], [16, 0.0, 3, 1.0, 35, 0.0, 0, 0, 1], [16, 0.0, 50, 0.0, 0, 0.0, 0, 0, 1],
    [3, 0.0, 0, 0.0, 60, 0.0, 0, 0, 1], [10, 0.0, 38, 0.0, 12, 0.0, 0, 0, 1], [4, 0.0, 2, 1.0, 36, 0.0, 0, 0, 1],
    [8, 0.0, 60, 0.0, 2, 1.0, 0, 0, 1], [9, 0.0, 90, 0.0, 0, 0.0, 0, 0, 1], [11, 0.0, 55, 0.0, 3, 1.0, 0, 0, 1],
    # links, whatever is beside them
    [2, 1.0, 3, 1.0, 2, 1.0, 0, 0, 0], [4, 0.8, 2, 1.0, 5, 0.9, 0, 0, 0], [14, 0.9, 6, 1.0, 9, 1.0, 0, 0, 0],
    [30, 0.8, 12, 0.9, 4, 1.0, 0, 0, 0], [1, 1.0, 1, 1.0, 40, 0.0, 0, 0, 0], [3, 1.0, 2, 1.0, 0, 0.0, 0, 0, 0],
    [9, 0.9, 50, 0.0, 12, 0.0, 0, 0, 0], [60, 0.7, 40, 0.0, 45, 0.0, 0, 0, 0], [40, 0.9, 45, 0.0, 3, 1.0, 0, 0, 0],
    [5, 0.7, 36, 0.0, 50, 0.0, 0, 0, 0], [12, 1.0, 60, 0.0, 2, 1.0, 0, 0, 0], [2, 1.0, 3, 1.0, 55, 0.0, 0, 0, 0],
    # notices and labels away from long text, and titles of lists of links
    [3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0], [5, 0.0, 4, 0.0, 3, 0.5, 0, 0, 0], [4, 0.0, 3, 1.0, 5, 0.9, 0, 0, 0],
    [12, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0], [12, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0], [11, 0.1, 2, 1.0, 0, 0.0, 0, 0, 0],
    [10, 0.0, 4, 0.8, 3, 1.0, 0, 0, 0], [9, 0.0, 0, 0.0, 4, 0.9, 0, 0, 0], [11, 0.0, 5, 0.0, 6, 0.0, 0, 0, 0],
    [2, 0.0, 60, 0.0, 2, 1.0, 0, 0, 0], [6, 0.0, 35, 0.0, 3, 1.0, 0, 0, 0], [3, 0.0, 48, 0.0, 4, 0.9, 0, 0, 0],
])


def train_tree(rows: np.ndarray) -> tuple | float:
    """Split labelled rows by the best test ``(column, limit, below, above)`` until each part has one label."""
    labels = rows[:, -1]
    if len(np.unique(labels)) == 1:
        return float(labels[0])
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean())
    tests = []
    for column in range(rows.shape[1] - 1):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            tests.append((impurity(labels[low]) + impurity(labels[~low]), -column, limit))
    if not tests:
        return float(labels.mean())
    _, column, limit = min(tests)
    low = rows[:, -column] <= limit
    return -column, float(limit), train_tree(rows[low]), train_tree(rows[~low])


@functools.cache
def trained_tree() -> tuple | float:
    return train_tree(LABELLED_BLOCKS)


@functools.cache
def _end_of(name: str) -> re.Pattern:
    return re.compile(rf"</{name}(?=[\s/>])[^>]*>|\Z", re.I)


@dataclasses.dataclass
class Part:
    """An element that can hold blocks, with the words outside links in it and in the parts inside it."""

    name: str
    outer: int
    named_other: bool = False
    words: int = 0


def _marks(parts: list[Part], wrappers: frozenset[int] = frozenset()) -> list[tuple[bool, bool]]:
    """Per part: whether it belongs to the article, and whether to another part of the page."""
    marks = [(False, False)]
    for i, part in enumerate(parts[1:], 1):
        article, other = marks[part.outer]
        own_header = part.name == "header" and article
        if i not in wrappers:
            other = other or part.name in OTHER_PARTS and not own_header or part.named_other
        marks.append(((article or part.name in ("article", "main")) and not other, other))
    return marks


def _wrappers(parts: list[Part], hearts: list[int], own_words: list[int]) -> frozenset[int]:
    """Forms and named parts that wrap the page's article, whose marks therefore say nothing.

    ``hearts`` are article elements and parts with a main headline.  The largest counts, if it is
    not itself marked and the part around it has more words than all unmarked text.
    """
    hearts = [i for i in hearts if not (parts[i].name in ("article", "main") and parts[i].named_other)]
    if not hearts:
        return frozenset()
    plain = sum(words for words, (_, other) in zip(own_words, _marks(parts)) if not other)
    around, found = max(hearts, key=lambda i: parts[i].words), []
    while around:
        part = parts[around]
        if part.name in OTHER_PARTS and part.name != "form":
            return frozenset()
        if (part.name == "form" or part.named_other) and part.words > plain:
            found.append(around)
        around = part.outer
    return frozenset(found)


def text_blocks_of(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """The blocks of a page: ``(text, words, share of words in links, in the article, in another part)``."""
    blocks, pieces, linked = [], [], 0
    parts, open_parts = [Part("", 0)], [0]
    articles, headlines = [], []
    in_link, open_names = False, collections.Counter()

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(pieces)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked / len(words), 1.0), open_parts[-1]))
            parts[open_parts[-1]].words += max(len(words) - linked, 0)
        pieces.clear()
        linked = 0

    at = 0
    while tag := TAG.search(page, at):
        if tag.start() > at:
            pieces.append(page[at : tag.start()])
            linked += in_link * len(pieces[-1].split())
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in SKIPPED:
            if not tag[1] and not (name == "svg" and tag[3].endswith("/")):
                at = _end_of(name).search(page, at).end()
            continue
        if name == "a":
            in_link = not tag[1]
        elif name == "br":
            pieces.append(" ")
        if name in INLINE:
            continue
        close()
        if name == "h1" and not tag[1]:
            headlines.append(open_parts[-1])
        if name not in CONTAINERS or tag[3].endswith("/"):
            continue
        if tag[1]:
            if open_names[name]:
                while parts[open_parts[-1]].name != name:
                    open_names[parts[open_parts.pop()].name] -= 1
                open_names[parts[open_parts.pop()].name] -= 1
            continue
        named = name != "body" and any(OTHER_NAMES.search(value[1]) for value in NAMING.finditer(tag[3]))
        parts.append(Part(name, open_parts[-1], named))
        open_parts.append(len(parts) - 1)
        open_names[name] += 1
        if name in ("article", "main"):
            articles.append(open_parts[-1])
    pieces.append(page[at:])
    close()
    own_words = [part.words for part in parts]
    for part in reversed(parts[1:]):
        parts[part.outer].words += part.words
    marks = _marks(parts, _wrappers(parts, articles + headlines, own_words))
    return [(*block[:3], *marks[block[3]]) for block in blocks]


def main_text(page: str) -> str:
    """The main text of an HTML page, one line per block."""
    blocks = text_blocks_of(page)
    nothing = ("", 0, 0.0, False, False)
    kept = []
    for before, block, after in zip([nothing, *blocks], blocks, [*blocks[1:], nothing]):
        row, node = (*block[1:3], *before[1:3], *after[1:3], *block[3:]), trained_tree()
        while isinstance(node, tuple):
            column, limit, below, above = node
            node = below if row[column] <= limit else above
        if node >= 0.5:
            kept.append(block[0])
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column("html")]
        rest = batch.drop_columns(["html"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=[*rest.schema.names, "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` of ``pages`` by ``text``, the page's main text, and ``n_chars``, its length in characters.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line feeds.  A null or empty page, or one without main text, has
    an empty text.  Other columns are returned unchanged, one row per row.
    """
    pages = pages.drop("text", "n_chars")
    fields = other_fields(pages, "html")
    return pages.mapInArrow(_extract, ", ".join([*fields, "text string", "n_chars long"]))


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
