"""Counts that describe the form of a text, for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ridelake.llm.words import Words, mix, shingle_hashes, split_words

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?:;\"')"


def _flags(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(characters)] = True
    return flags


_SYMBOL, _END = _flags(SYMBOLS), _flags(SENTENCE_ENDS)
_UPPER, _LETTER = _flags(bytes(range(65, 91))), _flags(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_DIGIT = _flags(bytes(range(48, 58)))


class Sums:
    """Sums of a flag per byte over any ranges."""

    def __init__(self, flags: np.ndarray) -> None:
        self.upto = np.concatenate(([0], np.cumsum(flags)))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.upto[ends] - self.upto[starts]


@dataclass
class Lines:
    """The lines of the texts: ``[start, end)`` in the buffer without the line feed, and the text of each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    words: np.ndarray
    repeated: np.ndarray  # equal to an earlier line of its text, with a word
    first_line: np.ndarray


def split_lines(words: Words) -> Lines:
    """Cut each text at line feeds; a text has one line more than line feeds."""
    feeds = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate((words.offsets[:-1], feeds + 1)), kind="stable")
    text = np.repeat(np.arange(words.texts), np.diff(np.searchsorted(feeds, words.offsets)) + 1)
    first_line = np.searchsorted(text, np.arange(words.texts + 1))
    ends = np.append(starts[1:] - 1, len(words.data))
    ends[first_line[1:] - 1] = words.offsets[1:]
    held = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
    whole = Words(words.data, words.offsets, starts, ends, words.first_word, words.sums)
    keys = mix(whole.hashes() + mix(text.astype(np.uint64)) + (ends - starts).astype(np.uint64))
    repeated = np.ones(len(starts), dtype=bool)
    repeated[np.unique(keys, return_index=True)[1]] = False
    return Lines(starts, ends, text, held, repeated & (held > 0), first_line)


def words_in_repeated_windows(words: Words, width: int = 3) -> np.ndarray:
    """Per text, the words that lie in ``width``-word windows found more than once in it."""
    text = words.word_text()
    windows = shingle_hashes(words.hashes(), width)
    inside = text[: len(windows)] == text[width - 1 :] if len(windows) else np.zeros(0, dtype=bool)
    at = np.flatnonzero(inside)
    _, inverse, counts = np.unique(windows[at] + mix(text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    at = at[counts[inverse] > 1]
    covered = np.zeros(len(text), dtype=bool)
    for k in range(width):
        covered[at + k] = True
    return np.bincount(text[covered], minlength=words.texts)


@dataclass
class Form:
    """What is counted in each text of a block."""

    words: Words
    lines: Lines
    counts: dict[str, np.ndarray]


def describe(data: np.ndarray, offsets: np.ndarray) -> Form:
    """Count words, characters, symbols and repetitions in each text of a block."""
    words = split_words(data, offsets, lower=False)
    lines = split_lines(words)
    start, end = offsets[:-1], offsets[1:]
    character = (data & 0xC0) != 0x80  # the first byte of each character
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    hashes = words.hashes()
    text = words.word_text()
    per_text = lambda flags: np.bincount(text[flags], minlength=words.texts)
    _, once = np.unique(hashes + mix(text.astype(np.uint64)), return_index=True)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])) + 1 if len(text) else np.zeros(0, int)
    counts = {
        "n_words": np.diff(words.first_word),
        "word_chars": Sums(character & in_word).between(start, end),
        "n_symbols": Sums(_SYMBOL[data]).between(start, end),
        "n_dup_lines": np.bincount(lines.text[lines.repeated], minlength=words.texts),
        "n_repeat_words": words_in_repeated_windows(words),
        "n_chars": Sums(character).between(start, end),
        "n_letters": Sums(_LETTER[data] & character).between(start, end),
        "n_upper": Sums(_UPPER[data]).between(start, end),
        "n_digits": Sums(_DIGIT[data]).between(start, end),
        "n_exclaims": Sums(data == ord("!")).between(start, end),
        "n_bars": Sums(data == ord("|")).between(start, end),
        "n_ends": per_text(_END[data[words.ends - 1]]) if len(text) else np.zeros(words.texts, int),
        "n_lines": np.diff(lines.first_line),
        "n_distinct": per_text(once),
        "n_stutters": per_text(same),
    }
    return Form(words, lines, counts)


def line_features(form: Form) -> np.ndarray:
    """One row of 0/1 features per line; ``LINE_FEATURES`` names them."""
    data, lines = form.words.data, form.lines
    size = np.maximum(lines.ends - lines.starts, 1)
    share = lambda flags: Sums(flags).between(lines.starts, lines.ends) / size
    last = form.words.ends[np.maximum(np.searchsorted(form.words.starts, lines.ends) - 1, 0)] - 1 if len(form.words.ends) else 0 * size
    ended = _END[data[last]] & (lines.words > 0) if len(data) else np.zeros(len(size), dtype=bool)
    symbols = share(_SYMBOL[data])
    return np.column_stack([
        np.ones(len(size)), lines.words == 0, lines.words <= 3, lines.words >= 12, ended, symbols > 0.03, symbols > 0.12,
        share(_UPPER[data]) > 0.3, share(_DIGIT[data]) > 0.2, lines.repeated,
    ]).astype(np.float64)


LINE_FEATURES = ("any", "blank", "short", "long", "ended", "symbols", "many_symbols", "capitals", "digits", "repeated")
