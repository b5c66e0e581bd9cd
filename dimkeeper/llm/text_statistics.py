"""Counts over whole texts that quality rules and quality scores are built on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from .text_arrays import SPACE, Texts, mix, texts_of

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW_WORDS = 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
              "n_upper", "n_lower", "n_digits", "n_marks", "n_distinct_words", "n_long_words", "n_stutters")


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_SYMBOL, _UPPER, _DIGIT = _table(SYMBOLS), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789")
_LOWER, _MARK = _table("abcdefghijklmnopqrstuvwxyz"), _table("!?")
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # every UTF-8 byte but continuations starts a character


def _repeated(values: np.ndarray) -> np.ndarray:
    """Flags of the values that occur twice or more."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[at] == values


def _later_copies(values: np.ndarray) -> np.ndarray:
    """Flags of the values that equal an earlier one."""
    out = np.ones(len(values), bool)
    out[np.unique(values, return_index=True)[1]] = False
    return out


def statistics_of(texts: Texts) -> dict[str, np.ndarray]:
    """One array per statistic, with a number for each text."""
    n = len(texts)
    starts, ends, text = texts.words
    per_text = lambda flags, of=text: np.bincount(of[flags], minlength=n)
    words = texts.hashes(starts, ends)
    of_text = mix(text.astype(np.uint64) + np.uint64(1))
    keyed = words + of_text

    repeated = np.zeros(len(words), bool)
    if len(words) >= WINDOW_WORDS:
        last = len(words) - WINDOW_WORDS + 1
        windows = of_text[:last].copy()
        for i in range(WINDOW_WORDS):
            windows += mix(words[i : i + last] + np.uint64(i))
        inside = text[:last] == text[WINDOW_WORDS - 1 :]
        hit = np.zeros(last, bool)
        hit[inside] = _repeated(windows[inside])
        for i in range(WINDOW_WORDS):
            repeated[i : i + last] |= hit

    line_starts, line_ends, line_text = texts.split(texts.data == 0x0A)
    letters = np.concatenate([[0], np.cumsum(~SPACE[texts.data], dtype=np.int64)])
    filled = letters[line_ends] > letters[line_starts]
    lines = texts.hashes(line_starts[filled], line_ends[filled]) + mix(line_text[filled].astype(np.uint64))
    is_character = _CHARACTER[texts.data] & ~SPACE[texts.data]
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": texts.count(is_character),
        "n_symbols": texts.count(_SYMBOL[texts.data]),
        "n_dup_lines": per_text(_later_copies(lines), line_text[filled]),
        "n_repeat_words": per_text(repeated),
        "n_lines": np.bincount(line_text[filled], minlength=n),
        "n_upper": texts.count(_UPPER[texts.data]),
        "n_lower": texts.count(_LOWER[texts.data]),
        "n_digits": texts.count(_DIGIT[texts.data]),
        "n_marks": texts.count(_MARK[texts.data]),
        "n_distinct_words": per_text(~_later_copies(keyed)),
        "n_long_words": per_text(ends - starts > 30),
        "n_stutters": per_text(np.concatenate([[False], keyed[1:] == keyed[:-1]])[: len(keyed)]),
    }


@arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def _statistics(column: pa.Array) -> pa.Array:
    parts = [statistics_of(texts) for texts in texts_of(column)]
    join = lambda name: np.concatenate([p[name] for p in parts]) if parts else np.zeros(0)
    return pa.StructArray.from_arrays([pa.array(join(name).astype(np.int64)) for name in STATISTICS], list(STATISTICS))


def text_statistics(text: Column) -> Column:
    """Struct of the counts named in ``STATISTICS``; a null text counts as empty.

    Words are runs of characters other than ASCII white space. Lines count if they hold a word.
    Long words have over 30 bytes; a stutter is a word equal to the one before it.
    """
    return _statistics(text)
