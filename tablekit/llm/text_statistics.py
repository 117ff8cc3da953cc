"""Counts over words, lines and characters of whole texts, from which quality rules and classifiers are built."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.llm.words import SPACE, Texts, mixed, owners, steps

#: Characters that are common in markup and debris and rare in prose.
SYMBOLS = "#*$%&|<>"

STATISTICS = (
    "n_words",  # words
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in a window of three that occurs at least twice
    "n_lines",  # lines with a word
    "n_upper",  # letters A-Z
    "n_digits",  # digits 0-9
    "n_marks",  # ! and ?
    "n_pipes",  # |
    "n_distinct",  # distinct words
)


def _marked(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL, _UPPER = _marked(SYMBOLS), _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT, _MARK, _PIPE = _marked("0123456789"), _marked("!?"), _marked("|")


def _equal_earlier(keys: np.ndarray) -> np.ndarray:
    """Marks the items whose key occurs at an earlier place."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    ranked = keys[order]
    again[order[1:]] = ranked[1:] == ranked[:-1]
    return again


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the items whose key occurs more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    both = np.zeros(len(keys), bool)
    both[order[1:]] |= same
    both[order[:-1]] |= same
    return both


def count_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Every statistic for each text; all are 0 for a text without words."""
    data = texts.data
    words, first = texts.words()
    text = owners(first)
    own = mixed(text.astype(np.uint64), 3)  # keeps equal words of two texts apart
    again = _equal_earlier(words ^ own)

    in_repeat = np.zeros(len(words), bool)
    if len(words) > 2:
        whole = np.flatnonzero(text[:-2] == text[2:])
        windows = words[whole] + mixed(words[whole + 1], 4) + mixed(words[whole + 2], 5)
        found = whole[_repeated(mixed(windows) ^ own[whole])]
        for k in range(3):
            in_repeat[found + k] = True

    starts, ends, _ = texts.runs(data != 10)
    solid = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~SPACE[data], out=solid[1:])
    full = solid[ends] > solid[starts]
    starts, ends = starts[full], ends[full]
    line_text = np.searchsorted(texts.bounds, starts, side="right") - 1
    line_again = _equal_earlier(texts.hashes(starts, ends) ^ mixed(line_text.astype(np.uint64), 6))

    def by_text(of: np.ndarray, marked: np.ndarray) -> np.ndarray:
        return np.bincount(of[marked], minlength=len(texts)).astype(np.int64)

    n_words = np.diff(first).astype(np.int64)
    return {
        "n_words": n_words,
        "word_chars": texts.per_text(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(_SYMBOL[data]),
        "n_dup_lines": by_text(line_text, line_again),
        "n_repeat_words": by_text(text, in_repeat),
        "n_lines": np.bincount(line_text, minlength=len(texts)).astype(np.int64),
        "n_upper": texts.per_text(_UPPER[data]),
        "n_digits": texts.per_text(_DIGIT[data]),
        "n_marks": texts.per_text(_MARK[data]),
        "n_pipes": texts.per_text(_PIPE[data]),
        "n_distinct": n_words - by_text(text, again),
    }


def with_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """The statistics of each whole text, in one struct column ``statistics``.

    ``columns`` names what to keep of each row; it comes back in the struct
    column ``row``, so that no name can clash. One row per row of ``docs``.
    """
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("text").cast("string").alias("text"))
    counts = T.StructType([T.StructField(name, T.LongType(), False) for name in STATISTICS])
    schema = T.StructType([kept.schema["row"], T.StructField("statistics", counts, False)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in steps(batches):
            found = count_statistics(texts)
            made = pa.StructArray.from_arrays([pa.array(found[n]) for n in STATISTICS], fields=[pa.field(n, pa.int64(), False) for n in STATISTICS])
            yield pa.RecordBatch.from_arrays([rows.column("row"), made], names=["row", "statistics"])

    return kept.mapInArrow(count, schema)


def rates(statistics: str = "statistics") -> dict[str, F.Column]:
    """Shares and means of the statistics, which don't grow with a text's length; 0 where nothing is counted."""
    s = {name: F.col(f"{statistics}.{name}").cast("double") for name in STATISTICS}

    def per(count: str, whole: str) -> F.Column:
        return F.when(s[whole] > 0, s[count] / s[whole]).otherwise(F.lit(0.0))

    return {
        "log_words": F.log1p(s["n_words"]),
        "word_length": per("word_chars", "n_words"),
        "symbol_rate": per("n_symbols", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "upper_share": per("n_upper", "word_chars"),
        "digit_share": per("n_digits", "word_chars"),
        "mark_rate": per("n_marks", "n_words"),
        "pipe_rate": per("n_pipes", "n_words"),
        "distinct_share": per("n_distinct", "n_words"),
        "line_words": F.log1p(per("n_words", "n_lines")),
    }
