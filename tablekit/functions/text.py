"""String predicates and rewrites as column expressions (all JVM-side).

Keyword filters come in two equivalent forms: an OR of substring tests and
one regular-expression alternation with every keyword quoted literally.
Both lower-case the keywords, not the column, and match case-sensitively.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(text: str | Column) -> Column:
    """Upper-case the first character and each character after a space; lower-case the rest.

    Only the space character separates words: tabs and other characters
    stay in place and do not start a word. Runs of spaces are kept.
    """
    words = F.split(_col(text), " ", -1)
    capitalised = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.array_join(capitalised, " ")


def contains_any(text: str | Column, words: Iterable[str]) -> Column:
    """True when the text contains one of the lower-cased words; an empty list matches nothing."""
    tests = [_col(text).contains(F.lit(w.lower())) for w in words]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def java_regex_literal(text: str) -> str:
    """A regular expression matching ``text`` literally (every non-word character escaped)."""
    return "".join(ch if ch.isalnum() or ch == "_" else "\\" + ch for ch in text)


def keyword_pattern(words: Iterable[str]) -> str | None:
    """One alternation of the lower-cased words, each quoted; None for no words."""
    parts = [java_regex_literal(w.lower()) for w in words]
    return "|".join(parts) if parts else None


def matches_any(text: str | Column, words: Iterable[str]) -> Column:
    """The regular-expression form of ``contains_any``; selects exactly the same rows."""
    pattern = keyword_pattern(words)
    if pattern is None:
        return F.lit(False)
    return _col(text).rlike(pattern)


def literal_replacement(text: str) -> str:
    """Replacement text that a regex replace inserts verbatim ($ and \\ escaped)."""
    return re.sub(r"([\\$])", r"\\\1", text)


def regex_extract(text: str | Column, pattern: str, group: int = 0) -> Column:
    """Text of the leftmost match (or group), ``""`` when there is none."""
    return F.regexp_extract(_col(text), pattern, group)


def regex_replace(text: str | Column, pattern: str, replacement: str) -> Column:
    """Every non-overlapping match, left to right, replaced by the literal replacement."""
    return F.regexp_replace(_col(text), F.lit(pattern), F.lit(literal_replacement(replacement)))


def split_words(text: str | Column, pattern: str = " ") -> Column:
    """Split at each match of a regular expression; empty pieces are kept."""
    return F.split(_col(text), pattern, -1)
