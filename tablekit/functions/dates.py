"""Date parsing and age in years as column expressions.

Release dates arrive as free text in several layouts. A pattern either
reads the whole text or gives null (no trimming, no trailing junk), and
the first pattern that reads it wins. Two-digit years are placed in a
century window that ends at an explicit pivot year, so the answer does not
move with the clock.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release-date layouts, tried in this order: 7-Aug-98, 2003-05-17, "March, 2004".
RELEASE_DATE_PATTERNS = ("d-MMM-yy", "yyyy-MM-dd", "MMMM, yyyy")
# Latest year a two-digit year may mean; later ones fall back one century.
TWO_DIGIT_YEAR_PIVOT = 2030


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_two_digit_year(pattern: str) -> bool:
    runs = []
    prev, n = "", 0
    for ch in pattern + "\0":
        if ch == prev:
            n += 1
        else:
            if prev == "y":
                runs.append(n)
            prev, n = ch, 1
    return 2 in runs


def _shape(pattern: str) -> str:
    """A regular expression for texts whose digit runs are as long as the pattern's; one letter stands for one or two digits."""
    parts = []
    for run in re.findall(r"([A-Za-z])(\1*)|([^A-Za-z]+)", pattern):
        letter, more, other = run
        if other:
            parts.append(re.escape(other))
        elif letter in "ML" and len(more) > 1:
            parts.append(r"[^\d]+")
        else:
            parts.append(r"\d{1,2}" if not more else rf"\d{{{len(more) + 1}}}")
    return rf"\A{''.join(parts)}\z"


def parse_date(text: str | Column, pattern: str, pivot_year: int = TWO_DIGIT_YEAR_PIVOT) -> Column:
    """Date from text by one pattern; null when the whole text does not fit it.

    Spark reads ``yy`` as 20yy; with a pivot, years after it move back 100 years.
    """
    # Spark also takes longer digit runs and signs, such as 007-Aug-98.
    fits = _col(text).rlike(_shape(pattern))
    parsed = F.when(fits, F.try_to_date(_col(text), pattern))
    if _has_two_digit_year(pattern):
        parsed = F.when(F.year(parsed) > pivot_year, F.add_months(parsed, -1200)).otherwise(parsed)
    return parsed


def parse_date_multi(
    text: str | Column,
    patterns: Sequence[str] = RELEASE_DATE_PATTERNS,
    pivot_year: int = TWO_DIGIT_YEAR_PIVOT,
) -> Column:
    """The date read by the first pattern that fits the whole text, else null."""
    if not patterns:
        return F.lit(None).cast("date")
    return F.coalesce(*[parse_date(text, p, pivot_year) for p in patterns])


def age_in_years(date: str | Column, as_of: str | dt.date) -> Column:
    """Days from ``date`` to ``as_of`` divided by 365, fractional, no leap-year correction."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return (F.datediff(F.lit(day), _col(date)) / F.lit(365.0)).cast("double")
