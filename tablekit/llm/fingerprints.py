"""I-Match fingerprints: documents that hold the same telling terms get the same hash.

Terms that occur in too many documents tell nothing, and the rarest are noise,
so only terms in a band of document frequency count. One hash over all of them
would change with any one term; instead, the lexicon is thinned at random many
times, and each thinned lexicon gives a hash of the document's terms in it.
The share of equal hashes says how alike two documents are. It is taken over the
smallest lexicons in which they have terms, where a hash stands for a term or two
whatever the documents' length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.llm.term_counts import count_terms
from tablekit.llm.words import Texts, mixed, owners, steps

#: Band of the share of documents that hold a term. At most (mean distinct
#: words of a document) / LEAST terms reach it, however large the corpus.
LEAST, MOST = 0.001, 0.2
#: Shares of the lexicon in the thinned lexicons, the smallest first.
SHARES = tuple(2.0**-k for k in range(12, 0, -1) for _ in range(6))
#: Random draws of terms; lexicons that are as many places apart share one, the smaller inside the larger.
DRAWS = 12
#: Hashes that two documents are compared by.
COMPARED = 16
#: Stands for the hash where a document has no term in a thinned lexicon.
NOTHING = "----"


def distinct_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text, in order of text and hash, and the text of each."""
    words, first = texts.words()
    text = owners(first)
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    return words[new], text[new]


def lexicon(docs: DataFrame, least: float = LEAST, most: float = MOST) -> np.ndarray:
    """Hashes, ascending, of the terms of all ``docs`` in the band; a term must occur in two documents at least."""
    total = docs.count()
    counted = count_terms(docs, lambda texts: distinct_terms(texts)[0])
    chosen = counted.where((F.col("n") >= max(2.0, least * total)) & (F.col("n") <= max(2.0, most * total))).select("term")
    return np.sort(np.fromiter((r[0] for r in chosen.toLocalIterator()), np.int64).view(np.uint64))


def hash_lexicons(texts: Texts, terms: np.ndarray) -> list[str]:
    """The fingerprint of each text: four hexadecimal digits per thinned lexicon.

    A text that has words, but none of the terms, is known by all its words.
    """
    words, text = distinct_terms(texts)
    if len(terms):
        known = terms[np.minimum(np.searchsorted(terms, words), len(terms) - 1)] == words
        known |= np.bincount(text[known], minlength=len(texts))[text] == 0
        words, text = words[known], text[known]
    slots = np.full((len(texts), len(SHARES)), NOTHING, "U4")
    names = np.array([f"{k:04x}" for k in range(65536)])
    for draw in range(DRAWS):
        drawn, of = mixed(words, 100 + draw), text
        # From the largest lexicon of this draw down; each holds the next.
        for k in range(len(SHARES) - DRAWS + draw, -1, -DRAWS):
            inside = drawn < np.uint64(SHARES[k] * 2**64)
            drawn, of = drawn[inside], of[inside]
            if not len(of):
                break
            begin = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            slots[of[begin], k] = names[(mixed(np.add.reduceat(mixed(drawn, 7), begin)) >> np.uint64(48)).astype(np.int64)]
    return ["".join(row) for row in slots]


def with_fingerprints(docs: DataFrame, columns: dict[str, str], terms: np.ndarray) -> DataFrame:
    """Adds a fingerprint for each text column; ``columns`` maps the new names to them, and the texts are dropped.

    Equal texts have equal fingerprints. A text without words, null or not, has
    the fingerprint of no terms.
    """
    rest = [c for c in docs.columns if c not in columns.values()]
    schema = T.StructType([*(docs.schema[c] for c in rest), *(T.StructField(name, T.StringType()) for name in columns)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in steps(batches, next(iter(columns.values()))):
            made = [pa.array(hash_lexicons(Texts(rows.column(text)), terms), pa.string()) for text in columns.values()]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in rest), *made], names=schema.names)

    return docs.mapInArrow(add, schema)


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among the smallest thinned lexicons in which either has a term; 1 if neither has one in any."""

    def slot(name: str, k: Column) -> Column:
        return F.substr(F.col(name), k * 4 + 1, F.lit(4))

    every = F.sequence(F.lit(0), F.lit(len(SHARES) - 1))
    used = F.slice(F.filter(every, lambda k: (slot(a, k) != NOTHING) | (slot(b, k) != NOTHING)), 1, COMPARED)
    same = F.size(F.filter(used, lambda k: slot(a, k) == slot(b, k)))
    return F.when(F.size(used) == 0, 1.0).otherwise(same / F.greatest(F.size(used), F.lit(1)))
