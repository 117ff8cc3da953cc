"""How often terms, known by their 64-bit hashes, occur in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.words import Texts, steps

#: Distinct terms that a task adds up before it hands them on.
HELD = 2_000_000


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their counts added up."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat(count[order], first) if len(first) else count


def count_terms(docs: DataFrame, terms: Callable[[Texts], np.ndarray]) -> DataFrame:
    """term and n over all texts of ``docs``; ``terms`` gives the hashes that a few texts hold, repeats included.

    Tasks add up their own terms before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0

        def rows() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(keys[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[0][at : at + 100_000].view(np.int64)), pa.array(counts[0][at : at + 100_000])], names=["term", "n"])

        for _, texts in steps(batches):
            found = terms(texts)
            keys.append(found)
            counts.append(np.ones(len(found), np.int64))
            waiting += len(found)
            if waiting > HELD:
                key, n = merged(keys, counts)
                keys, counts, waiting = [key], [n], 0
                if len(key) > HELD:
                    yield from rows()
                    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        key, n = merged(keys, counts)
        keys, counts = [key], [n]
        yield from rows()

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
