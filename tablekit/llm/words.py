"""Words, lines and hashes of many texts at once, worked out on their UTF-8 bytes.

Spark tasks hand these helpers Arrow columns; numpy then treats a few
megabytes of text per step, whatever the number of rows. A word is a run of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text treated in one step; a longer text is a step of its own.
STEP_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Unsigned 64-bit values scattered evenly over all 64 bits (a bijection for each seed)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x5851F42D4C957F2D
_CODES = mixed(np.arange(256, dtype=np.uint64), 1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, STEP_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


class Texts:
    """Some texts laid end to end: ``data`` holds their bytes, text i is data[bounds[i]:bounds[i + 1]]."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        _, offsets, data = column.buffers()
        if len(column) == 0 or offsets is None:
            bounds = np.zeros(len(column) + 1, np.int64)
        else:
            bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
            bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self) -> np.ndarray:
        """Running sums from which ``hashes`` reads the hash of any span."""
        if self._sums is None:
            n = len(self.data)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_CODES[self.data] * _power_tables(n)[0][:n], out=self._sums[1:])
        return self._sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
        sums = self.sums()
        return mixed((sums[ends] - sums[starts]) * _power_tables(len(self.data))[1][starts])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sums of a value per byte over each text."""
        return _sums_between(flags, self.bounds)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes, which end where a text ends, and each text's first run."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = self.bounds[:-1] < self.bounds[1:]
        heads, tails = self.bounds[:-1][full], self.bounds[1:][full] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word in order, and the number of each text's first word (one more at the end)."""
        starts, ends, first = self.runs(~SPACE[self.data])
        return self.hashes(starts, ends), first


def _sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def owners(first: np.ndarray) -> np.ndarray:
    """The text each item belongs to, from the number of each text's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text of each; a shorter text with a word gives one of all its words."""
    text = owners(first)
    n = len(words) - size + 1
    made, of = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if n > 0:
        made = np.zeros(n, np.uint64)
        for k in range(size):
            made = made * np.uint64(_BASE) + words[k : k + n]
        whole = text[:n] == text[size - 1 :]
        made, of = mixed(made[whole], size), text[:n][whole]
    counts = np.diff(first)
    for k in range(1, min(size, int(counts.max(initial=0)) + 1)):
        short = np.flatnonzero(counts == k)
        if len(short):
            one = np.zeros(len(short), np.uint64)
            for j in range(k):
                one = one * np.uint64(_BASE) + words[first[short] + j]
            made, of = np.concatenate([made, mixed(one, k)]), np.concatenate([of, short])
    return made, of


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = STEP_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Arrow batches cut into parts of about ``size`` bytes of text, each with its texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            rows = batch.slice(a, b - a)
            yield rows, Texts(rows.column(column))
