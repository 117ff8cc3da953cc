"""Scoring documents with an n-gram model smoothed by deleted interpolation.

The probability of a token after another mixes what followed that token in
training with how common the token is at all. How far the first is trusted
depends on how often the context occurred: contexts are dealt into buckets by
frequency, and expectation-maximisation finds each bucket's weight on
documents whose own counts are taken out.

Corpora hold about as many distinct token pairs as tokens, so no table of
counts is sent to all tasks, and tokens aren't joined row by row either.
Documents are dealt into units of a few megabytes. A unit asks for the counts
of its distinct tokens and pairs, packed by range of their hashes; each range
adds up what all units have and answers every unit in the order it asked.
In large corpora that takes several levels: first some units add up their
counts among themselves, then these groups do, and the answers return the same
way. No task hands on more than a fixed number of pieces, so pieces grow with
the text and not with its square.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.llm.settings import prepare, shuffles_removed
from tablekit.llm.words import Texts, mixed, steps

#: Characters of text in a unit.
UNIT_CHARS = 8_000_000
#: Units there are at least. To find the weights, each unit takes out its own counts, and most should be left.
UNITS = 20
#: Ranges that a task splits its keys into, and tasks that one adds up, at most.
FAN = 256
#: Stands for the end of a document, and for what comes before its first word.
END = mixed(np.zeros(1, np.uint64), 40)[0]
#: Buckets of context frequency, by powers of two.
BUCKETS = 24
#: Steps of the ratio of the two estimates in the counts for the weights: per factor of two, and their range.
FINE, WIDE = 16, 40


def lowered(texts: Texts) -> Texts:
    """The texts with A-Z in lower case."""
    data = texts.data
    texts.data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    return texts


def tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens end to end, each text closed by its end, and the number of tokens per text."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, texts in steps(iter(table.select(["text"]).to_batches())):
        words, first = lowered(texts).words()
        found.append(np.insert(words, first[1:], END))
        sizes.append(np.diff(first) + 1)
    return np.concatenate(found), np.concatenate(sizes).astype(np.int64)


def keys_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """54-bit keys of each token (even) and of each pair of a token with the one before it (odd)."""
    before = np.concatenate([[END], words[:-1]]) if len(words) else words
    pairs = mixed(before * np.uint64(3) + mixed(words, 41), 42)
    return (words >> np.uint64(10)) & ~np.uint64(1), (pairs >> np.uint64(10)) | np.uint64(1)


def planes(values: np.ndarray) -> bytes:
    """Numbers as bytes, first all lowest ones, then all second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def packed(ascending: np.ndarray) -> bytes:
    """Ascending keys as differences, whose upper halves are small and are compressed."""
    split = planes(np.diff(ascending, prepend=np.uint64(0)))
    return split[: 4 * len(ascending)] + zlib.compress(split[4 * len(ascending) :], 1)


def unpacked(data: bytes, n: int) -> np.ndarray:
    """Undoes ``packed`` for n keys."""
    return np.cumsum(from_planes(data[: 4 * n] + zlib.decompress(data[4 * n :]), np.uint64), dtype=np.uint64)


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def distinct_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A unit's distinct keys, how often training documents hold each, and where each token's and pair's key is."""
    words, sizes = tokens(table)
    single, pair = keys_of(words)
    keys, place = np.unique(np.concatenate([single, pair]), return_inverse=True)
    trained = np.repeat(table.column("trained").to_numpy(), sizes)
    own = np.bincount(place[np.concatenate([trained, trained])], minlength=len(keys)).astype(np.uint32)
    return keys, own, place[: len(words)], place[len(words) :]


def squeezed(counts: np.ndarray) -> bytes:
    """Counts as compressed bytes."""
    return zlib.compress(planes(counts.astype(np.uint64)), 1)


def unsqueezed(data: bytes) -> np.ndarray:
    """Undoes ``squeezed``."""
    return from_planes(zlib.decompress(data), np.uint64).astype(np.int64)


def split_by_range(unit: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    """A row per range of keys that ``keys``, which ascend, reach into; all keys there can be make ``ranges`` of them."""
    part = ((keys >> np.uint64(22)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(keys) else np.zeros(1, np.int64)
    pieces = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
    return pa.table({
        "unit": pa.array([unit] * len(pieces), pa.int64()), "part": pa.array(part[cuts[:-1]], pa.int64()),
        "keys": pa.array([packed(keys[a:b]) for a, b in pieces], pa.binary()), "own": pa.array([squeezed(counts[a:b]) for a, b in pieces], pa.binary()),
    })


def added_up(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys of some pieces in ascending order, their counts added up, and where the keys of each piece are."""
    own = [unsqueezed(o.as_py()) for o in pieces.column("own")]
    keys, place = np.unique(np.concatenate([unpacked(k.as_py(), len(o)) for k, o in zip(pieces.column("keys"), own)]), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, place, np.concatenate(own))
    return keys, total, np.split(place, np.cumsum([len(o) for o in own])[:-1])


def in_order(answers: pa.Table) -> np.ndarray:
    """The counts in some answers, in the order of their keys."""
    return np.concatenate([np.zeros(0, np.int64), *(unsqueezed(t.as_py()) for t in answers.sort_by("part").column("total"))])


def levels_for(n_units: int, fan: int) -> tuple[int, int]:
    """How many levels it takes to add up ``n_units`` units, at most ``fan`` at a time, and how many at a time then do."""
    levels = 1
    while fan**levels < n_units:
        levels += 1
    least = 1
    while least**levels < n_units:
        least += 1
    return levels, least


def unit_counts(units: DataFrame, n_units: int, fan: int = FAN) -> tuple[DataFrame, int, int]:
    """Training counts of each unit's keys in ascending order (unit, part, total), distinct training tokens, and all of them."""
    levels, fan = levels_for(n_units, fan)
    asking = "unit long, part long, keys binary, own binary"

    def ask(table: pa.Table) -> pa.Table:
        keys, own, _, _ = distinct_keys(table)
        return split_by_range(table.column("unit")[0].as_py(), keys, own, fan)

    def ask_above(level: int):
        def ask(pieces: pa.Table) -> pa.Table:
            keys, total, _ = added_up(pieces)
            return split_by_range(pieces.column("group")[0].as_py(), keys, total, fan**level)

        return ask

    def answer(pieces: pa.Table) -> pa.Table:
        keys, total, places = added_up(pieces)
        single = total[(keys & np.uint64(1)) == 0]
        n = len(places)
        return pa.table({
            "unit": pa.array([*pieces.column("unit").to_pylist(), None], pa.int64()), "part": pa.array([*pieces.column("part").to_pylist(), None], pa.int64()),
            "total": pa.array([*(squeezed(total[place]) for place in places), None], pa.binary()),
            "n_distinct": pa.array([None] * n + [int((single > 0).sum())], pa.int64()), "n_tokens": pa.array([None] * n + [int(single.sum())], pa.int64()),
        })

    def answer_below(pieces: pa.Table, answers: pa.Table) -> pa.Table:
        total = in_order(answers)
        return pa.table({"unit": pieces.column("unit"), "part": pieces.column("part"), "total": pa.array([squeezed(total[p]) for p in added_up(pieces)[2]], pa.binary())})

    # A group of units is known by its number, its share of the keys by ``part``.
    group = F.expr(f"unit div {fan}").alias("group")
    asked = [units.groupBy("unit").applyInArrow(ask, asking).select("*", group)]
    for level in range(2, levels + 1):
        asked[-1] = asked[-1].checkpoint()
        asked.append(asked[-1].groupBy("group", "part").applyInArrow(ask_above(level), asking).select("*", group))
    found = asked.pop().groupBy("part").applyInArrow(answer, "unit long, part long, total binary, n_distinct long, n_tokens long").checkpoint()
    n_distinct, n_tokens = found.agg(F.coalesce(F.sum("n_distinct"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    answers = found.where("unit IS NOT NULL").select("unit", "part", "total")
    while asked:
        from_above = answers.select("unit", F.expr(f"part div {fan}").alias("above"), "part", "total").groupBy("unit", "above")
        answers = asked.pop().groupBy("group", "part").cogroup(from_above).applyInArrow(answer_below, "unit long, part long, total binary").checkpoint()
    return answers, n_distinct, n_tokens


def _estimates(single: np.ndarray, pair: np.ndarray, total: np.ndarray, n_tokens: int, n_distinct: int) -> tuple[np.ndarray, ...]:
    """For each token of a unit: its count, its smoothed share, its share after the one before, and its context's bucket.

    ``single`` and ``pair`` say where in ``total`` the counts of each token and pair are.
    """
    count = total[single]
    # What comes before a document's first word is the end of another; both occur once per document.
    context = np.concatenate([[total[single[-1]]], count[:-1]]) if len(count) else count
    common = (count + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))
    return count, common, total[pair] / np.maximum(context, 1), bucket(context)


def bucket(context: np.ndarray) -> np.ndarray:
    """The bucket of a context by how often it occurred; 0 if never."""
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def evidence(buckets: np.ndarray, ratio: np.ndarray) -> bytes:
    """What a document's score needs besides the weights: each token's bucket and ratio of the two estimates."""
    return zlib.compress(planes(buckets.astype(np.uint8)) + planes(ratio.astype(np.float32)), 1)


def gain(data: bytes, weight: np.ndarray) -> float:
    """How much the weighted context estimates raise the log10 probability of a document above that by counts alone."""
    raw = zlib.decompress(data)
    n = len(raw) // 5
    trust = weight[from_planes(raw[:n], np.uint8)]
    return float(np.log10(trust * from_planes(raw[n:], np.float32) + (1 - trust)).sum())


def weights_by_em(counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weight of the context's estimate per bucket, from counts of tokens by bucket and ratio of the two estimates.

    The first column counts tokens never seen in their context. A bucket
    without counts gets the weight 0.
    """
    ratio = np.concatenate([[0.0], 2.0 ** ((np.arange(counts.shape[1] - 1) + 0.5) / FINE - WIDE)])
    weight = np.full(len(counts), 0.5)
    for _ in range(rounds):
        share = weight[:, None] * ratio / (weight[:, None] * ratio + 1 - weight[:, None])
        weight = np.minimum((share * counts).sum(axis=1) / np.maximum(counts.sum(axis=1), 1), 0.999999)
    return weight


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs`` (doc_id, text).

    Tokens are words in lower case (A-Z only) and one end per document; null
    counts as empty. Fold 1 of five, by the id's checksum, is held out. The
    base score is the documents' log10 probability by smoothed token counts
    alone, ``score`` that of the model. Documents of one id are told apart by
    nothing else, and all are scored.
    """
    prepare(docs.sparkSession)
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_units = chars // UNIT_CHARS + UNITS
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    trained = F.crc32(name) % 5 != 1
    text = F.coalesce("text", F.lit(""))
    units = docs.select(F.pmod(F.xxhash64(name, text), F.lit(n_units)).cast("long").alias("unit"), "doc_id", trained.alias("trained"), text.alias("text"))
    with shuffles_removed(docs.sparkSession):
        answers, n_distinct, n_tokens = unit_counts(units, n_units)

    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double"

    def judge(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, own, single, pair = distinct_keys(table)
        total = in_order(answers)
        count, common, after, buckets = _estimates(single, pair, total, n_tokens, n_distinct)
        ends = np.flatnonzero(single == single[-1]) + 1
        sizes = np.diff(ends, prepend=0)
        first = ends - sizes
        ratio = after / common
        rows = pa.table({
            "doc_id": table.column("doc_id"), "held_out": pa.array(~table.column("trained").to_numpy()), "n_tokens": sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), first), "train_tokens": np.full(len(sizes), n_tokens),
            "base_score": np.add.reduceat(np.log10(common), first),
            "evidence": pa.array([evidence(buckets[a:b], ratio[a:b]) for a, b in zip(first.tolist(), ends.tolist())], pa.binary()),
        })
        # How the training documents would fare if this unit's had not been counted, by bucket and ratio.
        others = n_tokens - int(own[(keys & np.uint64(1)) == 0].sum())
        _, common, after, buckets = (x[np.repeat(table.column("trained").to_numpy(), sizes)] for x in _estimates(single, pair, total - own, others, n_distinct))
        seen = after > 0
        step = np.zeros(len(common), np.int64)
        step[seen] = 1 + np.clip((np.log2(after[seen] / common[seen]) + WIDE) * FINE, 0, 2 * WIDE * FINE - 1).astype(np.int64)
        cells, n = np.unique(buckets * (2 * WIDE * FINE + 1) + step, return_counts=True)
        return pa.concat_tables([rows, pa.table({"cells": pa.array([cells], pa.list_(pa.int64())), "n": pa.array([n], pa.list_(pa.int64()))})], promote_options="default").select(
            [*rows.column_names, "cells", "n"]
        )

    with shuffles_removed(docs.sparkSession):
        judged = units.groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(judge, f"{columns}, evidence binary, cells array<long>, n array<long>").checkpoint()
    counts = np.zeros(BUCKETS * (2 * WIDE * FINE + 1))
    cells = judged.where("cells IS NOT NULL").select(F.inline(F.arrays_zip("cells", "n")))
    for cell, n in cells.groupBy("cells").agg(F.sum("n")).collect():  # at most one row per bucket and ratio
        counts[cell] = n
    weight = weights_by_em(counts.reshape(BUCKETS, -1))
    weight[0] = 0.0  # nothing is known about a context that never occurred

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            gains = np.array([gain(data.as_py(), weight) for data in rows.column("evidence")], np.float64)
            scores = rows.column("base_score").to_numpy() + gains
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(scores)], names=[*rows.schema.names[:-1], "score"])

    return judged.where("cells IS NULL").drop("cells", "n").mapInArrow(score, f"{columns}, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document of a folder of tables."""
    return score_documents(tables.load(spark, base_dir, "documents").select("doc_id", "text"))
