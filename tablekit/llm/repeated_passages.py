"""Removing passages that occur more than once, byte for byte, anywhere in a corpus.

A string of a given length that starts in two places is a repeat. Sorting all
suffixes of a large corpus is out of reach, so suffixes are compared only where
a repeat can be. In every string of that length the bytes with the smallest
hash are its anchor, and equal strings have equal anchors at equal places. So
each string needs comparing only with those around equal anchors.

The occurrences of one anchor are an interval of the suffix array. Within it,
the order of the suffixes and their common prefixes come from the text after
the anchor. Extending the interval backwards, as on a Burrows-Wheeler
transform, splits it by the preceding byte and gives the common prefixes of the
suffixes that start one byte earlier, until none has two members or the
repeats can't hold the anchor any more.

A line that most documents share gives an anchor with more surroundings than one
task can hold. There, hashes of the strings around each occurrence are counted
instead: first of what runs of neighbouring strings have in common, and single
strings only where that occurs twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.llm.settings import prepare, shuffles_removed
from tablekit.llm.words import Texts, mixed, steps

#: Bytes of a repeat, a multiple of 8 that is larger than an anchor.
LENGTH = 400
ANCHOR = 48
#: Different surroundings of an anchor that are extended side by side. An anchor with more is crowded.
GROUP = 6000
#: Neighbouring strings around a crowded anchor that are looked at together, after a third of them at a time.
RUN = 10


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i : i + width] for every i at which that many are left."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    rest = width - span
    return pick(values[: len(values) - rest], values[rest:]) if rest and len(values) > rest else values if not rest else values[:0]


def anchors(texts: Texts, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``texts.data`` of the anchors, and where the first and the last string of ``length`` bytes starts that has each."""
    n = len(texts.data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    places = np.arange(n - ANCHOR + 1)
    low = np.uint64(0xFFFFFFFF)
    order = (texts.hashes(places, places + ANCHOR) & ~low) | places.astype(np.uint64)
    anchor = (_sliding(order, length - ANCHOR + 1, np.minimum) & low).astype(np.int64)
    # Strings that reach into the next text don't count.
    sizes = np.diff(texts.bounds)
    long = sizes >= length
    inside = np.zeros(n + 2, np.int64)
    inside[texts.bounds[:-1][long]] += 1
    inside[texts.bounds[1:][long] - length + 1] -= 1
    inside = np.cumsum(inside)[: len(anchor)] > 0
    new = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(inside & np.concatenate([[True], new | ~inside[:-1]]))
    last = np.flatnonzero(inside & np.concatenate([new | ~inside[1:], [True]]))
    return anchor[first], first, last


def find_anchors(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """The anchors in ``texts`` (node, text), with the part of the text that their strings cover.

    The part starts at ``start``, has ``size`` bytes, and the anchor ``left``
    bytes from its start; ``around`` is a hash of it.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for rows, part in steps(batches):
            nodes = rows.column("node").to_numpy()
            new = np.zeros(len(nodes), bool)  # a task reports equal texts once
            for k, node in enumerate(nodes.tolist()):
                if node not in seen:
                    seen.add(node)
                    new[k] = True
            at, first, last = anchors(part, length)
            text = np.searchsorted(part.bounds, at, side="right") - 1
            at, first, last, text = (x[new[text]] for x in (at, first, last, text))
            around = mixed(part.hashes(first, last + length) + (at - first).astype(np.uint64), 30)
            numbers = [pa.array(x.astype(np.int32)) for x in (first - part.bounds[text], at - first, last - first + length)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.hashes(at, at + ANCHOR).view(np.int64)), pa.array(around.view(np.int64)), pa.array(nodes[text]), *numbers],
                names=["anchor", "around", "node", "start", "left", "size"],
            )

    return texts.mapInArrow(find, "anchor long, around long, node long, start int, left int, size int")


def extend_backwards(group: np.ndarray, after: np.ndarray, before: np.ndarray, n_after: np.ndarray, n_before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start, in bytes before the anchor, of the repeats at each occurrence; -1 where there is none.

    ``after`` has as many bytes from the anchor on as a repeat has, and
    ``before`` those in front of it that it can have, the nearest first;
    ``n_after`` and ``n_before`` are how many there are. Occurrences of one
    anchor have the same ``group``.
    """
    length = after.shape[1]
    n = len(group)
    order = np.lexsort((_ranks(after), group))
    group, after, before, n_after, n_before = (x[order] for x in (group, after, before, n_after, n_before))
    different = after[1:] != after[:-1]
    common = np.where(different.any(axis=1), different.argmax(axis=1), after.shape[1])
    common[group[1:] != group[:-1]] = 0
    # Minima over runs of 1, 2, 4, ... neighbours give the common prefix of any two suffixes.
    minima = [np.concatenate([common, [0]]).astype(np.int16)]
    while 2 ** len(minima) <= n:
        last, step = minima[-1], 2 ** (len(minima) - 1)
        minima.append(np.minimum(last, np.concatenate([last[step:], np.zeros(min(step, n), np.int16)])[:n]))
    table = np.stack(minima)
    powers = np.zeros(n + 1, np.int64)
    powers[1:] = np.log2(np.arange(1, n + 1)).astype(np.int64)

    furthest, nearest = np.full(n, -1), np.full(n, -1)
    alive, interval = np.arange(n), group.astype(np.int64)
    for back in range(before.shape[1] + 1):
        if back:
            enough = n_before[alive] >= back
            alive, interval = alive[enough], interval[enough] * 256 + before[alive[enough], back - 1]
            by_interval = np.argsort(interval, kind="stable")
            alive, interval = alive[by_interval], interval[by_interval]
        if not len(alive):
            break
        same = interval[1:] == interval[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        alive, interval = alive[shared], interval[shared]
        if not len(alive):
            break
        interval = np.cumsum(np.concatenate([[0], interval[1:] != interval[:-1]]))
        long = n_after[alive] >= length - back
        members, of = alive[long], interval[long]
        if len(members) < 2:
            continue
        a, b = members[:-1], members[1:]
        level = powers[np.maximum(b - a, 1)]
        prefix = np.minimum(table[level, a], table[level, np.maximum(b - 2**level, 0)])
        repeat = (of[1:] == of[:-1]) & (prefix >= length - back)
        hit = np.unique(np.concatenate([a[repeat], b[repeat]]))
        furthest[hit] = back
        nearest[hit] = np.where(nearest[hit] < 0, back, nearest[hit])
    out = np.empty((2, n), np.int64)
    out[:, order] = furthest, nearest
    return out[0], out[1]


def _ranks(rows: np.ndarray) -> np.ndarray:
    """Rank of each row of bytes in lexicographic order."""
    words = np.ascontiguousarray(rows).view(">u8")
    order = np.lexsort(words.T[::-1])
    new = np.concatenate([[0], (words[order[1:]] != words[order[:-1]]).any(axis=1)]).cumsum()
    out = np.empty(len(rows), np.int64)
    out[order] = new
    return out


def _extend(table: pa.Table, length: int) -> pa.Table:
    """Spans of repeats around the occurrences of some anchors."""
    table = table.combine_chunks()
    n, most = len(table), length - ANCHOR
    text = Texts(table.column("text").chunk(0)) if n else None
    at = table.column("left").to_numpy().astype(np.int64)
    sizes = np.diff(text.bounds)
    padded = np.concatenate([text.data, np.zeros(length + most, np.uint8)])
    spot = text.bounds[:-1] + at
    after, before = np.zeros((n, length), np.uint8), np.zeros((n, most), np.uint8)
    for k in range(0, n, 4096):
        rows = slice(k, k + 4096)
        take = np.arange(length)[None, :]
        after[rows] = np.where(take < (sizes - at)[rows, None], padded[spot[rows, None] + take], 0)
        take = np.arange(most)[None, :]
        before[rows] = np.where(take < at[rows, None], padded[np.maximum(spot[rows, None] - 1 - take, 0)], 0)
    group = np.unique(table.column("anchor").to_numpy(), return_inverse=True)[1]
    furthest, nearest = extend_backwards(group, after, before, sizes - at, at)
    found = furthest >= 0
    place = (table.column("start").to_numpy() + at)[found]
    return pa.table({"node": table.column("node").to_numpy()[found], "start": place - furthest[found], "end": place - nearest[found] + length})


def contexts(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """``parts`` (node, anchor, start, left, size, crowded) with their ``text``."""
    columns = ["anchor", "start", "left", "size", "crowded"]
    per_node = parts.groupBy("node").agg(F.collect_list(F.struct(*columns)).alias("parts"))
    chosen = docs.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(per_node, "node")
    texts = docs.alias("d").join(chosen.alias("c"), F.expr("d.node = c.node AND d.doc_id <=> c.doc_id")).select("d.node", "d.text", "c.parts")
    with_text = F.transform("parts", lambda p: F.struct(*[p[c].alias(c) for c in columns if c != "size"], F.substr(F.col("bytes"), p["start"] + 1, p["size"]).alias("text")))
    return texts.withColumn("bytes", F.col("text").cast("binary")).select("node", F.inline(with_text))


def strings_around(around: DataFrame, length: int, width: int, run: int) -> DataFrame:
    """Hashes of runs of ``run`` strings of ``length`` bytes that have an anchor.

    Strings are numbered by how far before the anchor they start. ``lows`` of
    ``around`` has the first numbers of the parts of ``width`` strings to look
    at. ``inner`` is a hash of what all strings of a run have in common,
    ``outer`` of all they cover, and ``start`` and ``end`` are its place.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in steps(batches):
            lows = rows.column("lows")
            owner = np.repeat(np.arange(len(rows)), lows.value_lengths().to_numpy())
            parts = lows.flatten().to_numpy()
            for k in range(0, len(parts), 10_000):
                part = parts[k : k + 10_000].astype(np.int64)
                low = (part[:, None] + np.arange(0, width, run)[None, :]).ravel()
                row = np.repeat(owner[k : k + 10_000], len(low) // len(part))
                high = np.minimum(np.minimum(low + run, np.repeat(part + width, len(low) // len(part))) - 1, length - ANCHOR)
                left = rows.column("left").to_numpy()[row].astype(np.int64)
                at = texts.bounds[row] + left
                # The strings that lie within the text.
                least, most = np.maximum(low, length - (texts.bounds[row + 1] - at)), np.minimum(high, left)
                some = least <= most
                low, high, row, at, least, most, left = (x[some] for x in (low, high, row, at, least, most, left))
                inner = mixed(texts.hashes(at - low, at + length - high) + low.astype(np.uint64), 31)
                outer = mixed(texts.hashes(at - most, at + length - least) + (least * length + most).astype(np.uint64), 32)
                start = rows.column("start").to_numpy()[row].astype(np.int64)
                place = start + left
                yield pa.RecordBatch.from_arrays(
                    [pa.array(inner.view(np.int64)), pa.array(outer.view(np.int64)), pa.array(rows.column("node").to_numpy()[row]), pa.array(place.astype(np.int32)),
                     pa.array(low.astype(np.int32)), pa.array(place - most), pa.array(place - least + length)],
                    names=["inner", "outer", "node", "place", "low", "start", "end"],
                )

    return around.select("node", "start", "left", "text", "lows").mapInArrow(cut, "inner long, outer long, node long, place int, low int, start long, end long")


def crowded_spans(around: DataFrame, length: int = LENGTH) -> DataFrame:
    """node, start and end of the repeats at the occurrences of crowded anchors in ``around``, made by ``contexts``.

    Only counts per string are aggregated, so no task holds all occurrences
    of one.
    """
    width = length - ANCHOR + 1
    third = -(-width // 3)
    spans, left = None, around.withColumn("lows", F.array(F.lit(0)))
    for whole, run in ((width, third), (third, RUN), (RUN, 1)):
        strings = strings_around(left, length, whole, run).checkpoint()
        kinds = strings.groupBy("outer").agg(F.count("*").alias("n"), F.min("inner").alias("inner"), F.min(F.struct("node", "place", "low")).alias("one"))
        twice = strings.join(kinds.where("n > 1").select("outer"), "outer", "left_semi").select("node", "start", "end")
        spans = twice if spans is None else spans.unionByName(twice)
        # One of each whole run that has something in common with another goes on in smaller runs.
        shared = kinds.groupBy("inner").count().where("count > 1").select("inner")
        lows = kinds.join(shared, "inner", "left_semi").select("one.*").groupBy("node", "place").agg(F.collect_list("low").alias("lows"))
        left = around.withColumn("place", F.col("start") + F.col("left")).join(lows, ["node", "place"]).drop("place")
    return spans


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """node and spans (start and end in bytes, in order, overlapping or not) of all repeats in ``docs`` (doc_id, node, text).

    ``node`` is a hash of the text. Equal texts count once here: whether a
    text occurs twice as a whole is for the caller to see.
    """
    every = find_anchors(docs.select("node", "text").where(F.octet_length("text") >= length), length).checkpoint()
    # Where all that the strings of an anchor cover occurs twice, it is a repeat as a whole.
    kinds = every.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("node", "start", "left", "size")).alias("one")).checkpoint()
    whole = every.join(kinds.where("n > 1").select("around"), "around", "left_semi").select("node", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("size")).cast("long").alias("end"))

    # Else it is compared with one of every other kind that has the anchor.
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor", (F.col("kinds") > GROUP).alias("crowded"))
    unlike = contexts(docs, kinds.join(several, "anchor").select("anchor", "one.*", "crowded")).checkpoint()
    few, many = unlike.groupBy().agg(F.count_if(~F.col("crowded")), F.count_if("crowded")).first()
    in_groups = unlike.where("NOT crowded").withColumn("group", F.pmod("anchor", F.lit(max(1, -(-few // GROUP)))))
    spans = whole.unionByName(in_groups.groupBy("group").applyInArrow(lambda table: _extend(table, length), "node long, start long, end long"))
    if many:
        spans = spans.unionByName(crowded_spans(unlike.where("crowded"), length))
    return spans.groupBy("node").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _kept(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """What is left of a text, and the number of separate parts removed."""
    kept, at, removed = [], 0, 0
    reach = -1
    for span in spans:
        if span["start"] > reach:
            kept.append(data[at : span["start"]])
            removed += 1
        reach = max(reach, span["end"])
        at = min(reach, len(data))
    kept.append(data[at:])
    return b"".join(kept), removed


def without_repeats(docs: DataFrame, *columns: str, length: int = LENGTH) -> DataFrame:
    """``row`` (the given columns), n_bytes, n_removed, n_spans, kept_sha256 and ``kept``, the bytes left of each text.

    Every byte covered by a string of ``length`` bytes that also starts elsewhere, in
    the same or another document, goes, in all places where it occurs. Null
    counts as empty; shorter texts stay whole.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    with shuffles_removed(docs.sparkSession):
        spans = repeated_spans(texts.select("doc_id", "node", "text"), length)
    copies = texts.groupBy("node").agg(F.count("*").alias("copies"))
    marks = copies.join(spans, "node", "left").where("copies > 1 OR spans IS NOT NULL").select(
        "node", F.when(F.col("copies") > 1, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(2**31).cast("long").alias("end")))).otherwise(F.col("spans")).alias("spans")
    )
    joined = texts.join(marks, "node", "left").select("row", F.col("text"), F.when(F.octet_length("text") >= length, F.col("spans")).alias("spans"))
    row = joined.schema["row"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in steps(batches):
            whole = texts.data.tobytes()
            bounds = texts.bounds.tolist()
            made = [_kept(whole[a:b], s or []) for a, b, s in zip(bounds, bounds[1:], rows.column("spans").to_pylist())]
            size = np.diff(texts.bounds)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array(size), pa.array(size - np.array([len(k) for k, _ in made])), pa.array([n for _, n in made], pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k, _ in made]), pa.array([k for k, _ in made], pa.binary())],
                names=["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return joined.mapInArrow(cut, f"row {row}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeats taken out of ``text`` and ``n_chars`` counted anew; a character cut in two goes."""
    cut = without_repeats(docs, *docs.columns, length=length)
    text = F.when(F.col("row.text").isNotNull(), F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("clean")))
    whole = cut.withColumn("clean", decoded("kept")).withColumn("new", text)
    return whole.select(*[F.col("new").alias("text") if c == "text" else F.length("new").cast("long").alias(c) if c == "n_chars" else F.col(f"row.`{c}`") for c in docs.columns])


def decoded(column: str) -> Column:
    """Text of UTF-8 bytes, without what is no character."""
    return F.replace(F.make_valid_utf8(F.col(column).cast("string")), F.lit("�"), F.lit(""))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is removed from every document of a folder of tables."""
    return without_repeats(tables.load(spark, base_dir, "documents"), "doc_id").select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
