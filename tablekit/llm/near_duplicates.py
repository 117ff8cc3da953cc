"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

Each shingle of a document arrives at random times, the more often the more
often it occurs, and every arrival claims one register of the signature that
no earlier one has. Equal registers of two documents estimate their
probability Jaccard similarity. Arrivals are drawn in rounds, and a shingle
drops out once it comes later than all registers' holders.

Where shingles repeat, a second signature counts each of them once. It
estimates the Jaccard similarity of the sets, however often a line repeats in
one of two copies.

Documents that share a band of registers are candidates. They are gathered
into clusters, and inside a cluster the exact Jaccard similarity of the sets
of shingles decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.llm.components import components
from tablekit.llm.settings import prepare, shuffles_removed
from tablekit.llm.words import Texts, mixed, shingles, steps

WORDS, SIMILARITY = 5, 0.8
#: With 40 bands of 8 registers, documents 0.8 alike share a band in 999 of 1000 cases, those 0.3 alike in 3.
BANDS, ROWS = 40, 8
#: Documents, and characters of text, compared in one group.
GROUP, GROUP_CHARS = 1000, 4_000_000
#: Documents of a large cluster that all its groups are compared with first.
PIVOTS = 50


def weighted_shingles(texts: Texts, size: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles in order of text and hash, how often each occurs, and each text's first (one more at the end)."""
    made, of = shingles(*texts.words(), size)
    order = np.lexsort((made, of))
    made, of = made[order], of[order]
    new = np.flatnonzero(np.concatenate([[True], (made[1:] != made[:-1]) | (of[1:] != of[:-1])])) if len(made) else np.zeros(0, np.int64)
    return made[new], np.diff(np.append(new, len(made))), np.searchsorted(of[new], np.arange(len(texts) + 1))


def signatures(elements: np.ndarray, weights: np.ndarray, first: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """A row of registers per text, each with the hash of the shingle that arrived first; 0 for a text without any."""
    n = len(first) - 1
    times = np.full(n * registers, np.inf)
    held = np.zeros(n * registers, np.uint64)
    text = np.repeat(np.arange(n), np.diff(first))
    at, passed, drawn, width = np.arange(len(elements)), np.zeros(len(elements)), 0, 1
    while len(at):
        # The next ``width`` arrivals of every shingle that still can be first somewhere.
        seeds = elements[at][:, None] + np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
        chance = mixed(seeds, 11)
        gaps = -np.log(((chance >> np.uint64(12)).astype(float) + 0.5) / 2.0**52) / weights[at][:, None]
        when = passed[:, None] + np.cumsum(gaps, axis=1)
        place = text[at][:, None] * registers + (mixed(seeds, 12) % np.uint64(registers)).astype(np.int64)
        early = when < times[place]
        spots, moments, who = place[early], when[early], np.broadcast_to(elements[at][:, None], when.shape)[early]
        np.minimum.at(times, spots, moments)
        won = times[spots] == moments
        held[spots[won]] = who[won]
        latest = times.reshape(n, registers).max(axis=1)
        going = when[:, -1] < latest[text[at]]
        at, passed = at[going], when[going, -1]
        drawn += width
        width = max(1, min(256, 200_000 // max(len(at), 1)))
    return held.reshape(n, registers)


def band_keys(docs: DataFrame) -> DataFrame:
    """key and node: a hash of each band of each distinct text of ``docs`` (node, text), by sets of shingles and by their counts."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for rows, texts in steps(batches):
            elements, weights, first = weighted_shingles(texts)
            nodes = rows.column("node").to_numpy()
            fresh = []
            for k, node in enumerate(nodes.tolist()):
                if node not in seen and first[k] < first[k + 1]:
                    seen.add(node)
                    fresh.append(k)
            if not fresh:
                continue
            chosen = np.zeros(len(nodes), bool)
            chosen[fresh] = True
            inside = np.repeat(chosen, np.diff(first))
            starts = np.concatenate([[0], np.cumsum(np.diff(first)[chosen])])
            elements, weights, sizes = elements[inside], weights[inside], np.diff(starts)
            # Without a repeated shingle both signatures are the same.
            repeated = np.maximum.reduceat(weights, starts[:-1]) > 1
            counted = np.repeat(repeated, sizes)
            made = np.concatenate([
                signatures(elements, np.ones(len(elements)), starts),
                signatures(elements[counted], weights[counted], np.concatenate([[0], np.cumsum(sizes[repeated])])),
            ]).reshape(-1, BANDS, ROWS)
            signed = np.concatenate([nodes[fresh], nodes[fresh][repeated]])
            keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(signed), axis=0)
            for k in range(ROWS):
                keys = mixed(keys + made[:, :, k], 20 + k)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(signed, BANDS))], names=["key", "node"])

    return docs.mapInArrow(sign, "key long, node long")


def similar_pairs(texts: Texts, labels: np.ndarray, threshold: float = SIMILARITY, size: int = WORDS) -> list[tuple[int, int]]:
    """Pairs of texts at least ``threshold`` alike that join all classes there are, given the classes in ``labels``.

    Estimates from 128 minimum hashes set the order and rule out pairs that
    are over five standard errors below the threshold; the rest are compared
    exactly unless already joined.
    """
    made, _, first = weighted_shingles(texts, size)
    full = np.flatnonzero(np.diff(first))
    if len(full) < 2:
        return []
    sketch = np.stack([np.minimum.reduceat(mixed(made, 200 + k), first[full]) for k in range(128)], axis=1).astype(np.uint32)
    root = {label: label for label in labels.tolist()}

    def find(label: int) -> int:
        while root[label] != label:
            root[label] = root[root[label]]
            label = root[label]
        return label

    sizes = np.diff(first)
    candidates = []
    for k in range(len(full) - 1):
        alike = (sketch[k + 1 :] == sketch[k]).mean(axis=1)
        near = np.flatnonzero(alike >= threshold - 5 * (threshold * (1 - threshold) / 128) ** 0.5)
        candidates.append(np.stack([alike[near], np.full(len(near), k), k + 1 + near]))
    ranked = np.concatenate(candidates, axis=1)
    pairs = []
    for a, b in full[ranked[1:, np.argsort(-ranked[0], kind="stable")].astype(np.int64)].T.tolist():
        x, y = find(int(labels[a])), find(int(labels[b]))
        if x == y or min(sizes[a], sizes[b]) < threshold * max(sizes[a], sizes[b]):
            continue
        shared = len(np.intersect1d(made[first[a] : first[a + 1]], made[first[b] : first[b + 1]], assume_unique=True))
        if shared >= threshold * (sizes[a] + sizes[b] - shared):
            root[max(x, y)] = min(x, y)
            pairs.append((a, b))
    return pairs


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    nodes, labels = group["node"].to_numpy(), group["label"].to_numpy()
    pairs = similar_pairs(Texts(pa.array(group["text"], pa.string())), labels)
    return pd.DataFrame({"a": [labels[a] for a, _ in pairs], "b": [labels[b] for _, b in pairs]}, dtype="int64")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, class_id, class_size and node, a hash of the text, for every row of ``docs`` (doc_id, text).

    Documents belong to one class if a chain of links joins them: equal texts,
    or texts whose sets of five-word shingles have a Jaccard similarity of 0.8
    or more. ``class_id`` is the smallest doc_id of the class. Texts of fewer
    words have one shingle; null counts as empty, and texts without words are
    alike only if equal. Texts are told apart by a 64-bit hash.

    A cluster of candidates is compared in groups of bounded size. In a large
    one, all groups first share some pivots, which joins most documents of a
    true group of copies; only what is left is then compared with every group.
    """
    prepare(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    keys = band_keys(texts.select("node", "text"))
    center = F.min("node").over(Window.partitionBy("key"))
    clusters = components(keys.withColumn("center", center).where("node <> center").select(F.col("node").alias("a"), F.col("center").alias("b")))

    ids = texts.select("doc_id", "node", F.length("text").alias("chars")).checkpoint()
    members = clusters.join(ids.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("chars").alias("chars")), "node")
    sizes = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / GROUP), F.ceil(F.sum("chars") / GROUP_CHARS)).cast("int").alias("parts")
    )
    members = members.join(sizes, "component").withColumn("order", F.xxhash64("node", F.lit(1)))
    # One document per distinct text brings the text along.
    full = (
        members.alias("m").join(texts.alias("t"), F.expr("m.node = t.node AND m.doc_id <=> t.doc_id"))
        .select("m.component", "m.parts", "m.node", "m.order", "t.text").dropDuplicates(["node"]).checkpoint()
    )

    part = F.pmod("order", F.col("parts"))
    rank = F.row_number().over(Window.partitionBy("component").orderBy("order"))
    pivots = full.where("parts > 1").select("component", "node", rank.alias("rank")).where(F.col("rank") <= PIVOTS).select("node", F.lit(True).alias("pivot"))
    first = full.join(pivots, "node", "left").withColumn(
        "part", F.explode(F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part.cast("int"))))
    )
    links = first.select("component", "part", "node", F.col("node").alias("label"), "text").groupBy("component", "part").applyInPandas(_compare, "a long, b long").checkpoint()

    large = full.where("parts > 1")
    if large.limit(1).count():
        joined = components(links)
        known = large.join(joined.select("node", F.col("component").alias("found")), "node", "left").withColumn("label", F.coalesce("found", "node"))
        main = known.groupBy("component", "label").count().groupBy("component").agg(F.max_by("label", "count").alias("main"))
        known = known.join(main, "component").withColumn("left", F.col("label") != F.col("main"))
        rest = known.where("left").groupBy("component").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("rest_parts"))
        every = known.join(rest, "component").withColumn("part", part.cast("int")).withColumn("rest_part", F.pmod("order", F.col("rest_parts")).cast("int"))
        against = every.withColumn("rest_part", F.explode(F.sequence(F.lit(0), F.col("rest_parts") - 1)))
        stragglers = every.where("left").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        columns = ["component", "part", "rest_part", "node", "label", "text"]
        more = against.select(*columns).unionByName(stragglers.select(*columns)).groupBy("component", "part", "rest_part").applyInPandas(_compare, "a long, b long")
        links = links.unionByName(more)
    classes = components(links)
    labelled = ids.join(classes, "node", "left").select("doc_id", "node", F.coalesce("component", "node").alias("label"))
    return labelled.join(labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")), "label").select(
        "doc_id", "class_id", "class_size", "node", "label"
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without all but one of each class: the one with the smallest doc_id, null last.

    Of rows that agree in doc_id and text, any one may stay.
    """
    with shuffles_removed(docs.sparkSession):
        classes = near_duplicate_classes(docs.select("doc_id", "text"))
    first = classes.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first")).select("first.doc_id", "first.node")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"))
    kept = rows.alias("r").join(first.alias("f"), F.expr("r.node = f.node AND r.doc_id <=> f.doc_id"), "left_semi")
    return kept.dropDuplicates(["node"]).select("row.*")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of every document of a folder of tables."""
    with shuffles_removed(spark):
        return near_duplicate_classes(tables.load(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "class_id", "class_size")
