"""Quality rules: fixed limits on text statistics, and an isolation forest for what they miss.

An isolation forest cuts the space of statistics at random; documents that a
few cuts set apart are anomalous. The cuts are drawn on a bounded sample of
labelled documents, in those statistics by which bad documents stand out there.
The threshold is calibrated on all labelled documents, and
rejecting a good one counts as much as missing several bad ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.llm.settings import prepare
from tablekit.llm.text_statistics import rates, with_statistics

#: A rate is used if this share of bad documents lies outside the middle 99 percent of good ones.
#: Others vary as freely among good documents, and would make those look anomalous too.
STANDS_OUT = 0.1


@dataclass(frozen=True)
class Forest:
    """Random cuts in heap order: node k has the children 2k + 1 and 2k + 2; ``paths`` is the path length at a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    paths: np.ndarray
    usual: float
    depth: int

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; near 1 where few cuts isolate a row."""
        total = np.zeros(len(rows))
        at = np.arange(len(rows))
        for feature, cut, paths in zip(self.feature, self.cut, self.paths):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                inner = feature[node] >= 0
                right = rows[at, np.maximum(feature[node], 0)] > cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += paths[node]
        return 2.0 ** (-total / max(len(self.feature), 1) / self.usual)


def _mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a random tree of n rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow(sample: np.ndarray, trees: int = 96, rows: int = 256, seed: int = 5) -> Forest:
    """Isolation trees, each over ``rows`` random rows of the sample."""
    draw = np.random.default_rng(seed)
    rows = min(rows, len(sample))
    depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
    nodes = 2 ** (depth + 1) - 1
    feature, cut, paths = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))

    def split(tree: int, node: int, part: np.ndarray, level: int) -> None:
        spread = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 else ()
        if level == depth or not len(spread):
            paths[tree, node] = level + _mean_path(len(part))
            return
        f = feature[tree, node] = draw.choice(spread)
        cut[tree, node] = c = draw.uniform(part[:, f].min(), part[:, f].max())
        split(tree, 2 * node + 1, part[part[:, f] <= c], level + 1)
        split(tree, 2 * node + 2, part[part[:, f] > c], level + 1)

    for tree in range(trees if len(sample) else 0):
        split(tree, 0, sample[draw.choice(len(sample), rows, replace=False)], 0)
    return Forest(feature, cut, paths, max(_mean_path(rows), 1.0), depth)


@dataclass(frozen=True)
class Rules:
    """The rates that a forest looks at, and the anomaly above which it rejects a document."""

    names: tuple[str, ...]
    forest: Forest
    threshold: float


def telling(sample: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Numbers of the columns by which the rows that aren't ``good`` stand out."""
    if not good.any() or good.all():
        return np.zeros(0, np.int64)
    low, high = np.quantile(sample[good], [0.005, 0.995], axis=0)
    outside = (sample[~good] < low) | (sample[~good] > high)
    return np.flatnonzero(outside.mean(axis=0) >= STANDS_OUT)


def with_anomaly(counted: DataFrame, names: tuple[str, ...], forest: Forest) -> DataFrame:
    """Adds the column ``anomaly`` to rows that have ``statistics``; only the rates in ``names`` go to Python."""

    @F.arrow_udf("double")
    def anomaly(values: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(names))))

    features = rates()
    return counted.withColumn("anomaly", anomaly(F.array(*[features[n] for n in names])) if names else F.lit(0.0))


def base_failed() -> F.Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    s = F.col("statistics")
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def calibrate(counted: DataFrame, labels: DataFrame, sample_rows: int = 20_000, good_weight: float = 10.0) -> Rules:
    """Fit the rules to labelled documents that pass the fixed limits.

    ``sample_rows`` bounds the labelled rows on which cuts are drawn. The
    threshold rejects the largest share of bad documents less
    ``good_weight`` times the share of good ones, over all that are labelled;
    among equal thresholds it is the middle one. Unless documents of both
    labels exist, nothing is rejected.
    """
    marked = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("label"))
    known = counted.select(F.col("row.doc_id").alias("doc_id"), "statistics").where(~base_failed()).join(marked, "doc_id").checkpoint()
    features = rates()
    # A bound on a hash leaves about ``sample_rows`` in all, however many tasks there are.
    share = min(1.0, sample_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) < int(share * 2**30)).select("label", *[c.alias(n) for n, c in features.items()])
    sample = np.array(sorted(map(tuple, picked.collect())), float).reshape(-1, len(features) + 1)
    chosen = telling(sample[:, 1:], sample[:, 0] > 0)
    names, forest = tuple(np.array(list(features))[chosen].tolist()), grow(sample[:, 1:][:, chosen])
    # One count per thousandth of the anomaly and label, whatever the number of documents.
    bins = with_anomaly(known, names, forest).groupBy("label", F.ceil(F.col("anomaly") * 1000).alias("bin")).count()
    counts = np.zeros((2, 1002))
    for label, at, n in bins.collect():
        counts[int(label > 0), int(at)] += n
    if not counts.sum(axis=1).all():
        return Rules(names, forest, 1.0)
    above = (counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)) / counts.sum(axis=1, keepdims=True)
    gain = above[0] - good_weight * above[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return Rules(names, forest, float(best[len(best) // 2]) / 1000)


def judge(counted: DataFrame, rules: Rules) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to rows that have ``row`` and ``statistics``."""
    scored = with_anomaly(counted, rules.names, rules.forest).withColumn("base_failed", base_failed())
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= rules.threshold))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, unchanged.

    Null and empty texts have no words and go. Equal rows get equal verdicts.
    """
    prepare(docs.sparkSession)
    counted = with_statistics(docs, *docs.columns).checkpoint()
    return judge(counted, calibrate(counted, labels)).where("kept").select("row.*")


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document of a folder of tables."""
    prepare(spark)
    counted = with_statistics(tables.load(spark, base_dir, "documents"), "doc_id").checkpoint()
    judged = judge(counted, calibrate(counted, tables.load(spark, base_dir, "labels")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *[f"statistics.{n}" for n in names], "base_failed", "kept", "anomaly")
