"""Document quality as a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root to a
leaf becomes a rule, a conjunction of comparisons on the text's statistics.
A lasso logistic regression gives most rules the weight 0, and the rest are
compiled into one Spark column, so scoring needs no model files and no
Python beyond the counting of the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.llm.settings import prepare
from tablekit.llm.text_statistics import rates, with_statistics

#: A comparison: feature name, True for "greater than" (else "at most"), threshold.
Test = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctive rules; ``probability`` is their logistic score."""

    intercept: float
    rules: tuple[tuple[tuple[Test, ...], float], ...]

    def probability(self, features: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for tests, weight in self.rules:
            total = total + F.when(holds(tests, features), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def holds(tests: tuple[Test, ...], features: dict[str, Column]) -> Column:
    """Whether every comparison of a rule is true."""
    out = F.lit(True)
    for name, above, cut in tests:
        out = out & ((features[name] > cut) if above else (features[name] <= cut))
    return out


def tree_paths(description: str, names: list[str]) -> list[tuple[Test, ...]]:
    """The distinct root-to-leaf conjunctions in the printed form of a Spark tree ensemble."""
    paths: dict[tuple[Test, ...], None] = {}
    stack: list[tuple[int, Test]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if found := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            stack = [x for x in stack if x[0] < depth]
            stack.append((depth, (names[int(found[1])], found[2] == ">", float(found[3]))))
        elif "Predict:" in line:
            tests = tuple(sorted({x[1] for x in stack if x[0] < depth}))
            if tests:
                paths.setdefault(tests)
        elif "Tree" in line:
            stack = []
    return list(paths)


def fit(labelled: DataFrame, features: dict[str, Column], trees: int = 24, depth: int = 3, penalty: float = 0.0005) -> RuleEnsemble:
    """Learn from all rows of ``labelled``, which has the features' columns and ``label`` (0 or 1).

    Without rows of both labels the ensemble has no rules and a smoothed
    constant probability.
    """
    names = list(features)
    rows = labelled.select(*[features[n].alias(n) for n in names], F.col("label").cast("double").alias("label"))
    good, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if good in (0, total):
        return RuleEnsemble(4.0 if good else (-4.0 if total else 0.0), ())
    data = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("features", "label", *names)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=11).fit(data)
    paths = tree_paths(forest.toDebugString, names)
    own = {n: F.col(n) for n in names}
    marks = F.array(*[holds(p, own).cast("double") for p in paths])
    chosen = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        data.select(array_to_vector(marks).alias("features"), "label")
    )
    weights = chosen.coefficients.toArray()
    return RuleEnsemble(float(chosen.intercept), tuple((p, float(w)) for p, w in zip(paths, weights) if w))


def in_fold(doc_id: str, fold: int, folds: int = 5) -> Column:
    """Whether the document's id, as text, falls into a fold; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == fold


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    The ensemble learns from labelled documents outside fold 0 of five; a
    document labelled more than once counts once, with its highest label,
    and null labels are left out. Texts are scored whole; a null or empty
    text has all statistics 0 and gets the score those imply.
    """
    prepare(docs.sparkSession)
    counted = with_statistics(docs, "doc_id").select("row.doc_id", "statistics").checkpoint()
    marked = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = fit(counted.where(~in_fold("doc_id", 0)).join(marked, "doc_id"), rates())
    return counted.select(
        "doc_id", in_fold("doc_id", 0).alias("held_out"), model.probability(rates()).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document of a folder of tables."""
    return score_quality(tables.load(spark, base_dir, "documents"), tables.load(spark, base_dir, "labels"))
