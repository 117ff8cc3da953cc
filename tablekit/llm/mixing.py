"""Mixing sources to target weights by dependent rounding.

Every source is to give a share of the mix, so each of its documents gets the
same fractional number of copies. Dependent rounding makes these numbers
whole without changing what the source gives: two documents exchange words,
in a random direction, until one of them has a whole number of copies, and
the other goes on with the rest. Groups of documents are rounded side by
side, their left-overs meet in the next level of a tree, and at most one
document of a source is rounded by itself in the end.

Documents that hold over a thousandth of their source's words, of which there
are fewer than a thousand, go first, the largest leading; what each gains or
loses is spread over all smaller ones. So the final error is that of a small
document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.llm.settings import prepare

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Most copies of a document.
MOST = 2.0
#: Documents rounded in one group of the tree.
GROUP = 4000


def word_count(text: str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5, most: float = MOST) -> DataFrame:
    """source, source_size and target: ``total`` times all words, shared by weight.

    Sources take the weights in order of their names by code point, null last.
    A target stops at ``most`` times its source's size; the excess goes to the
    others by weight until none is above. With v = most * size / weight, the
    stopped sources are the first in order of v, so one running sum finds them.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    weighted = per_source.withColumn("weight", weight).withColumn("most", most * F.col("source_size"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    # What one unit of weight gets if this source and all with more room aren't stopped.
    left = total * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    leveled = weighted.withColumn("level", left / open_weight).withColumn("stopped", F.col("level") * F.col("weight") > F.col("most"))
    final = F.min(F.when(~F.col("stopped"), F.struct(F.col("most") / F.col("weight"), F.col("level")))).over(everything)
    return leveled.withColumn("final", final["level"]).select(
        "source", "source_size", F.coalesce(F.least("most", F.col("final") * F.col("weight")), "most").alias("target")
    )


def round_large(sizes: np.ndarray, copies: float, rest: float, chance: np.ndarray, most: float = MOST) -> tuple[np.ndarray, float]:
    """Whole copies of documents given in falling order of size, and the copies left for all smaller ones.

    ``rest`` is the words of the smaller documents, ``chance`` a uniform
    number per document. Each document goes up or down at random, so that its
    mean stays; the words it takes or leaves come from all that follow. Where
    these can't balance one of the two, it is the other.
    """
    out = np.zeros(len(sizes), np.int64)
    after = np.concatenate([np.cumsum(sizes[::-1])[::-1][1:], [0]]) + rest
    for k, size in enumerate(sizes):
        low = np.floor(copies)
        options = []
        for whole in (low, low + 1):
            spread = copies + (copies - whole) * size / after[k] if after[k] else copies
            options.append((abs(spread - min(max(spread, 0.0), most)) * after[k] + (abs(copies - whole) * size if not after[k] else 0.0), whole, spread))
        down, up = options
        if copies == low or up[1] > most:
            chosen = down
        elif abs(down[0] - up[0]) > 1e-9 * max(size, 1):
            chosen = min(down, up)
        else:
            chosen = up if chance[k] < copies - low else down
        out[k] = int(chosen[1])
        copies = min(max(chosen[2], 0.0), most)
    return out, copies


def round_pairs(sizes: np.ndarray, copies: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Copies after each document in turn has exchanged words with the one left over: all but one are whole."""
    out = copies.astype(float).copy()
    held = -1
    for k in range(len(out)):
        if out[k] == np.floor(out[k]):
            continue
        if held < 0:
            held = k
            continue
        a, b = sizes[held], sizes[k]
        a_low, b_low = np.floor(out[held]), np.floor(out[k])
        # Words that can move to the one held, and from it.
        gain = min((a_low + 1 - out[held]) * a, (out[k] - b_low) * b)
        loss = min((out[held] - a_low) * a, (b_low + 1 - out[k]) * b)
        moved = gain if chance[k] * (gain + loss) < loss else -loss
        up = moved > 0
        a_left = (a_low + 1 - out[held]) * a if up else (out[held] - a_low) * a
        b_left = (out[k] - b_low) * b if up else (b_low + 1 - out[k]) * b
        if b_left <= a_left:  # k becomes whole
            out[k] = b_low if up else b_low + 1
            out[held] = min(max(out[held] + moved / a, a_low), a_low + 1)
            if out[held] in (a_low, a_low + 1):
                held = -1
        else:
            out[held] = a_low + 1 if up else a_low
            out[k] = min(max(out[k] - moved / b, b_low), b_low + 1)
            held = k if out[k] not in (b_low, b_low + 1) else -1
    return out


def _chance(pdf: pd.DataFrame, seed: int) -> np.ndarray:
    """Uniform numbers that depend on the rows alone, so that reruns agree."""
    return np.random.default_rng([seed, int(pdf["order"].iloc[0]) & 0x7FFFFFFF, len(pdf)]).random(len(pdf))


def _pair_off(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pair(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "order"], ascending=[False, True])
        return pdf.assign(copies=round_pairs(pdf["size"].to_numpy(float), pdf["copies"].to_numpy(), _chance(pdf, seed))).drop(columns="part")

    return pair


def mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5, most: float = MOST) -> DataFrame:
    """Each row of ``sizes`` (doc_id, source, size; no nulls in size) with source_size, target and ``copies``.

    ``copies`` is a whole number from 0 to ``most``. A document without words
    gets none. Equal rows count one by one. The same rows always give the same
    result. One level of the tree holds a group's worth fewer rows than the
    one before; each is written to the checkpoint folder.
    """
    prepare(sizes.sparkSession)
    id_type = sizes.schema["doc_id"].dataType
    known = sizes.select(F.col("doc_id").cast("string"), "source", "size", F.xxhash64("doc_id", "source", "size").alias("order")).checkpoint()
    targets = source_targets(known, weights, total, most).checkpoint()
    rows = known.join(targets, known["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    large = F.col("size") * 1000 > F.col("source_size")

    big = rows.where(large)
    big_words = big.groupBy("source").agg(F.sum("size").alias("big_words"))
    names = "doc_id string, source string, size bigint, `order` bigint, source_size bigint, target double, copies double"

    def lead(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "order"], ascending=[False, True])
        words = int(pdf["source_size"].iloc[0])
        whole, spread = round_large(pdf["size"].to_numpy(float), pdf["target"].iloc[0] / words, words - float(pdf["size"].sum()), _chance(pdf, 1), most)
        return pdf.assign(copies=whole.astype(float), spread=spread)

    led = big.groupBy("source").applyInPandas(lead, f"{names}, spread double").checkpoint()
    rest = led.groupBy("source").agg(F.first("spread").alias("spread"))
    small = rows.where(~large)
    level = (
        small.join(rest, small["source"].eqNullSafe(rest["source"]), "left").drop(rest["source"])
        .withColumn("copies", F.when(F.col("size") > 0, F.coalesce("spread", F.col("target") / F.col("source_size"))).otherwise(0.0))
        .drop("spread")
    )
    columns = ["doc_id", "source", "size", "order", "source_size", "target", "copies"]
    level, done, depth = level.select(*columns), [led.select(*columns)], 0
    while True:
        open_rows = level.where(F.col("copies") != F.floor("copies"))
        done.append(level.where(F.col("copies") == F.floor("copies")))
        most_rows = open_rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        if most_rows <= 1:
            # Nearest whole number for the one document left of a source.
            done.append(open_rows.withColumn("copies", F.round("copies")))
            break
        groups = -(-most_rows // GROUP)
        level = (
            open_rows.withColumn("part", F.pmod(F.xxhash64("order", F.lit(depth)), F.lit(groups)))
            .groupBy("source", "part").applyInPandas(_pair_off(2 + depth), names).select(*columns).checkpoint()
        )
        depth += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select(F.col("doc_id").cast(id_type), "source", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows that agree in doc_id, source and text are dealt with as one document
    of their joint size and all taken equally often.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.xxhash64("doc_id", "text").alias("doc_id"), "source", word_count("text").alias("words"),
    )
    key = ["doc_id", "source", "words"]
    joint = sized.groupBy(*key).agg((F.count("*") * F.col("words")).alias("size"))
    dealt = mix(joint.select("doc_id", "source", "size"))
    copies = joint.alias("j").join(
        dealt.where("copies > 0").alias("d"), [F.col(f"j.{k}").eqNullSafe(F.col(f"d.{k}")) for k in ("doc_id", "source", "size")]
    ).select(*[f"j.{k}" for k in key], "copies")
    taken = sized.alias("a").join(copies.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key])
    return taken.select("a.row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of every document of a folder of tables."""
    docs = tables.load(spark, base_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix(docs).withColumn("taken", F.col("copies") * F.col("size")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
