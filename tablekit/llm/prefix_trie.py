"""The trie of how conversations begin: which share their first turns, and what storing those once would save.

Conversations are dealt into shards by ranges of their ids. A shard has a
bitset of its conversations for every turn at every position. Going down
depth first, the bitset of a node and that of a turn intersect in the bitset of
a child. Their bits counted are its members; the conversations that end there
are its end list.

Shards know nodes by a digest of the turns from the root, so their counts can be
added up. What a node sums over its subtree comes from the shard that holds the
smallest member of each node below: there a subtree is one run of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.settings import prepare

ROOT = bytes(16)
#: Conversations of a shard.
SHARD = 1000

_NODES = "shard long, place int, subtree int, parent int, node binary, parent_node binary, depth int, conv_id long, n_convs long, n_bytes long, ends string"


def turn_digests(turns: DataFrame) -> DataFrame:
    """conv_id, turn, ``digest`` of role and text, and ``n_bytes`` of the text; a null role or text is empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    return turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))


def grow(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> list[tuple]:
    """The trie of some conversations in preorder.

    ``ids`` are in rising order; ``turns`` and ``sizes`` have the digest and
    the bytes of every turn. Rows are place of the parent, node, parent node,
    depth, bitset of members, bytes of the last turn, and bitset of the members
    that end there.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for k, own in enumerate(turns):
        bit = 1 << k
        ended[len(own)] = ended.get(len(own), 0) | bit
        for at in enumerate(own):
            postings[at] = postings.get(at, 0) | bit
    rows = []
    open_nodes = [((1 << len(ids)) - 1, 0, ROOT, ROOT, -1, 0)] if ids else []
    while open_nodes:
        members, depth, node, above, parent, n_bytes = open_nodes.pop()
        ends = members & ended.get(depth, 0)
        place = len(rows)
        rows.append((parent, node, above, depth, members, n_bytes, ends))
        rest = members ^ ends
        while rest:
            first = (rest & -rest).bit_length() - 1
            turn = turns[first][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            open_nodes.append((child, depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest(), node, place, sizes[first][depth]))
    return rows


def _listed(bits: int, ids: list[int]) -> str | None:
    """Ids of the set bits in order, comma-joined; None if there are none."""
    out = []
    while bits:
        low = bits & -bits
        out.append(str(ids[low.bit_length() - 1]))
        bits ^= low
    return ",".join(out) or None


def shard_nodes(conversations: DataFrame) -> DataFrame:
    """The nodes of every shard. ``conversations`` (conv_id, turns) is sorted by conv_id, and so are its partitions."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                part = batch.slice(at, SHARD)
                ids, turns = part.column("conv_id").to_pylist(), part.column("turns").to_pylist()
                rows = grow(ids, [[t["digest"] for t in own] for own in turns], [[t["n_bytes"] for t in own] for own in turns])
                subtree = [1] * len(rows)
                for k in range(len(rows) - 1, 0, -1):
                    subtree[rows[k][0]] += subtree[k]
                parents, nodes, above, depths, members, sizes, ends = zip(*rows)
                first = [ids[(m & -m).bit_length() - 1] for m in members]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[0]] * len(rows), pa.int64()), pa.array(range(len(rows)), pa.int32()), pa.array(subtree, pa.int32()), pa.array(parents, pa.int32()),
                     pa.array(nodes, pa.binary()), pa.array([None if p < 0 else a for p, a in zip(parents, above)], pa.binary()), pa.array(depths, pa.int32()),
                     pa.array(first, pa.int64()), pa.array([m.bit_count() for m in members], pa.int64()), pa.array(sizes, pa.int64()), pa.array([_listed(e, ids) for e in ends], pa.string())],
                    names=["shard", "place", "subtree", "parent", "node", "parent_node", "depth", "conv_id", "n_convs", "n_bytes", "ends"],
                )

    return conversations.mapInArrow(find, _NODES)


def end_digests(nodes: DataFrame) -> DataFrame:
    """node and ``ends_sha256`` of its end lists, joined in order of the shards.

    A digest has to be taken from start to end, so all lists of a node pass
    through one task, one after the other; none are held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, made = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if key == node:
                    made.update(b",")
                else:
                    if node is not None:
                        done.append((node, made.hexdigest()))
                    node, made = key, hashlib.sha256()
                made.update(ends.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done])], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([made.hexdigest()])], names=["node", "ends_sha256"])

    lists = nodes.where("ends IS NOT NULL").select("node", "shard", "ends")
    return lists.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends").mapInArrow(digest, "node binary, ends_sha256 string")


def _subtree_sums(table: pa.Table) -> pa.Table:
    """What each node of one shard sums over its subtree, and the smallest member of its parent."""
    table = table.sort_by("place")
    after = np.arange(len(table)) + table.column("subtree").to_numpy()
    out = {"node": table.column("node")}
    for name in ("leaf", "saved"):
        total = np.concatenate([[0], np.cumsum(table.column(name).to_numpy())])
        out[name] = total[after] - total[:-1]
    parent = table.column("parent").to_numpy()
    out["parent_conv_id"] = pa.array(table.column("conv_id").to_numpy()[np.maximum(parent, 0)], mask=parent < 0)
    return pa.table(out)


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are in order of ``turn``, null first, and then of their content.
    ``conv_ids`` (conv_id) can name conversations without turns. Columns:
    ``conv_id``, the smallest member; ``depth``, the number of turns;
    ``parent_conv_id``; ``n_convs``, all conversations that begin so;
    ``n_children``; and over the subtree, the node included, ``n_leaves`` and
    ``saved_tokens``, bytes of texts saved if each node's last text were stored
    once. ``ends_sha256`` is a digest of the conversations that end there.
    Turns without a conv_id belong to no conversation. Without any
    conversation there is no row.
    """
    prepare(turns.sparkSession, SHARD)
    rows = turn_digests(turns)
    if conv_ids is not None:
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields[1:]]
        rows = rows.unionByName(conv_ids.select(F.col("conv_id").cast("long"), *nothing))
    # Written once, as dealing out ranges reads its input twice.
    rows = rows.where("conv_id IS NOT NULL").checkpoint()
    listed = F.array_sort(F.collect_list(F.when(F.col("digest").isNotNull(), F.struct("turn", "digest", "n_bytes"))))
    conversations = rows.repartitionByRange("conv_id").groupBy("conv_id").agg(listed.alias("turns")).sortWithinPartitions("conv_id")
    nodes = shard_nodes(conversations).checkpoint()

    merged = nodes.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("parent_node").alias("parent_node"))
    children = merged.where("parent_node IS NOT NULL").groupBy(F.col("parent_node").alias("node")).agg(F.count("*").alias("n_children"))
    known = merged.drop("parent_node").join(children, "node", "left").join(end_digests(nodes), "node", "left").select(
        "node", F.col("conv_id").alias("smallest"), F.col("n_convs").alias("members"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    ).checkpoint()

    own = F.col("conv_id") == F.col("smallest")
    placed = nodes.join(known, "node").select(
        "shard", "place", "subtree", "parent", "node", F.col("smallest").alias("conv_id"),
        F.when(own & (F.col("n_children") == 0), 1).otherwise(0).cast("long").alias("leaf"),
        F.when(own, (F.col("members") - 1) * F.col("n_bytes")).otherwise(0).cast("long").alias("saved"),
    )
    parts = placed.groupBy("shard").applyInArrow(_subtree_sums, "node binary, leaf long, saved long, parent_conv_id long")
    sums = parts.groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.max("parent_conv_id").alias("parent_conv_id"))
    depths = nodes.groupBy("node").agg(F.first("depth").cast("long").alias("depth"))
    return known.join(sums, "node").join(depths, "node").select(
        F.col("smallest").alias("conv_id"), "depth", "parent_conv_id", F.col("members").alias("n_convs"), "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
