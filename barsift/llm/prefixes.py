"""The tree of openings that conversations share: one node per distinct sequence of first turns.

A turn becomes a key of 16 bytes, a conversation the sequence of its keys. Sequences are cut into shards by
range, so that a node's conversations lie next to each other. A shard pads its sequences to a matrix, sorts its
rows and marks where any column up to a depth changes: there a node of that depth starts. Sums between the marks
describe the nodes.

Only the nodes at a shard's edges can go on in the next shard: those above and at its first and last sequence.
They are few, and one pass over them in order joins their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsift.llm.storage import stage

#: Columns of one matrix; longer sequences go on in another with only their own rows.
COLUMNS = 8
#: Conversations whose numbers are hashed from one row of text, where a node goes over several shards.
IDS_IN_ROW = 1000
NOBODY = hashlib.sha256(b"").hexdigest()
NODE_SCHEMA = ("kind string, shard int, place int, depth long, node binary, parent binary, conv_id long, parent_conv_id long, "
               "n_convs long, n_children long, n_leaves long, saved_tokens long, size long, ends string")
JOINED_SCHEMA = ("node binary, parent binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long")
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


@dataclass
class Level:
    """All nodes of one depth in a shard, in order; ``parent`` is a place in the level above."""

    key: np.ndarray
    parent: np.ndarray
    conv_id: np.ndarray
    n_convs: np.ndarray
    ends: np.ndarray  # conversations that end here, by node and number
    ends_node: np.ndarray


def levels(ids: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> list[Level]:
    """The nodes of conversations with the given keys (two 64-bit numbers each) and numbers of turns."""
    starts = np.cumsum(sizes) - sizes
    none = np.argsort(np.where(sizes == 0, ids, np.iinfo(np.int64).max), kind="stable")[: (sizes == 0).sum()]
    found = [Level(np.zeros((1, 2), np.uint64), np.array([-1]), ids.min(keepdims=True), np.array([len(ids)]),
                   ids[none], np.zeros(len(none), np.int64))]
    rows, node = np.flatnonzero(sizes), np.zeros((sizes > 0).sum(), np.int64)
    depth = 0
    while len(rows):
        at = depth + np.arange(min(COLUMNS, sizes[rows].max() - depth))
        there = at < sizes[rows, None]
        padded = np.where(there[..., None], keys[np.minimum(starts[rows, None] + at, len(keys) - 1)], 0)
        columns = padded.reshape(len(rows), -1).T
        order = np.lexsort((ids[rows], *columns[::-1], node))
        rows, node, there, padded = rows[order], node[order], there[order], padded[order]
        change = np.ones(there.shape, bool)
        change[1:] = (padded[1:] != padded[:-1]).any(2)
        change[1:, 0] |= node[1:] != node[:-1]
        np.logical_or.accumulate(change, 1, out=change)
        for column in range(len(at)):
            depth += 1
            live = np.flatnonzero(there[:, column])
            new = change[live, column]
            first = np.flatnonzero(new)
            own, parent = ids[rows[live]], node[live[first]]
            node[live] = np.cumsum(new) - 1
            last = sizes[rows[live]] == depth
            found.append(Level(padded[live[first], column], parent, np.minimum.reduceat(own, first),
                               np.diff(np.append(first, len(live))), own[last], node[live[last]]))
        longer = sizes[rows] > depth
        rows, node = rows[longer], node[longer]
    return found


def edges(found: list[Level]) -> tuple[int, int]:
    """Down to which depth the first and the last nodes hang together from the root."""
    left = right = 0
    while left + 1 < len(found) and found[left + 1].parent[0] == 0:
        left += 1
    while right + 1 < len(found) and found[right + 1].parent[-1] == len(found[right].parent) - 1:
        right += 1
    return left, right


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes of one shard, and what it knows of the nodes at its edges."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    shard, paths = TaskContext.get().partitionId(), pa.Table.from_batches(batches)
    ids = paths["conv_id"].to_numpy()
    data = b"".join(p for chunk in paths["path"].chunks for p in chunk.to_pylist())
    sizes = np.array([len(p) // 16 for chunk in paths["path"].chunks for p in chunk.to_pylist()], np.int64)
    found = levels(ids, np.frombuffer(data, ">u8").astype(np.uint64).reshape(-1, 2), sizes)
    left, right = edges(found)
    open_ = [np.zeros(len(level.parent), bool) for level in found]
    for depth in range(left + 1):
        open_[depth][0] = True
    for depth in range(right + 1):
        open_[depth][-1] = True

    size = [(level.key[:, 1] & np.uint64(0xFFFFFFFF)).astype(np.int64) for level in found]
    children, leaves, saved = ([np.zeros(len(level.parent), np.int64) for level in found] for _ in range(3))
    for depth in range(len(found) - 1, -1, -1):  # sums of finished nodes go up, those at the edges stay for the joining
        done = ~open_[depth]
        leaves[depth][done & (children[depth] == 0)] = 1
        saved[depth][done] += ((found[depth].n_convs - 1) * size[depth])[done]
        if depth:
            up = found[depth].parent[done]
            np.add.at(children[depth - 1], up, 1)
            np.add.at(leaves[depth - 1], up, leaves[depth][done])
            np.add.at(saved[depth - 1], up, saved[depth][done])

    names: dict[tuple[int, int], bytes] = {(-1, -1): b""}
    place = 0
    for depth, last in [(d, 0) for d in range(left + 1)] + [(d, len(found[d].parent) - 1) for d in range(right + 1)]:
        if (depth, last) in names:
            continue
        level = found[depth]
        above = names[depth - 1, int(level.parent[last])]
        names[depth, last] = name = hashlib.blake2b(above + level.key[last].tobytes(), digest_size=16).digest()
        yield from rows("edge", shard, place, depth, node=[name], parent=[above], conv_id=level.conv_id[[last]],
                        n_convs=level.n_convs[[last]], n_children=children[depth][[last]], n_leaves=leaves[depth][[last]],
                        saved_tokens=saved[depth][[last]], size=size[depth][[last]])
        ends = level.ends[level.ends_node == last]
        for first in range(0, len(ends), IDS_IN_ROW):
            yield from rows("ends", shard, first // IDS_IN_ROW, depth, node=[name], ends=[",".join(map(str, ends[first : first + IDS_IN_ROW].tolist()))])
        place += 1

    for depth, level in enumerate(found):
        done = np.flatnonzero(~open_[depth])
        if not len(done):
            continue
        ends = [NOBODY] * len(level.parent)
        cuts = np.flatnonzero(np.diff(level.ends_node, prepend=-1, append=-1)) if len(level.ends) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            ends[level.ends_node[a]] = hashlib.sha256(",".join(map(str, level.ends[a:b].tolist())).encode()).hexdigest()
        parent = level.parent[done]
        yield from rows("done", shard, 0, depth, parent=[names.get((depth - 1, p)) if open_[depth - 1][p] else None for p in parent.tolist()],
                        parent_conv_id=found[depth - 1].conv_id[parent], conv_id=level.conv_id[done], n_convs=level.n_convs[done],
                        n_children=children[depth][done], n_leaves=leaves[depth][done], saved_tokens=saved[depth][done],
                        size=size[depth][done], ends=[ends[n] for n in done.tolist()])


def rows(kind: str, shard: int, place: int, depth: int, **columns) -> Iterator[pa.RecordBatch]:
    count = len(next(iter(columns.values())))
    types = {"string": pa.string(), "binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}
    same = {"kind": kind, "shard": shard, "place": place, "depth": depth}
    fields = [f.split() for f in NODE_SCHEMA.split(", ")]
    yield pa.record_batch([pa.array(columns.get(n, [same.get(n)] * count), types[t]) for n, t in fields], [n for n, _ in fields])


def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes at the edges of shards, from their parts in order of shard and place.

    Parts come top down, so the nodes still open are always one path from the root.
    """
    path: list[dict] = []
    closed: list[dict] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
            if path:
                path[-1]["n_children"] += 1
                path[-1]["n_leaves"] += node["n_leaves"]
                path[-1]["saved_tokens"] += node["saved_tokens"]
            closed.append(node)

    def out() -> pa.RecordBatch:
        names = [f.split()[0] for f in JOINED_SCHEMA.split(", ")]
        kinds = [pa.binary()] * 2 + [pa.int64()] * 6
        return pa.record_batch([pa.array([n[c] for n in closed], t) for c, t in zip(names, kinds)], names)

    for batch in batches:
        for part in batch.to_pylist():
            depth = part["depth"]
            if depth < len(path) and path[depth]["node"] == part["node"]:
                path[depth]["conv_id"] = min(path[depth]["conv_id"], part["conv_id"])
                for name in COUNTS:
                    path[depth][name] += part[name]
            else:
                close(depth)
                path.append(part)
        if closed:
            yield out()
            closed.clear()
    close(0)
    if closed:
        yield out()


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the numbers of each node, whose parts follow one another."""
    node, digest = None, None
    for batch in batches:
        for name, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != node:
                if node is not None:
                    yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
                node, digest = name, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if node is not None:
        yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def turn_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Per conversation its turns as one binary value of 16 bytes each: a hash, then the number of characters."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    key = F.concat(F.substring(F.md5(content.cast("binary")), 1, 24), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    keyed = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), key.alias("key"))
    if members is not None:
        bare = members.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("key"))
        keyed = keyed.union(bare)
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("turn", "key"))), lambda t: t["key"])
    return keyed.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def prefix_tree(turns: DataFrame, members: DataFrame | None = None, shard_turns: int = 500_000) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations, from the empty one (depth 0) on.

    ``turns`` has conv_id and turn (whole numbers), role and text. A conversation is its turns in order of
    ``turn``, null first, equal numbers in a fixed order by content; null role or text counts as empty, and turns
    without conv_id are left out. ``members`` may list conversations (conv_id) that count even without turns. No
    conversations give no rows.

    Columns: conv_id, the least of the node's conversations; depth; parent_conv_id, that of the node above (root:
    null); n_convs; n_children; n_leaves, nodes without children in its subtree; saved_tokens, the characters
    that needn't be processed again if each node's last turn is processed once, summed over the subtree;
    ends_sha256, over the comma-joined ascending conv_ids that have no further turn.

    A shard holds about ``shard_turns`` turns. One conversation must fit into a task with 16 bytes a turn.
    """
    spark = turns.sparkSession
    paths = stage(turn_paths(turns, members), "paths")
    total = paths.agg(F.sum(F.octet_length("path") / 16 + 1)).first()[0] or 0
    shards = max(int(total // shard_turns) + 1, spark.sparkContext.defaultParallelism)
    nodes = stage(paths.repartitionByRange(shards, "path", "conv_id").mapInArrow(shard_nodes, NODE_SCHEMA), "nodes")

    parts = nodes.where("kind = 'edge'").repartition(1).sortWithinPartitions("shard", "place")
    joined = parts.select("node", "parent", "conv_id", "depth", *COUNTS, "size").mapInArrow(join_edges, JOINED_SCHEMA)
    ends = nodes.where("kind = 'ends'").select("node", "ends", "shard", "place").repartition("node")
    hashed = ends.sortWithinPartitions("node", "shard", "place").select("node", "ends").mapInArrow(hash_ends, "node binary, ends_sha256 string")
    edge = stage(joined.join(hashed, "node", "left"), "edges")
    above = edge.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))

    done = nodes.where("kind = 'done'").withColumnRenamed("ends", "ends_sha256")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    inner = done.where("parent is null").select(columns)
    below = done.where("parent is not null").drop("parent_conv_id").join(above, "parent").withColumnRenamed("_above", "parent_conv_id")
    at_edge = edge.join(above, "parent", "left").withColumnRenamed("_above", "parent_conv_id")
    at_edge = at_edge.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY)))
    return inner.union(below.select(columns)).union(at_edge.select(columns))
