"""Prefix trie of conversations: what they share, turn by turn, from the first turn on.

A conversation is the sequence of its turns, a turn its role and text.  Every distinct
sequence of first turns is a node, and conversations that begin alike share nodes, so the
trie tells how much work is saved when shared beginnings are processed once.

Sequences are sorted, so conversations that share a beginning lie side by side.  Each pair of
sorted neighbours is an edge as deep as the number of turns that they share.  Taking the
edges in descending depth, a union-find joins neighbours into components; every merge creates
the branching node at that depth, and the turns between two merges form a chain of nodes with
the same members.  Every task does this for one slice of the sorted sequences.  Only nodes
that the slice shares with its neighbours, the beginnings common to its first or last sequence
and theirs, stay open.  They leave their slice contracted to partial counts, each new node
counted where its first member lies, so adding the parts up merges the forests.

Null roles and texts count as empty.  Turns follow each other by turn number, null first, and
equal numbers in the order of their digests; repeated rows are repeated turns.  Rows without
a ``conv_id`` belong to no conversation and are left out.  An empty table has no nodes.  A
task holds the digests of a slice, ``RECORD`` bytes a turn, never texts; the turns of a single
conversation, however long its texts are, need to fit into a task in that form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tables import with_group_values
from wardflow.session import materialize, stored

RECORD = 20
SLICE_TURNS = 1_000_000
IDS_PER_PIECE = 1024
_BLOCK_NODES = 200_000
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
COLUMNS = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: per conversation a record for each turn, of a 128-bit digest and the text's length.

    ``conversations (conv_id)`` adds conversations that may have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    record = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct("turn", record.alias("record")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"),
                                                     F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    return rows.filter("conv_id is not null").groupBy("conv_id") \
        .agg(F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["record"], "")).alias("path"))


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """``path, n, conv, ends``: every sequence once, with its conversations' number, least id and digest of ids.

    The ids are hashed in ascending order.  They arrive in pieces, so that a sequence with very
    many conversations is never collected.
    """
    pieces = sequences.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")) \
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids")) \
        .select("path", "piece", F.size("ids").cast("bigint").alias("n"), F.col("ids")[0].alias("conv"),
                F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, n, conv, found = None, 0, 0, None

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.binary(), pa.int64(), pa.int64(), pa.binary()))], ["path", "n", "conv", "ends"])

        for part in batches:
            done = []
            for path, more, first, ids in zip(*(part.column(c).to_pylist() for c in ("path", "n", "conv", "ids"))):
                if path != at:
                    if found is not None:
                        done.append((at, n, conv, found.digest()))
                    at, n, conv, found = path, 0, first, hashlib.sha256()
                else:
                    found.update(b",")
                n += more
                found.update(ids.encode())
            yield batch(done)
        if found is not None:
            yield batch([(at, n, conv, found.digest())])

    return pieces.repartition("path").sortWithinPartitions("path", "piece") \
        .mapInArrow(hashed, "path binary, n bigint, conv bigint, ends binary")


def _shared_turns(paths: list[bytes]) -> np.ndarray:
    """Number of first turns that every two neighbouring sequences share."""
    size = np.array([len(p) for p in paths], np.int64) // RECORD
    if len(size) < 2:
        return np.zeros(0, np.int64)
    records, first = np.frombuffer(b"".join(paths), f"S{RECORD}"), np.cumsum(size) - size
    # one place for each turn that a pair could share, and one that always differs
    places = np.minimum(size[:-1], size[1:]) + 1
    start = np.cumsum(places) - places
    step = np.arange(places.sum()) - np.repeat(start, places)
    real = np.ones(len(step), bool)
    real[start + places - 1] = False
    left, right = ((np.repeat(f, places) + step)[real] for f in (first[:-1], first[1:]))
    differ = np.ones(len(step), bool)
    differ[real] = records[left] != records[right]
    return np.minimum.reduceat(np.where(differ, step, len(step)), start)


@dataclass(slots=True)
class _Node:
    """The top of a chain of nodes with the same members: sorted neighbours from ``first`` to ``last``.

    ``saved`` adds up, for this path from the first turn on and for all nodes above it, each
    text's length times the members, less one where the node is new.
    """
    first: int
    last: int
    depth: int
    n: int
    conv: int
    children: int
    leaves: int
    saved: int
    ends: bytes | None
    parent: _Node | None = None


class _Forest:
    """The part of the trie that one slice of the sorted distinct sequences forms.

    ``before`` and ``after`` tell how many turns its first and last sequence share with the
    neighbouring slices; -1 beyond the ends.
    """

    def __init__(self, paths: list[bytes], n: list[int], conv: list[int], ends: list[bytes], before: int, after: int):
        self.paths, self.before, self.after = paths, before, after
        size = np.array([len(p) for p in paths], np.int64) // RECORD
        lengths = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, RECORD)[:, 16:]
        self.total = np.concatenate(([0], np.cumsum(np.ascontiguousarray(lengths).view(">u4").ravel(), dtype=np.int64)))
        self.start = np.cumsum(size) - size
        self.shared = np.concatenate(([before], _shared_turns(paths), [after]))
        saved = self._saved_to(np.arange(len(size)), np.array(n), size)
        leaf = self.shared[1:] < size
        self.chains = self._joined([_Node(i, i, *row) for i, row in enumerate(
            zip(size.tolist(), n, conv, [0] * len(n), leaf.astype(int).tolist(), saved.tolist(), ends))])

    def _saved_to(self, i: np.ndarray, n: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Text lengths of the first ``depth`` turns of sequence ``i``, times ``n``, less one where the node is new."""
        old = np.clip(self.shared[i], 0, depth)
        begin = self.total[self.start[i]]
        return n * (self.total[self.start[i] + depth] - begin) - (self.total[self.start[i] + depth] - self.total[self.start[i] + old])

    def _joined(self, nodes: list[_Node]) -> list[_Node]:
        """Union-find over the edges between neighbours, deepest first; returns the top of every chain."""
        shared, root, chains = self.shared.tolist(), list(range(len(nodes))), []

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for edge in np.argsort(-self.shared[1:-1], kind="stable").tolist():
            depth, a, b = shared[edge + 1], find(edge), find(edge + 1)
            left, right = nodes[a], nodes[b]
            if left.depth > depth:
                left.parent = _Node(left.first, left.last, depth, left.n, left.conv, int(depth + 1 > shared[left.first]),
                                    left.leaves, left.saved, None)
                chains.append(left)
                nodes[a] = left = left.parent
            # the right component starts with a sequence that shares just ``depth`` turns, so it lies deeper
            right.parent = left
            chains.append(right)
            left.last, left.conv = right.last, min(left.conv, right.conv)
            left.n, left.leaves, left.saved, left.children = (
                left.n + right.n, left.leaves + right.leaves, left.saved + right.saved, left.children + 1)
            root[b] = a
        return [*chains, nodes[find(0)]]

    def _keys(self, first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """A key for every node that other slices hold too, None for the others."""
        keys = np.full(len(depth), None, object)
        for path, shared, edge in ((self.paths[0], self.before, first == 0), (self.paths[-1], self.after, last == len(self.paths) - 1)):
            known, digest = np.full(shared + 1, None, object), hashlib.sha256()
            for at in range(shared + 1):
                known[at] = digest.digest()
                digest.update(path[at * RECORD:(at + 1) * RECORD])
            here = edge & (depth >= 0) & (depth <= shared)
            keys[here] = known[depth[here]]
        return keys

    def rows(self) -> Iterator[pa.RecordBatch]:
        """All nodes of the slice, with keys where they or their parents are open."""
        at = 0
        while at < len(self.chains):
            block, n = [], 0
            while at < len(self.chains) and n < _BLOCK_NODES:
                chain = self.chains[at]
                block.append(chain)
                n += chain.depth - (chain.parent.depth if chain.parent else -1)
                at += 1
            first, last, top, members, conv, children, leaves, saved = (
                np.array([getattr(c, name) for c in block], np.int64)
                for name in ("first", "last", "depth", "n", "conv", "children", "leaves", "saved"))
            up_first, up_last, up_depth, up_conv = (
                np.array([getattr(c.parent, name) if c.parent else -1 for c in block], np.int64)
                for name in ("first", "last", "depth", "conv"))
            count = top - up_depth
            i = np.repeat(np.arange(len(block)), count)
            depth = up_depth[i] + 1 + np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)
            upper, lowest = depth == up_depth[i] + 1, depth == top[i]
            ends = np.full(len(i), None, object)
            ends[lowest] = [c.ends for c in block]
            columns = {
                "conv_id": conv[i], "depth": depth,
                "parent_conv_id": pa.array(np.where(upper, up_conv[i], conv[i]), mask=depth == 0),
                "n_convs": members[i], "n_children": np.where(lowest, children[i], depth + 1 > self.shared[first[i]]).astype(np.int64),
                "n_leaves": leaves[i],
                "saved_tokens": saved[i] - self._saved_to(first[i], members[i], np.maximum(depth - 1, 0)),
                "ends": pa.array(ends, pa.binary()),
                "key": pa.array(self._keys(first[i], last[i], depth), pa.binary()),
                "parent_key": pa.array(self._keys(np.where(upper, up_first[i], first[i]), np.where(upper, up_last[i], last[i]), depth - 1),
                                       pa.binary()),
            }
            yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


def _slice_edges(slices: DataFrame) -> dict[int, tuple[int, int]]:
    """Per slice how many turns its first and last sequence share with the slices beside it."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            shared = [int(_shared_turns([a, b])[0]) if a is not None else -1
                      for a, b in zip(part.column("earlier").to_pylist(), part.column("first").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("slice"), pa.array(shared, pa.int64())], ["slice", "shared"])

    edges = slices.groupBy("slice").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    rows = edges.select("slice", "first", F.lag("last").over(Window.orderBy("slice")).alias("earlier"))         .mapInArrow(measure, "slice int, shared bigint").collect()
    shared = [(r["slice"], r["shared"]) for r in sorted(rows)]
    return {number: (before, after) for (number, before), (_, after) in zip(shared, [*shared[1:], (None, -1)])}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns (conv_id, turn, role, text)``, from the root without turns.

    ``conversations (conv_id)`` adds conversations that may have no turns.  A node's
    ``conv_id`` is its smallest member, ``parent_conv_id`` that of its parent (null for the
    root).  ``n_convs`` counts its members, ``n_children`` its children and ``n_leaves`` the
    childless nodes below it or itself.  ``saved_tokens`` adds up, for it and all nodes below
    it, the length of their last text times all members but one.  ``ends_sha256`` is the
    digest of the ids of the conversations that end here, ascending and joined by commas.
    """
    sequences = stored(_distinct_sequences(turn_sequences(turns, conversations)), "trie-sequences")
    spark = sequences.sparkSession
    n_turns = sequences.agg(F.sum(F.length("path") / RECORD)).first()[0] or 0
    n_slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(n_turns // SLICE_TURNS) + 1)
    slices = materialize(sequences.repartitionByRange(n_slices, "path").sortWithinPartitions("path")
                         .withColumn("slice", F.spark_partition_id()))
    edges = _slice_edges(slices)

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, number = [[], [], [], []], None
        for part in batches:
            for column, name in zip(columns, ("path", "n", "conv", "ends")):
                column += part.column(name).to_pylist()
            number = part.column("slice")[0].as_py() if part.num_rows else number
        if number is not None:
            yield from _Forest(*columns, *edges[number]).rows()

    nodes = stored(slices.mapInArrow(grow, ", ".join(f"{c} bigint" for c in COLUMNS[:-1]) + ", ends binary, key binary, parent_key binary"),
                   "trie-nodes")
    merged = stored(nodes.filter("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in _SUMS], F.max("ends").alias("ends"), F.max("parent_key").alias("parent_key")), "trie-open-nodes")
    nodes = nodes.filter("key is null")
    below = nodes.drop("parent_conv_id").unionByName(merged).filter("parent_key is not null")
    below = with_group_values(below, merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")),
                              "parent_key", F.struct("conv_id", "depth"))
    root = merged.filter("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return nodes.filter("parent_key is null").unionByName(below.select(nodes.columns)).unionByName(root.select(nodes.columns))         .withColumn("ends_sha256", F.when(F.col("ends").isNull(), F.sha2(F.lit(""), 256)).otherwise(F.lower(F.hex("ends"))))         .select(COLUMNS)
