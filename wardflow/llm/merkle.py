"""Merkle manifest of a table: one root digest, and for every row the proof that it belongs to it.

Rows are leaves.  The leaves of a group stand in order, and every ``FAN`` consecutive nodes
are hashed into the node above them until the group has one left, its subroot.  The
subroots, in order of their groups, form one more tree, whose last node is the root.

A row's proof is the digests of its siblings on every level up to the root.  The nodes above
the leaves find theirs by pointer jumping: each starts with the siblings towards its parent,
and a self-join with the nodes that it points to appends their siblings and doubles the
distance, until every node points past the root.  Leaves are the last step: the ``FAN``
leaves of a run share their parent's path, so no proof is ever shuffled for a single row.

Digests are lower-case hexadecimal SHA-256, and texts that are hashed together are
concatenated.  A null group stands first.  Rows with equal or null ids keep their own leaves,
in the order of id and digest.  An empty table has no root and gives no rows.  Only the
columns named below are used, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tables import group_key, with_group_values
from wardflow.operators.numbering import with_row_number
from wardflow.session import stored

FAN = 16
_HEX = 64
_TOP = 0  # number of the tree over the groups; the groups' own trees count from 1


def digest(*texts: Column) -> Column:
    """SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: per column its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _node(tree, level, at) -> Column:
    return F.struct(*[(F.lit(v) if isinstance(v, int) else v).cast("bigint").alias(n)
                      for v, n in ((tree, "tree"), (level, "level"), (at, "at"))])


def _siblings(run: str, place: Column, top: Column) -> Column:
    """The digests before and after one place of a run."""
    skipped = (place * _HEX).cast("int")
    return F.struct(F.substring(run, F.lit(1), skipped).alias("before"),
                    F.substring(run, skipped + _HEX + 1, F.lit(FAN * _HEX)).alias("after"), top.alias("top"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _grown(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of nodes ``tree, level, at, digest, last`` until each tree has one node.

    Returns the links from nodes to the nodes above them, and the top node of every tree.
    ``last`` marks a tree's last node of a level; ``largest`` is the size of the largest tree.
    """
    links, tops = [], []
    single = (F.col("at") == 0) & F.col("last")
    while largest > 1:
        tops.append(nodes.filter(single))
        runs = stored(nodes.filter(~single).groupBy("tree", "level", F.floor(F.col("at") / FAN).alias("at"))
                      .agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("run"), F.max("last").alias("last"))
                      .withColumn("run", F.array_join("run.digest", "")), "manifest-runs")
        links.append(runs.select("*", F.explode(F.sequence(F.lit(0), (F.length("run") / _HEX - 1).cast("int"))).alias("i"))
                     .select(_node(F.col("tree"), F.col("level"), F.col("at") * FAN + F.col("i")).alias("node"),
                             _node(F.col("tree"), F.col("level") + 1, F.col("at")).alias("above"),
                             F.array(_siblings("run", F.col("i"), F.col("tree") == _TOP)).alias("path")))
        nodes = runs.select("tree", (F.col("level") + 1).alias("level"), "at", digest(F.col("run")).alias("digest"), "last")
        largest = -(-largest // FAN)
    return links, _union([*tops, nodes])


def _paths_to_root(links: DataFrame) -> DataFrame:
    """``node, path`` with the siblings of every node up to the root, by pointer jumping."""
    paths, distance = stored(links, "manifest-paths"), 1
    while not paths.filter("above is not null").isEmpty():
        # whatever a node points to by now lies this high, which leaves few rows on this side
        upper = paths.filter((F.col("node.tree") == _TOP) | (F.col("node.level") > distance)) \
            .select(F.col("node").alias("above"), F.col("above").alias("beyond"), F.col("path").alias("further"))
        paths = stored(paths.join(upper, "above", "left").select(
            "node", F.col("beyond").alias("above"),
            F.when(F.col("further").isNull(), F.col("path")).otherwise(F.concat("path", "further")).alias("path")),
            "manifest-paths")
        distance *= 2
    return paths.select("node", "path")


def with_proofs(leaves: DataFrame, group: str, row_id: str, leaf: str = "leaf", shown: str | None = None) -> DataFrame:
    """Prove every row of ``leaves``, whose column ``leaf`` holds its digest.

    ``shown`` names a column with the digest of a copy of the row that is to be verified; by
    default that is the leaf itself.  Returns ``row_id, leaf, subroot, root``, ``proof`` (an
    array of the digests before and after the row's node, per level from the leaf to the
    root), ``folded_root`` (the root that the shown digest leads to) and ``verified``.
    """
    rows = leaves.select(group_key(group).alias("key"), F.col(row_id).alias("id"), F.col(leaf).alias("leaf"), F.col(shown or leaf).alias("shown"))
    rows = with_row_number(rows, ["key", "id", "leaf"], "place")
    groups = rows.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("end"))
    groups = stored(with_row_number(groups, ["key"], "tree"), "manifest-groups")
    trees, largest = groups.agg(F.count(F.lit(1)), F.max(F.col("end") - F.col("first") + 1)).first()
    placed = with_group_values(rows, groups, "key", F.col("place"))
    at = F.col("place") - F.col("first")
    runs = stored(placed.groupBy("tree", F.floor(at / FAN).alias("at"))
                  .agg(F.array_sort(F.collect_list(F.struct("place", "id", "leaf", "shown"))).alias("rows"),
                       F.max(F.col("place") == F.col("end")).alias("last"))
                  .withColumn("run", F.array_join("rows.leaf", ""))
                  .withColumn("alone", (F.col("at") == 0) & (F.size("rows") == 1)), "manifest-leaves")
    # a group's only row is its subroot, without a hash of its own
    runs = runs.withColumn("level", F.when(F.col("alone"), 0).otherwise(1).cast("bigint")) \
        .withColumn("digest", F.when(F.col("alone"), F.col("run")).otherwise(digest(F.col("run"))))

    links, subroots = _grown(runs.select("tree", "level", "at", "digest", "last"), -(-(largest or 0) // FAN))
    subroots = stored(subroots, "manifest-subroots")
    links.append(subroots.select(_node(F.col("tree"), F.col("level"), F.col("at")).alias("node"),
                                 _node(_TOP, 0, F.col("tree") - 1).alias("above"), _no_path()))
    top_links, root = _grown(subroots.select(F.lit(_TOP).cast("bigint").alias("tree"), F.lit(0).cast("bigint").alias("level"),
                                             (F.col("tree") - 1).alias("at"), "digest", (F.col("tree") == trees).alias("last")), trees)
    root = root.select("*").first()
    if root is not None:
        top_links.append(subroots.limit(1).select(_node(_TOP, root["level"], 0).alias("node"),
                                                  F.lit(None).cast("struct<tree:bigint,level:bigint,at:bigint>").alias("above"), _no_path()))
    paths = _paths_to_root(_union(links + top_links))

    def folded(start: Column, path: Column) -> Column:
        return F.aggregate(path, start, lambda found, s: digest(s["before"], found, s["after"]))

    found = runs.withColumn("node", _node(F.col("tree"), F.col("level"), F.col("at"))).join(paths, "node") \
        .withColumn("subroot", folded(F.col("digest"), F.filter("path", lambda s: ~s["top"]))) \
        .select("alone", "run", "path", "subroot", F.posexplode("rows").alias("i", "row"))
    own = F.when(F.col("alone"), F.array().cast(found.schema["path"].dataType)) \
        .otherwise(F.array(_siblings("run", F.col("i"), F.lit(False))))
    top = F.lit(root["digest"] if root is not None else None).cast("string")
    return found.withColumn("proof", F.concat(own, "path")) \
        .select(F.col("row.id").alias(row_id), F.col("row.leaf").alias("leaf"), "subroot", top.alias("root"),
                F.transform("proof", lambda s: F.struct(s["before"], s["after"])).alias("proof"),
                folded(F.col("row.shown"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def _no_path() -> Column:
    return F.array().cast("array<struct<before:string,after:string,top:boolean>>").alias("path")


def proof_digest(proof: str = "proof") -> Column:
    """One digest for a whole proof: all sibling digests from the leaf to the root, left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))
