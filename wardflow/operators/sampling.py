"""Seeded uniform sampling: k random rows per group, a fixed-size sample, a shuffled order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.seeded import draw_positions, seeded_hash
from wardflow.operators.numbering import with_row_number


def keep_random_per_group(df: DataFrame, by: Sequence[str], k: int, keys: Sequence[str],
                          seed: int, tag: str) -> DataFrame:
    """Keep a uniformly random subset of ``min(k, n)`` rows of every ``by`` group.

    Rows are ranked by a seeded hash of their ``keys``; the filter sits next to the
    window, so Spark plans a partial top-k inside each map task before the shuffle
    and a hot group (one account holding a third of all rows) ships at most ``k``
    rows per task.
    """
    h = seeded_hash(seed, tag, *keys)
    w = Window.partitionBy(*by).orderBy(h, *keys)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def sample_rows(df: DataFrame, n: int, keys: Sequence[str], seed: int, tag: str) -> DataFrame:
    """Exactly ``min(n, N)`` rows, every subset of that size equally likely.

    A top-n by seeded hash: each task keeps its own best n, then one merge of at
    most ``n`` rows per task.
    """
    h = seeded_hash(seed, tag, *keys)
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")


def with_shuffled_id(df: DataFrame, keys: Sequence[str], seed: int, tag: str,
                     out: str = "row_id") -> DataFrame:
    """Number rows 1..N in a seeded uniformly random order (a random permutation)."""
    h = seeded_hash(seed, tag, *keys)
    return with_row_number(df.withColumn("_h", h), ["_h", *keys], out=out).drop("_h")


def draw_per_drawer(candidates: DataFrame, drawers: DataFrame, group: str, order: Sequence[str],
                    drawer_key: str, k: int, seed: int, tag: str) -> DataFrame:
    """Each drawer takes a uniform random subset of ``min(k, m)`` of its group's ``m`` candidates.

    Candidates are numbered within their group (slice-wise, by ``order``); each
    drawer draws ``min(k, m)`` distinct positions with Floyd's algorithm from its
    own seeded hash and joins them back.  A candidate can be taken by several
    drawers or by none.  The cost is ``k`` rows per drawer plus the candidates,
    never drawers x candidates, and every (group, position) key is unique on the
    candidate side, so a big group spreads evenly over the join.
    """
    numbered = with_row_number(candidates, order, "_position", by=[group]).withColumn(
        "_position", F.col("_position") - 1)
    sizes = numbered.groupBy(group).agg((F.max("_position") + 1).alias("_m"))
    draws = (drawers.join(sizes, group)
             .select("*", F.explode(draw_positions(seed, tag, drawer_key, "_m", k)).alias("_position"))
             .drop("_m"))
    return draws.join(numbered, [group, "_position"]).drop("_position")
