"""Seeded, partition-independent random draws expressed as column hashes.

``rand(seed)`` depends on how rows are split into partitions, so its draws change
when a cluster re-plans a job.  Every draw here is a hash of a seed, a tag naming
the draw and the row's key values instead: the same seed and inputs give the same
rows on any cluster layout, after any retry.  The hash is the first 60 bits of the
MD5 of ``seed|tag|key1|key2...``, a non-negative ``bigint``.  Keys must be non-null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(seed: int, tag: str, *keys: ColumnOrName) -> Column:
    """Uniform non-negative 60-bit integer from a seed, a draw tag and key columns."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def rand_int(seed: int, tag: str, keys: Sequence[ColumnOrName], lo: int, hi: int) -> Column:
    """Uniform integer in ``lo..hi`` inclusive."""
    return (F.lit(lo) + seeded_hash(seed, tag, *keys) % (hi - lo + 1)).cast("int")


def rand_date(seed: int, tag: str, keys: Sequence[ColumnOrName], start: dt.date, days: int) -> Column:
    """Uniform date among the ``days`` days starting at ``start``."""
    return F.date_add(F.lit(start), (seeded_hash(seed, tag, *keys) % days).cast("int"))


def rand_choice(seed: int, tag: str, keys: Sequence[ColumnOrName],
                weighted: Sequence[tuple[object, int]]) -> Column:
    """Weighted choice among ``(value, weight)`` pairs, weights being positive integers."""
    total = sum(w for _, w in weighted)
    draw = seeded_hash(seed, tag, *keys) % total
    expr, upper = None, 0
    for value, weight in weighted:
        upper += weight
        cond = draw < upper
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def draw_positions(seed: int, tag: str, key: ColumnOrName, population: ColumnOrName,
                   k: int) -> Column:
    """A uniform random subset of ``min(k, population)`` distinct positions ``0..population-1``.

    Robert Floyd's sampling algorithm, run as one array ``aggregate`` per row: for
    ``j`` from ``m-k`` to ``m-1`` draw ``t`` in ``0..j`` and keep ``t``, or ``j`` when
    ``t`` is already kept.  Every ``k``-subset is equally likely and each row (keyed by
    ``key``) draws independently, at a cost of ``k`` steps per row, never ``m``.
    Returns an empty array when the population is zero or null.
    """
    m = _col(population).cast("bigint")
    take = F.least(m, F.lit(k).cast("bigint"))
    steps = F.sequence(m - take, m - 1)

    def step(acc: Column, j: Column) -> Column:
        t = seeded_hash(seed, tag, key, j) % (j + 1)
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(F.array_append(acc, t))

    empty = F.array().cast("array<bigint>")
    return F.when(m > 0, F.aggregate(steps, empty, step)).otherwise(empty)
