"""Gap-free row numbering and running totals without a single-partition window.

A plain ``row_number()`` with no partition moves every row into one task.  Here the
rows are range-partitioned by the ordering instead; each task numbers its own
slice, a table with one row per slice holds the slice sizes, and a running sum over
those few rows gives each slice its offset.  The slice table is as small as the
number of slices, so it is broadcast safely.

The sliced rows are checkpointed (``wardflow.session.materialize``) before they
are used twice: range bounds come from sampling, and two independent plans of the
same range repartition could cut the slices differently.  Both uses read the one
checkpoint, so one set of bounds defines the slices, and a task retried after an
executor loss re-reads the same durable slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import materialize

_SLICE, _POS = "_slice", "_pos"


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _materialized(df: DataFrame) -> DataFrame:
    """Evaluate the sliced rows once, durably, for both of their uses."""
    return materialize(df)


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_row_number(df: DataFrame, order: Sequence[str | Column], out: str = "row_id",
                    by: Sequence[str] = (), slices: int | None = None) -> DataFrame:
    """Add ``out`` = 1..N in ``order`` (within each ``by`` group when given).

    ``order`` must make rows unique (end it with a key) for the numbers to be
    repeatable.  Numbers within groups are global numbers over ``(by, order)`` minus
    the group's first number; the group table joins back under adaptive execution,
    broadcast when its measured size is small and shuffled otherwise.
    """
    cols = [F.col(c) for c in by] + _as_columns(order)
    ranged = _materialized(df.repartitionByRange(_slices(df, slices), *cols)
                           .sortWithinPartitions(*cols)
                           .withColumn(_SLICE, F.spark_partition_id())
                           .withColumn(_POS, F.monotonically_increasing_id()))
    sizes = ranged.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first"))
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_SLICE, "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = (ranged.join(F.broadcast(offsets), _SLICE)
                .withColumn(out, F.col("_offset") + F.col(_POS) - F.col("_first") + 1)
                .drop(_SLICE, _POS, "_first", "_offset"))
    if not by:
        return numbered
    firsts = numbered.groupBy(*by).agg(F.min(out).alias("_group_first"))
    return (numbered.join(firsts, list(by))
            .withColumn(out, F.col(out) - F.col("_group_first") + 1)
            .drop("_group_first"))


def with_running_total(df: DataFrame, order: Sequence[str], weight: str, out: str,
                       slices: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows up to and including this one.

    ``order`` must make rows unique.  Each range slice sums its own rows in order;
    slice totals (one row per slice) give the offsets.
    """
    cols = _as_columns(order)
    ranged = _materialized(df.repartitionByRange(_slices(df, slices), *cols)
                           .withColumn(_SLICE, F.spark_partition_id()))
    inside = Window.partitionBy(_SLICE).orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(weight).over(inside))
    totals = ranged.groupBy(_SLICE).agg(F.sum(weight).alias("_t"))
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_SLICE, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), _SLICE)
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop(_SLICE, "_local", "_offset"))
