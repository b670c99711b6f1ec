"""Generic report operators: value counts, crosstabs, shares and aligned count tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000


def value_counts(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Rows per non-null value of ``column``, combined map-side before the shuffle."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(out)))


def crosstab(df: DataFrame, row: str, column: str, values: Sequence[str]) -> DataFrame:
    """One count column per listed value of ``column`` for every ``row`` value that has
    at least one of them; other values are ignored and missing cells are 0.

    The listed values are given, so Spark needs no extra job to find them, and the
    counts are conditional aggregates in one pass.
    """
    return (df.where(F.col(column).isin(*values)).groupBy(row)
            .agg(*[F.count_if(F.col(column) == v).alias(v) for v in values]))


def with_share(counts: DataFrame, count_col: str, out: str = "pct", by: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = 100 x count / total, the total taken over the ``by`` group.

    Runs on already-aggregated rows.  Without groups the grand total is a scalar
    subquery (one number); with groups it is a window over each group's rows.
    """
    if by:
        total = F.sum(count_col).over(Window.partitionBy(*by))
    else:
        total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn(out, F.col(count_col) * 100.0 / total)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows over tasks by ``keys``, ``ROWS_PER_TASK`` to a task on average.

    The number of tasks grows with the table, and the memory of a task does not.
    """
    return df.repartition(df.count() // ROWS_PER_TASK + 1, *keys)


def align_counts(left: DataFrame, right: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Full outer join of two count tables on their labels; missing counts become 0."""
    keys = [on] if isinstance(on, str) else list(on)
    joined = left.join(right, keys, "full")
    counts = [c for c in joined.columns if c not in keys]
    return joined.fillna(0, subset=counts)
