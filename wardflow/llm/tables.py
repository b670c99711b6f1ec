"""Helpers for tables of documents: keys of their own for rows, free column names, values of large groups, disk space."""

from __future__ import annotations

import gc
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import stored

FEW_GROUPS = 20_000
SPREAD = 32


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_row_key(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """Add a number of its own for every row, for joining results back on rows, and return the column's name.

    For tables whose own key may be null or repeated.  The numbers have gaps.  They are
    stored with the rows, so every later read finds the same ones.
    """
    key = free_name(df, "row_key")
    return stored(df.withColumn(key, F.monotonically_increasing_id()), job), key


def content_key(text: str, *columns: str) -> Column:
    """A key equal for rows that agree in ``columns`` and ``text``; a null text counts as empty.

    Joins back results that depend on these columns only, without storing the rows.
    """
    return F.concat(F.sha2(F.coalesce(text, F.lit("")), 256), F.to_json(F.struct(*columns)))


def group_key(column: str) -> Column:
    """A text that sorts and groups like the column's values, but is never null; null comes first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def with_group_values(rows: DataFrame, groups: DataFrame, key: str, spread_by: Column) -> DataFrame:
    """Add the values of each row's group, where one group may hold a third of all rows.

    ``groups`` has one row per ``key``.  Up to ``FEW_GROUPS`` of them are broadcast.  More are
    repeated ``SPREAD`` times, and each group's rows are dealt over the copies by ``spread_by``.
    """
    if groups.limit(FEW_GROUPS + 1).count() <= FEW_GROUPS:
        return rows.join(F.broadcast(groups), key)
    share = free_name(rows, "share")
    copies = groups.withColumn(share, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn(share, F.pmod(F.hash(spread_by), F.lit(SPREAD))).join(copies, [key, share]).drop(share)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    Spark deletes them once the driver has collected the plans that made them, first in
    Python and then in its JVM, which an idle driver may put off for half an hour.  Long
    jobs call this between steps.
    """
    for _ in range(2):  # the first collection frees what still holds the shuffles
        gc.collect()
        time.sleep(1.5)  # the bridge to the JVM passes released objects on once a second
        spark.sparkContext._jvm.System.gc()
