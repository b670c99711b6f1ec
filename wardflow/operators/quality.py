"""Table audits: primary keys, references, length limits and date ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Null keys and keys held by more than one row, with row and distinct-row counts.

    A cheap count per key finds the offending keys first; only their rows are then
    grouped by whole row (nulls equal) to tell exact copies from differing versions.
    Columns: table_name, key_value, rows, distinct_rows.
    """
    repeated = df.groupBy(key).count().where((F.col("count") > 1) & F.col(key).isNotNull()).select(key)
    suspects = df.join(repeated, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    whole_rows = suspects.groupBy(*df.columns).count()
    return (whole_rows.groupBy(key)
            .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                    F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")))


def orphan_references(refs: DataFrame, parents: DataFrame) -> DataFrame:
    """Distinct reference rows whose value matches no key of the referenced table.

    ``refs`` holds (fk_name, parent, child_id, missing_value) for any number of
    references stacked together, ``parents`` holds (parent, missing_value) for the
    referenced tables' keys.  The distinct referenced values (map-side
    de-duplicated, so a value used by a third of the rows costs one row per task)
    are checked against the keys first; only rows pointing at a missing value are
    then kept, by a join with that usually tiny set: while it fits a broadcast,
    the fact rows are not shuffled by value.  Columns: fk_name, child_id, missing_value.
    """
    refs = refs.where(F.col("missing_value").isNotNull())
    values = refs.select("fk_name", "parent", "missing_value").distinct()
    # Anti and semi joins would be pushed into each stacked table and repeat its scans.
    missing = (values.join(parents.withColumn("found", F.lit(True)), ["parent", "missing_value"], "left")
               .where(F.col("found").isNull()).drop("found"))
    return (refs.join(missing, ["fk_name", "parent", "missing_value"])
            .select("fk_name", "child_id", "missing_value").distinct())


def length_violations(df: DataFrame, limits: dict[str, int], table_name: str) -> DataFrame:
    """Per limited column: values longer than the limit (in characters) and the longest length.

    One pass over the table; the per-column results are unpivoted into rows.
    Columns: table_name, column_name, limit_chars, over_limit, max_length.
    """
    aggs = []
    for c, n in limits.items():
        length = F.char_length(F.col(c))
        aggs += [F.count_if(length > n).alias(f"{c}__over"), F.max(length).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("limit_chars"),
                     F.col(f"{c}__over").cast("bigint").alias("over_limit"),
                     F.col(f"{c}__max").cast("int").alias("max_length"))
            for c, n in limits.items()]
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*rows)))


def date_range_counts(df: DataFrame, date: Column, table_name: str, column_name: str,
                      start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose date is in ``[start, end]``, before, after, or missing (null or unreadable)."""
    d = date
    return df.agg(
        F.count_if(d.between(F.lit(start), F.lit(end))).alias("in_period"),
        F.count_if(d < F.lit(start)).alias("before"),
        F.count_if(d > F.lit(end)).alias("after"),
        F.count_if(d.isNull()).alias("missing"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
             *[F.col(c).cast("bigint").alias(c) for c in ("in_period", "before", "after", "missing")])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
