"""Copies and versions of rows: one row per key, the latest version of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_copies(df: DataFrame) -> DataFrame:
    """One row per key for feeds whose rows with equal keys are exact copies.

    Project the needed columns (the key among them) first: when copies are exact,
    a whole-row distinct is a distinct per key, and it plans as a hash aggregate
    with a map-side partial step, so resent copies are dropped before the shuffle.
    """
    return df.distinct()


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` per key (ties must be identical rows).

    Planned as a top-1 window group limit, which keeps one row per key inside each
    map task before the shuffle, so a key with many versions costs no more than one.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
