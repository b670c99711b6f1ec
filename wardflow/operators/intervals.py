"""Interval operators for hospital stays held as half-open date ranges ``[start, end)``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket_span(start: Column, end: Column, bucket_days: int) -> tuple[Column, Column]:
    """First and last time bucket a stay touches; a zero-length stay touches its own day."""
    last_day = F.greatest(F.date_sub(end, 1), start)
    return (F.floor(F.unix_date(start) / bucket_days),
            F.floor(F.unix_date(last_day) / bucket_days))


def interval_join(left: DataFrame, right: DataFrame, on: Sequence[str],
                  left_span: tuple[str, str], right_span: tuple[str, str],
                  bucket_days: int = 7) -> DataFrame:
    """Inner join of rows equal on ``on`` whose ranges overlap.

    Ranges are half-open: ``r.start < l.end`` and ``r.end > l.start``, so touching
    ranges do not overlap and a zero-length range overlaps only a range that
    strictly contains its day.  The equi-key is widened with a time bucket: each
    row is repeated once per bucket it touches and a pair is kept only in the first
    bucket both touch, so every overlapping pair comes out exactly once and a busy
    key never pairs rows that are weeks apart.  Column names of the two sides must
    differ apart from ``on``.
    """
    ls, le = (F.col(c) for c in left_span)
    rs, re_ = (F.col(c) for c in right_span)
    l_lo, l_hi = _bucket_span(ls, le, bucket_days)
    r_lo, r_hi = _bucket_span(rs, re_, bucket_days)
    lb = left.withColumn("_l_lo", l_lo).withColumn("_bucket", F.explode(F.sequence(l_lo, l_hi)))
    rb = right.withColumn("_r_lo", r_lo).withColumn("_bucket", F.explode(F.sequence(r_lo, r_hi)))
    ls, le, rs, re_ = (F.col(c) for c in (*left_span, *right_span))
    return (lb.join(rb, [*on, "_bucket"])
            .where((rs < le) & (re_ > ls) & (F.col("_bucket") == F.greatest("_l_lo", "_r_lo")))
            .drop("_bucket", "_l_lo", "_r_lo"))


def occupied_days(df: DataFrame, start: str, end: str, out: str = "day",
                  first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """One row per day a stay occupies: ``start <= day < end``; empty stays give none.

    ``first``/``last`` clip the days before they are generated, so a stay running
    for years costs only the days of the reporting window.
    """
    lo = F.col(start) if first is None else F.greatest(F.col(start), F.lit(first))
    hi = F.date_sub(F.col(end), 1)
    hi = hi if last is None else F.least(hi, F.lit(last))
    return df.where(F.col(end) > F.col(start)).where(lo <= hi).withColumn(out, F.explode(F.sequence(lo, hi)))
