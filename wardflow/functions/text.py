"""Text cleaning, pattern pricing and keyword tagging as native Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Delete CR, LF and tab anywhere in the value, then trim ASCII spaces at both ends.

    Case, inner spaces and other characters (a non-breaking space, for one) are kept;
    null stays null.  Cleaning a cleaned value changes nothing.
    """
    return F.trim(F.translate(_col(c), "\r\n\t", ""))


def first_match(c: ColumnOrName, rules: Sequence[tuple[str, object]], default: object) -> Column:
    """Value of the first rule whose text occurs anywhere in ``c``, ignoring case.

    ``rules`` is an ordered list of ``(text, value)``; a value that matches no rule,
    or a null, gets ``default``.
    """
    lowered = F.lower(_col(c))
    expr = None
    for text, value in rules:
        cond = lowered.contains(text.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def keyword_tags(c: ColumnOrName, rules: Sequence[tuple[str, str]]) -> Column:
    """Space-joined labels of every rule whose phrase occurs in ``c``, ignoring case.

    ``rules`` is an ordered list of ``(phrase, label)``; labels keep that order.  The
    result is the empty string when nothing matches or ``c`` is null.
    """
    lowered = F.lower(_col(c))
    labels = [F.when(lowered.contains(phrase.lower()), F.lit(label)) for phrase, label in rules]
    return F.coalesce(F.array_join(F.array_compact(F.array(*labels)), " "), F.lit(""))
