"""Date rules: strict ISO parsing, period labels and the stay clamping rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Reporting period of the hospital dashboards.
PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2025, 3, 31)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date(c: ColumnOrName) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and names a real calendar date."""
    text = _col(c)
    return text.rlike(ISO_DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def parse_iso_date(c: ColumnOrName, strict: bool = False) -> Column:
    """Text to date, accepting only ``yyyy-MM-dd`` naming a real date.

    No other layout is guessed.  Lenient mode turns anything else into null; strict
    mode fails the job on the first present, non-empty value that is not such a date.
    """
    text = _col(c)
    parsed = F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    if not strict:
        return parsed
    present = text.isNotNull() & (text != "")
    return F.when(present & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable date text: "), text)).cast("date")
                  ).otherwise(parsed)


def period_label(c: ColumnOrName, calendar: bool = False) -> Column:
    """Dashboard period label of a date.

    By default January is ``2025-1``, February ``2025-2`` and any other month
    ``2025-3``, whatever the year: the label names the reporting quarter's months.
    ``calendar=True`` gives the true ``yyyy-M`` month instead.
    """
    d = _col(c)
    if calendar:
        return F.date_format(d, "yyyy-M")
    m = F.month(d)
    return (F.when(m == 1, F.lit("2025-1"))
            .when(m == 2, F.lit("2025-2"))
            .when(m.isNotNull(), F.lit("2025-3")))


def clamp_stay(admission: ColumnOrName, discharge: ColumnOrName,
               start: dt.date = PERIOD_START, end: dt.date = PERIOD_END,
               max_days: int = 6) -> tuple[Column, Column]:
    """Clamp a raw stay to the reporting period and a maximum length.

    Admission is floored at ``start`` and has no upper clamp.  When the raw
    admission plus ``max_days`` falls before ``end``, discharge is the raw discharge
    if it is no later than that day, else that day; otherwise discharge is ``end``.
    Returns ``(admission_date, discharge_date)``.
    """
    a, r = _col(admission), _col(discharge)
    limit = F.date_add(a, max_days)
    before_end = limit < F.lit(end)
    clamped_admission = F.greatest(a, F.lit(start))
    clamped_discharge = (F.when(before_end & (r <= limit), r)
                         .when(before_end, limit)
                         .otherwise(F.lit(end)))
    return clamped_admission, clamped_discharge
