"""Parsing of the yearless report time ``MMdd HH:mm:ss``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout: four date digits, a space, two-digit hour, minute
# and second separated by colons, and nothing after them, not even a line break.
REPORT_TIME_PATTERN = r"^\d{4} \d{2}:\d{2}:\d{2}\z"
DEFAULT_YEAR = 1900


def _field(text: Column, start: int) -> Column:
    return F.substring(text, start, 2).cast("int")


def parse_report_time(text: Column | str, year: int = DEFAULT_YEAR) -> Column:
    """``MMdd HH:mm:ss`` in ``year`` as a zone-free TIMESTAMP_NTZ, else null.

    Null when the text is not exactly that layout (single-digit fields, other
    separators, empty, ``nan``) or names no real instant in ``year``
    (29 February outside leap years, hour 24, minute or second 60).
    Surrounding white space is not trimmed.
    """
    text = F.col(text) if isinstance(text, str) else text
    second = _field(text, 12)
    return F.when(
        text.rlike(REPORT_TIME_PATTERN) & (second < 60),
        F.try_make_timestamp_ntz(
            F.lit(year), _field(text, 1), _field(text, 3),
            _field(text, 6), _field(text, 9), second),
    )


def seconds_between(earlier: Column, later: Column) -> Column:
    """Signed whole seconds from ``earlier`` to ``later`` (zone-free)."""
    return F.timestamp_diff("SECOND", earlier, later)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970 on the zone-free clock."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Day of month, hour, minute, second and calendar date of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "second": F.second(ts),
        "date": F.to_date(ts),
    }
