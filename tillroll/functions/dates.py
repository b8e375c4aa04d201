"""Timestamp expressions: the lookback cutoff, strict parsing and rendering.

Receipt timestamps carry no time zone, so everything here works on
``timestamp_ntz`` values and never converts between zones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years run from 0001: year 0000 does not exist in the calendar (and has no
# Python datetime either).
YEAR_PATTERN = r"(?:[1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])"
TIMESTAMP_PATTERN = r"^" + YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def as_timestamp(value) -> Column:
    """A ``timestamp_ntz`` literal from a string, ``datetime`` or Column.

    A Python ``datetime`` is rendered as text first: binding it directly
    would make a zoned timestamp.  ``None`` means the session's local time.
    """
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def months_before(ts, months) -> Column:
    """The same wall-clock time ``months`` calendar months earlier.

    When the target month is shorter, the day clamps to its last day
    (2021-03-31 12:00 minus one month is 2021-02-28 12:00); the time of day
    and the fraction of a second stay.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    quantity = months if isinstance(months, Column) else F.lit(int(months))
    return F.timestamp_add("MONTH", -quantity, ts)


def lookback_cutoff(months: int, as_of=None) -> Column:
    """The exclusive lower bound of a "last N months" report.

    Built from literals only, so Catalyst folds it into a constant and can
    push the date filter into the Parquet scan.
    """
    if int(months) < 0:
        raise ValueError("months must be zero or more")
    return months_before(as_timestamp(as_of), int(months))


def parse_strict_timestamp(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS`` text, a real date on a 24-hour clock.

    Anything else, including other layouts and impossible dates such as
    February 30, gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp_text(ts) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``; sub-millisecond
    digits are cut, not rounded, and NULL stays NULL."""
    text = (F.col(ts) if isinstance(ts, str) else ts).cast("string")
    # The text of a timestamp leaves out zeros at the end of the fraction.
    fraction = F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)).otherwise("")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 3, "0"))


def microseconds_between(start, end) -> Column:
    """Wall-clock microseconds from ``start`` to ``end``, both without a time
    zone; changes of the clock in the session's zone play no part."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    span = end - start

    def part(unit):
        return F.extract(F.lit(unit), span)

    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")
