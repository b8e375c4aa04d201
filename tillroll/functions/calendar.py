"""Driver-side calendar arithmetic for binding query parameters.

Only used to render a single cutoff literal; row-level date work is done by
the column expressions in :mod:`tillroll.functions.dates`.
"""

from __future__ import annotations

import calendar
import datetime as _dt


def parse_as_of(as_of) -> _dt.datetime:
    if as_of is None:
        return _dt.datetime.now()
    if isinstance(as_of, _dt.datetime):
        return as_of
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day)
    return _dt.datetime.fromisoformat(str(as_of))


def shift_months(moment: _dt.datetime, months: int) -> _dt.datetime:
    """``moment`` moved by ``months`` calendar months, the day clamped to the
    last day of the target month; the time of day stays."""
    index = moment.year * 12 + (moment.month - 1) + months
    year, month = divmod(index, 12)
    day = min(moment.day, calendar.monthrange(year, month + 1)[1])
    return moment.replace(year=year, month=month + 1, day=day)


def cutoff_text(months: int, as_of=None) -> str:
    """The lookback cutoff as ``yyyy-MM-dd HH:mm:ss.ffffff`` text."""
    if int(months) < 0:
        raise ValueError("months must be zero or more")
    return shift_months(parse_as_of(as_of), -int(months)).isoformat(sep=" ", timespec="microseconds")
