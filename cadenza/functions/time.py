"""Date and duration expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts: Column | str) -> Column:
    """The date part of a timestamp without time zone, with no shift."""
    return F.to_date(_col(ts))


def duration_seconds(ms: Column | str) -> Column:
    """Whole seconds of a millisecond count, truncated."""
    return (_col(ms) / F.lit(1000)).cast("long").cast("int")


def duration_mm_ss(ms: Column | str) -> Column:
    """Minutes and seconds as ``MM:SS``; hours are dropped, so 3725999 ms gives ``02:05``."""
    m = _col(ms).cast("long")
    minutes = F.pmod(F.floor(m / F.lit(60000)), F.lit(60)).cast("int")
    seconds = F.pmod(F.floor(m / F.lit(1000)), F.lit(60)).cast("int")
    return F.concat(F.lpad(minutes.cast("string"), 2, "0"), F.lit(":"), F.lpad(seconds.cast("string"), 2, "0"))


def completed_years(start: Column | str, as_of: dt.date | Column | str | None = None) -> Column:
    """Whole years from ``start`` to ``as_of`` by calendar date.

    A year completes on the same month and day; a 29 February start completes on 1 March in
    common years. ``as_of`` defaults to the current date.
    """
    s = F.to_date(_col(start))
    if as_of is None:
        end = F.current_date()
    elif isinstance(as_of, (dt.date, str)):
        end = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    else:
        end = F.to_date(as_of)
    before_anniversary = (F.month(end) < F.month(s)) | (
        (F.month(end) == F.month(s)) & (F.dayofmonth(end) < F.dayofmonth(s))
    )
    return (F.year(end) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)).cast("int")
