"""Calendar forms of epoch seconds, in UTC whatever the session time zone.

Dates are computed by integer arithmetic on epoch seconds rather than by
casting through the session time zone, so a job gives the same days on a
cluster configured for any zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def utc_date(epoch: Column) -> Column:
    """UTC date of epoch seconds; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(epoch / DAY_SECONDS).cast("int"))


def utc_midnight(epoch: Column) -> Column:
    """Epoch seconds of the UTC midnight at or before ``epoch``."""
    return (F.floor(epoch / DAY_SECONDS) * DAY_SECONDS).cast("long")


def date_start(day: Column) -> Column:
    """Epoch seconds of a date's UTC midnight."""
    return (F.unix_date(day).cast("long") * DAY_SECONDS).cast("long")


def instant(epoch: Column) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(epoch)


def date_text(day: Column) -> Column:
    """``YYYY-MM-DD``; a date's string form does not depend on the zone."""
    return day.cast("string")


def last_midnight(now: int) -> int:
    """The last UTC midnight at or before ``now``."""
    return now // DAY_SECONDS * DAY_SECONDS


def cutoff(now: int, days: int) -> int:
    """``now`` minus whole days of 86,400 s; calendar months are not used."""
    return now - days * DAY_SECONDS


def cutoff_date_literal(now: int, days: int) -> Column:
    """The UTC date of ``now - days * 86400`` as a literal date column."""
    return F.date_from_unix_date(F.lit(cutoff(now, days) // DAY_SECONDS))


def retention_cutoffs(now: int, raw_days: int = 30, ip_days: int = 90, user_days: int = 365) -> dict:
    """The cutoffs of one retention run, all from the same ``now``.

    ``raw`` and ``ip`` are instants (epoch seconds); ``user_day`` is the UTC
    date of ``now - user_days * 86400``, since daily summaries are keyed by
    date.  Whole days of 86,400 s are used, never calendar months.
    """
    import datetime as dt

    user = cutoff(now, user_days)
    return {
        "raw": cutoff(now, raw_days),
        "ip": cutoff(now, ip_days),
        "user_day": dt.date(1970, 1, 1) + dt.timedelta(days=user // DAY_SECONDS),
    }
