"""Clocks and timestamp literals.

Load times and 'now' are always injected, never read inside a plan, so a job can be rerun with
the same result and tests can pin time.  All timestamps are UTC wall-clock values stored as
TIMESTAMP_NTZ, which the session time zone does not shift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> dt.datetime:
    """The current UTC time as a naive datetime."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def as_naive_utc(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ntz(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(as_naive_utc(value).isoformat(sep=" ")).cast("timestamp_ntz")
