"""Business-day arithmetic and number text.

Business time is a fixed offset from UTC (UTC+8 for the game's tenants), so
local days and hours are plain integer arithmetic on epoch seconds and need no
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 8
DEFAULT_RUN_DATE = dt.date(2026, 4, 1)


def as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def local_midnight(day, offset_hours: int = LOCAL_OFFSET_HOURS) -> int:
    """Epoch second of the local midnight that starts ``day``."""
    return (as_date(day) - dt.date(1970, 1, 1)).days * 86400 - offset_hours * 3600


def local_day(epoch_seconds: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local calendar date of an epoch-second column."""
    days = F.floor((epoch_seconds + F.lit(offset_hours * 3600)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def local_day_of_ts(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return local_day(F.unix_seconds(ts), offset_hours)


def yesterday(run_date=DEFAULT_RUN_DATE) -> dt.date:
    return as_date(run_date) - dt.timedelta(days=1)


def plain_decimal_text(x: Column) -> Column:
    """A double as plain decimal text with at least one fractional digit, never an exponent.

    Java's shortest form is kept where it has no exponent (``0.0``, ``10.46``);
    otherwise the value goes through a decimal and trailing zeros are cut.
    """
    text = x.cast("string")
    dec = F.regexp_replace(
        F.regexp_replace(x.try_cast("decimal(38,18)").cast("string"), r"0+\z", ""), r"\.\z", ".0")
    return F.when(x.isNull(), F.lit(None).cast("string")) \
        .when(text.contains("E") & (F.abs(x) >= 1e19), F.format_string("%.1f", x)) \
        .when(text.contains("E") & x.try_cast("decimal(38,18)").isNotNull(), dec) \
        .otherwise(text)
