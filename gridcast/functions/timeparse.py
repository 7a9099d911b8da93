"""Strict, time-zone independent parsing of wall-clock date-times.

A strict pattern check decides the layout; the value itself comes from a cast
to ``timestamp_ntz``, which never consults the session time zone (a local
02:00 that a spring clock change skips stays 02:00) and gives null for
impossible dates such as 2025-02-30. The US layout is rewritten to ISO text
and its 12-hour clock is shifted with ``timestamp_add`` on the naive value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: ISO 'yyyy-MM-dd HH:mm:ss' (a 'T' may replace the space) and US
# 'M/d/yyyy h:mm:ss AM/PM'. \z, unlike $, doesn't match before a final line break.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
US_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):([0-9]{2}):([0-9]{2}) ([AP])M\z"

# Calendar date, optionally followed by a space or 'T' and a time of day.
ISO_DATE_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"
)


def parse_naive_timestamp(c: str | Column) -> Column:
    """Parse ISO or US AM/PM text into ``timestamp_ntz``; anything else is null."""
    c = F.col(c) if isinstance(c, str) else c
    iso = F.when(c.rlike(ISO_PATTERN), c.try_cast("timestamp_ntz"))
    # '3/9/2025 2:05:00 PM' -> '2025-3-9 2:05:00', then moved to the 24-hour clock:
    # 12 AM is hour 0, PM adds 12 hours except at 12 PM.
    clock = F.regexp_replace(c, US_PATTERN, "$3-$1-$2 $4:$5:$6").try_cast("timestamp_ntz")
    twelve = F.substring_index(F.substring_index(c, ":", 1), " ", -1).isin("12", "012")
    pm = F.substring(c, -2, 1) == "P"
    shift = F.when(pm, F.lit(12)).otherwise(F.lit(0)) - F.when(twelve, F.lit(12)).otherwise(F.lit(0))
    us = F.when(c.rlike(US_PATTERN), F.timestamp_add("HOUR", shift, clock))
    return F.coalesce(iso, us)


def parse_iso_date(c: str | Column) -> Column:
    """Parse 'yyyy-MM-dd' (optionally followed by a time, which is ignored) to a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive Python datetime or date.

    Built from text, so the session time zone never shifts it (a Python
    datetime passed to ``lit`` would become a zoned timestamp).
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def hour_start(c: str | Column) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in, still ``timestamp_ntz``.

    Built from the calendar fields (``date_trunc`` would return a zoned
    timestamp and let the session time zone move hours near clock changes).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
