"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.functions.common import as_col

# Year, month and day joined by dashes; month and day may be one or two digits.
LOOSE_YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_loose_ymd(c) -> Column:
    """Date of a ``YYYY-M-D`` string naming a real calendar day, else null.

    ``2025-9-1`` is accepted; ``2025/09/01``, ``2025-09-31`` and padded text
    are not.
    """
    s = as_col(c)
    return F.when(s.rlike(LOOSE_YMD_PATTERN), F.try_to_date(s, "yyyy-M-d"))


def parse_strict_ymd(c) -> Column:
    """Date of an exact ``YYYY-MM-DD`` string naming a real day, else null."""
    s = as_col(c)
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd")
    )


def week_start(c) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", as_col(c)).cast("date")


def month_start(c) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(as_col(c), "month")


def utc_date(c) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(c)) / 86400).cast("int"))
