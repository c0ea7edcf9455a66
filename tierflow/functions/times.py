"""Parsing sale times and deriving dates, all in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a sale time that are accepted; anything else is NULL.
SALE_TIME_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss"]


def parse_sale_time(col: Column | str) -> Column:
    """The sale time text as a timestamp, read as UTC; NULL for any other text.

    ``try_to_timestamp`` returns NULL instead of raising on malformed or
    impossible values, which keeps the row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in SALE_TIME_FORMATS])


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC in every job)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    c = F.col(date) if isinstance(date, str) else date
    return F.trunc(c, "month")


def reporting_date(as_of: dt.date | str | None) -> dt.date:
    """The date that trailing windows and checks look back from: the given one, or today in UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
