"""Date handling: month starts, contract-end sentinels and validity text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels used by the source systems: open-ended validity and a known-bad date.
OPEN_END_DATE = dt.date(9999, 12, 31)
BAD_DATE = dt.date(1900, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def contract_end_date(c) -> Column:
    """Contract-end date with null, open-ended and bad sentinels as null."""
    d = F.to_date(_col(c))
    return F.when(~d.isin(F.lit(OPEN_END_DATE), F.lit(BAD_DATE)), d)


def parse_validity_ts(c) -> Column:
    """Parse validity text written as 'YYYY-MM-DD HH:MM:SS' or 'DD-MON-YY' (any case).

    Unparsable text gives null.
    """
    s = F.trim(_col(c))
    long_form = F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))
    short_form = F.try_to_timestamp(F.initcap(F.lower(s)), F.lit("dd-MMM-yy"))
    return F.coalesce(long_form, short_form).cast("timestamp_ntz")


def business_date(c, zone: str = "America/Toronto", lag_days: int = 0) -> Column:
    """Calendar date of a UTC timestamp in ``zone``, moved back ``lag_days``
    days: the as-of date a daily run in that zone works on."""
    local = F.from_utc_timestamp(F.col(c).cast("timestamp") if isinstance(c, str) else c.cast("timestamp"), zone)
    return F.date_sub(F.to_date(local), lag_days)
