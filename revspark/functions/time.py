"""Review-time conversions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def review_time(epoch_millis: Column) -> Column:
    """UTC instant ``floor(ms / 1000)`` seconds after the epoch; milliseconds dropped.

    Integer arithmetic keeps the result independent of the session time zone.
    """
    return F.timestamp_seconds(F.floor(epoch_millis / F.lit(1000)))


def _epoch_day(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY))


def utc_day(ts: Column) -> Column:
    """UTC midnight that starts the calendar day of ``ts``."""
    return F.timestamp_seconds(_epoch_day(ts) * F.lit(SECONDS_PER_DAY))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of ``ts``, at 00:00 UTC."""
    month_start = F.trunc(F.date_from_unix_date(_epoch_day(ts).cast("int")), "month")
    return F.timestamp_seconds(F.unix_date(month_start).cast("bigint") * F.lit(SECONDS_PER_DAY))
