"""UTC calendar values of epoch-millisecond times.

Everything is integer arithmetic on the epoch value, floor-divided, so the
results never depend on the session time zone and negative times fall on
earlier days (-1 is 1969-12-31, hour 23).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Largest epoch milliseconds whose microseconds still fit in a long.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def floor_div(ms, unit_ms: int) -> Column:
    """``ms`` divided by ``unit_ms``, rounded down, as a long; exact for every
    long (the division runs on decimals, so nothing overflows)."""
    ms = _col(ms)
    return F.floor(ms.cast("decimal(20,0)") / F.lit(unit_ms)).cast("long")


def floor_to(ms, unit_ms: int) -> Column:
    """Largest multiple of ``unit_ms`` at or below ``ms``; null if that is
    below the smallest long."""
    return F.try_multiply(floor_div(ms, unit_ms), F.lit(unit_ms).cast("long"))


def utc_date(ms) -> Column:
    """UTC calendar date; null where the day number leaves the date range."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).try_cast("int"))


def utc_hour(ms) -> Column:
    return (F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def month_of_date(date) -> Column:
    date = _col(date)
    return F.year(date) * 100 + F.month(date)


def utc_month(ms) -> Column:
    """``year * 100 + month`` of the UTC date of ``ms``."""
    return month_of_date(utc_date(ms))


def millis(ts) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return F.unix_millis(_col(ts))


def fits_timestamp(ms) -> Column:
    """Whether a timestamp can hold these epoch milliseconds."""
    return _col(ms).between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def beyond_timestamps(trades: DataFrame) -> DataFrame:
    """Rows whose trade or ingestion time, in milliseconds, no timestamp can
    hold."""
    return trades.where(~fits_timestamp("trade_time") | ~fits_timestamp("ingestion_time"))


def to_timestamp_ms(ms) -> Column:
    """Timestamp of epoch milliseconds; null outside the timestamp range
    instead of failing the job."""
    return F.when(fits_timestamp(ms), F.timestamp_millis(_col(ms)))


def floor_timestamp(ts, unit_ms: int) -> Column:
    """A timestamp floored to a whole UTC minute, hour or day."""
    return to_timestamp_ms(floor_to(millis(ts), unit_ms))
