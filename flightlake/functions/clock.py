"""UTC calendar keys of a timestamp that do not depend on the session zone.

Every key is computed from epoch seconds, so a session set to any time zone
(including ones with half-hour offsets) gets the same dates and hours.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def utc_date(ts) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour_of_day(ts) -> Column:
    """Hour of day 0..23 of the instant in UTC."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def utc_hour_start(ts) -> Column:
    """The instant truncated to its UTC hour."""
    secs = epoch_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def date_key(ts) -> Column:
    """'yyyy-MM-dd' of the UTC date."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def hour_key(ts) -> Column:
    """'00'..'23', the UTC hour with a leading zero."""
    return F.lpad(utc_hour_of_day(ts).cast("string"), 2, "0")
