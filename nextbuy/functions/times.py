"""Column expressions for wall-clock timestamps, independent of the session time zone and daylight saving time."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, regexp_extract, regexp_substr

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_event_time(text: Column | str) -> Column:
    """Read ``2023-03-07T13:59:44.011-0400`` as local time, without fraction and offset; null if invalid."""
    return regexp_extract(text, _LOCAL_TIME, 0).try_cast("timestamp_ntz")


def utc_offset(text: Column | str) -> Column:
    """Extract the trailing UTC offset, such as ``-0400``, from a raw event timestamp; null if absent."""
    return regexp_substr(text, lit(r"[+-][0-9]{4}\z"))


def whole_seconds(time: Column) -> Column:
    """Return whole seconds since 0001-01-01. This epoch precedes all timestamps, so truncation always rounds down."""
    return (time - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def within_day(seconds: Column) -> Column:
    """Return a duration modulo one day, from 0 to 86399: one day plus 5 seconds gives 5, and -5 gives 86395."""
    return pmod(seconds, lit(SECONDS_PER_DAY))
