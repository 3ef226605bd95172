"""UTC timestamp conversion and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC."""
    return F.substring_index(to_utc_ntz(timestamp).cast("string"), ".", 1)
