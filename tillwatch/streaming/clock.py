"""Shifted event time for streaming watermarks.

Spark's watermark starts at the Unix epoch, so pre-1970 events would be dropped as late even if
they arrived first. Streams therefore shift event time forward by a fixed number of whole days.
"""

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Large enough to shift even year 0 past the Unix epoch.
_CLOCK_OFFSET_MICROS = 720_000 * 86_400 * 10**6

# The watermark Spark reports before a stream's first event.
_NO_WATERMARK = "1970-01-01T00:00:00.000Z"


def with_watermarked_clock(events: DataFrame, watermark_delay: str) -> DataFrame:
    """Add a `clock` column (shifted `event_ts`) and watermark it with the given delay."""
    shifted_ts = F.timestamp_micros(F.unix_micros("event_ts") + _CLOCK_OFFSET_MICROS)
    return events.withColumn("clock", shifted_ts).withWatermark(
        "clock", watermark_delay
    )


def clock_to_event_time(clock_col: str) -> Column:
    """Convert a shifted timestamp column back to event time."""
    return F.timestamp_micros(F.unix_micros(clock_col) - _CLOCK_OFFSET_MICROS)


def parse_watermark(progress: dict) -> datetime | None:
    """Return a batch's watermark in event time, clamped to years 1-9999, or None if not yet set."""
    watermark = progress.get("eventTime", {}).get("watermark", _NO_WATERMARK)
    if watermark == _NO_WATERMARK:
        return None
    event_time = np.datetime64(watermark.strip("+Z")) - np.timedelta64(
        _CLOCK_OFFSET_MICROS, "us"
    )
    event_time = min(
        max(event_time, np.datetime64(datetime.min)), np.datetime64(datetime.max)
    )
    return event_time.item().replace(tzinfo=timezone.utc)
