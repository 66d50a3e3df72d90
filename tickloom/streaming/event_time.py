"""Watermarks that support event times at or before the Unix epoch.

Spark's watermark starts at the epoch, so even the first batch drops rows dated 1970-01-01 00:00 or
earlier, which a poller with an unset clock does send. Stateful jobs therefore shift event times
forward by 2,000 years and restore them on output. The calendar repeats over that period, so a
watermark of 4024-11-04 in a progress report means 2024-11-04.
"""

from pyspark.sql import Column, DataFrame

from tickloom.functions.columns import ColumnOrName
from tickloom.functions.times import DAY, plus_seconds

EVENT_TIME = "event_time"

_EVENT_TIME_OFFSET_SECONDS = 5 * 146_097 * DAY


def with_event_time(df: DataFrame, timestamp_col: str, delay_seconds: int) -> DataFrame:
    """Add a watermarked `event_time` column by shifting `timestamp_col` forward."""
    shifted = df.withColumn(
        EVENT_TIME, plus_seconds(timestamp_col, _EVENT_TIME_OFFSET_SECONDS)
    )
    return shifted.withWatermark(EVENT_TIME, f"{delay_seconds} seconds")


def restore_timestamp(event_time: ColumnOrName) -> Column:
    return plus_seconds(event_time, -_EVENT_TIME_OFFSET_SECONDS)
