"""Date and time arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column | str) -> Column:
    return F.to_date(ts)


def month_start(ts: Column | str) -> Column:
    return F.trunc(day_of(ts), "month")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour. As with any time window, rows with a null timestamp are dropped.

    ``date_trunc`` is many times slower and converts through the session time zone, so DST gaps would affect it.
    """
    return F.window(ts, "1 hour")["start"]


def week_end(ts: Column | str) -> Column:
    """Return the Sunday that ends the timestamp's Monday-to-Sunday week."""
    return F.next_day(F.date_sub(day_of(ts), 1), "SUN")


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def parse_forecast_time(key: Column) -> Column:
    """Parse a ``ddMMyyHHmm`` key, returning null if it is not a valid timestamp. Years 69-99 map to 19xx."""
    century = F.when(F.substring(key, 5, 2) >= "69", "19").otherwise("20")
    iso_string = F.concat(
        century, F.regexp_replace(key, "(..)(..)(..)(..)(..)", "$3-$2-$1 $4:$5")
    )
    return F.when(key.rlike(r"\A[0-9]{10}\z"), iso_string.try_cast("timestamp_ntz"))
