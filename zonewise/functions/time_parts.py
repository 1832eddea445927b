"""Time parts of wall-clock trip timestamps.

Trip times are local wall-clock values without a zone (``timestamp_ntz``), so
every part is taken field by field and never passes through the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Times of day by pickup hour: 0-5, 6-11, 12-17 and 18-23, in that order.
DAYPARTS = ("midnight", "morning", "afternoon", "evening")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_hour(ts: str | Column) -> Column:
    """Hour 0-23 of a timestamp; NULL stays NULL."""
    return F.hour(_col(ts))


def daypart(hour: str | Column) -> Column:
    """Label an hour with its time of day; NULL, or an hour outside 0-23, gives NULL."""
    h = _col(hour)
    return (
        F.when((h >= 0) & (h < 6), F.lit(DAYPARTS[0]))
        .when((h >= 6) & (h < 12), F.lit(DAYPARTS[1]))
        .when((h >= 12) & (h < 18), F.lit(DAYPARTS[2]))
        .when((h >= 18) & (h <= 23), F.lit(DAYPARTS[3]))
    )


def wall_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def clock_text(ts: str | Column) -> Column:
    """'HH:mm:ss' text of a wall-clock timestamp, fractions of a second dropped."""
    t = _col(ts)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(two(F.hour(t)), F.lit(":"), two(F.minute(t)), F.lit(":"), two(F.second(t)))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds between two wall-clock timestamps, exact to the microsecond."""

    def in_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)

    a, b = _col(start), _col(end)
    return F.datediff(b, a).cast("bigint") * 86400 + in_day(b) - in_day(a)


def wall_micros(ts: str | Column) -> Column:
    """Microseconds since the start of 1970 on the wall clock, a whole number to sort and subtract."""
    return (elapsed_seconds(F.lit("1970-01-01").cast("timestamp_ntz"), ts) * 1_000_000).cast("bigint")


def hour_start(ts: str | Column) -> Column:
    """The wall-clock timestamp cut to its full hour."""
    t = _col(ts)
    return F.to_date(t).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(t))
