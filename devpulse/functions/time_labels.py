"""Day and hour labels of instants in an explicit time zone.

The labels never depend on the session time zone: an instant is turned into a UTC wall
clock (TIMESTAMP_NTZ) by integer arithmetic and then converted to the requested zone.

Any long is an instant. The calendar repeats every 400 years, weekdays included, so instants
outside the years 1 to 9999 are labelled by their twin between 2370 and 2770.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CYCLE_MILLIS = 146_097 * 86_400_000
# From the second day of year 1 to the last but one of 9999: no time zone leads out of these years.
COMMON_MILLIS = (-62_135_510_400_000, 253_402_214_400_000)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_from_millis(millis: Column, tz: str) -> Column:
    """Local wall-clock time in ``tz`` of epoch milliseconds, or of their twin (see above)."""
    twin = F.pmod(millis, F.lit(CYCLE_MILLIS)) + F.lit(CYCLE_MILLIS)
    utc = F.timestamp_add("MILLISECOND", F.when(millis.between(*COMMON_MILLIS), millis).otherwise(twin), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def wall_clock_from_timestamp(ts: Column, tz: str) -> Column:
    """Local wall-clock time in ``tz`` of a TIMESTAMP (an instant)."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def day_label(wall_clock: Column) -> Column:
    """'yyyy-MM-dd' of a wall-clock time."""
    return F.to_date(wall_clock).cast("string")


def hour_label(wall_clock: Column) -> Column:
    """'00'..'23' of a wall-clock time."""
    return F.lpad(F.hour(wall_clock).cast("string"), 2, "0")


def _year(day: Column) -> Column:
    return F.left(day, F.length(day) - 6).cast("bigint")


def event_day(millis: Column, tz: str = "UTC") -> Column:
    """Day of epoch milliseconds in ``tz``; years above 9999 have more digits and no sign."""
    wall, cycle = wall_clock_from_millis(millis, tz), F.lit(CYCLE_MILLIS)
    cycles = F.round(millis / cycle - F.pmod(millis, cycle) / cycle).cast("bigint") - 1
    far = F.concat((F.year(wall) + cycles * 400).cast("string"), F.date_format(wall, "-MM-dd"))
    return F.when(millis.between(*COMMON_MILLIS), day_label(wall)).otherwise(far)


def add_days(day: Column, days: Column | int) -> Column:
    """The label of the day that is ``days`` after ``day``, for labels of any year."""
    near = F.date_add(F.try_to_date(day), days).cast("string")
    twin_year = F.pmod(_year(day), F.lit(400)) + 2000
    moved = F.date_add(F.to_date(F.concat(twin_year.cast("string"), F.right(day, F.lit(6)))), days)
    far = F.concat((_year(day) + F.year(moved) - twin_year).cast("string"), F.date_format(moved, "-MM-dd"))
    return F.when((F.length(day) == 10) & ~day.startswith("9999"), near).otherwise(far)


def month_label(day: Column) -> Column:
    """'yyyy-MM' of a day label."""
    return F.left(day, F.length(day) - 3)


def day_order(day: Column) -> Column:
    """Sorts day labels by time: a year with more digits is later."""
    return F.struct(F.length(day), day)


def event_hour(millis: Column, tz: str = "UTC") -> Column:
    return hour_label(wall_clock_from_millis(millis, tz))


def arrival_day(ts: Column, tz: str = "UTC") -> Column:
    """Day of an arrival or processing TIMESTAMP in ``tz``."""
    return day_label(wall_clock_from_timestamp(ts, tz))


def _known_date(day: Column) -> Column:
    """DATE of a day label; days outside the years 1 to 9999 count as near the ends of these."""
    end = F.when(day.startswith("-"), F.lit("0001-01-03")).otherwise(F.lit("9999-12-29"))
    return F.coalesce(F.when(F.length(day) == 10, F.try_to_date(day)), F.to_date(end))


def _midnight_instant(date: Column, tz: str) -> Column:
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), date.cast("timestamp_ntz"))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), utc_wall))


def day_start_instant(day: Column, tz: str = "UTC") -> Column:
    """The instant (TIMESTAMP) of midnight at the start of ``day`` in ``tz``."""
    return _midnight_instant(_known_date(day), tz)


def day_end_instant(day: Column, tz: str = "UTC") -> Column:
    """The instant (TIMESTAMP) of midnight after ``day`` in ``tz``."""
    return _midnight_instant(F.date_add(_known_date(day), 1), tz)


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated."""
    return F.unix_millis(ts)
