"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

Stored times are wall-clock values without a zone. Every function here works on
their fields directly, so the session time zone never changes a result: date
keys are built from integer parts, never through ``date_format`` (which passes
values through the session zone).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
EPOCH = dt.datetime(1970, 1, 1)


def ntz(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, parsed from text so no zone is involved."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def add_hours(ts: Column, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def add_days(ts: Column, days: int | Column) -> Column:
    return F.timestamp_add("DAY", days if isinstance(days, Column) else F.lit(days), ts)


def local_date(ts: Column, offset_hours: int = 0) -> Column:
    """Calendar date of ``ts`` shifted by a fixed UTC offset."""
    return F.to_date(add_hours(ts, offset_hours)) if offset_hours else F.to_date(ts)


def date_text(d: Column) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return d.cast("date").cast("string")


def year_text(d: Column) -> Column:
    return F.format_string("%04d", F.year(d))


def month_text(d: Column) -> Column:
    """Zero-padded month, so January is ``'01'``."""
    return F.format_string("%02d", F.month(d))


def compact_day(d: Column) -> Column:
    """``yyyyMMdd`` text of a date."""
    return F.format_string("%04d%02d%02d", F.year(d), F.month(d), F.dayofmonth(d))


def epoch_micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH), ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, rounded down."""
    m = epoch_micros(ts)
    return ((m - F.pmod(m, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("bigint")


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text, independent of the session zone."""
    return F.concat(
        date_text(F.to_date(ts)),
        F.lit(" "),
        F.format_string(
            "%02d:%02d:%02d.%06d",
            F.hour(ts),
            F.minute(ts),
            F.second(ts),
            F.pmod(epoch_micros(ts), F.lit(MICROS_PER_SECOND)),
        ),
    )


def utc_from_zone(ts: Column, zone: str) -> Column:
    """Read ``ts`` as wall-clock time in ``zone`` and return UTC wall-clock time."""
    if zone.upper() in ("UTC", "Z", "+00:00"):
        return ts
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)


def partition_keys(ts: Column, prefix: str = "") -> dict[str, Column]:
    """String ``year``, ``month`` and ``yyyy-MM-dd`` keys of a timestamp's date."""
    d = F.to_date(ts)
    return {
        f"{prefix}year": year_text(d),
        f"{prefix}month": month_text(d),
        f"{prefix}date": date_text(d),
    }


def timestamp_at(day: Column, time_of_day: str) -> Column:
    """Timestamp from a ``yyyy-MM-dd`` date text and a ``HH:mm:ss`` time of day."""
    return F.to_timestamp_ntz(F.concat(day, F.lit(" " + time_of_day)), F.lit("yyyy-MM-dd HH:mm:ss"))


def shift_date_text(day: Column, days: int) -> Column:
    """Add signed days to a ``yyyy-MM-dd`` text and format it back."""
    return date_text(F.date_add(F.to_date(day), days))


def in_window(ts: Column, start: Column, end: Column, inclusive_end: bool = False) -> Column:
    """``start <= ts < end`` (or ``<= end``); NULL times are never inside."""
    upper = ts <= end if inclusive_end else ts < end
    return (ts >= start) & upper


def calendar_parts(ts: Column, offset_hours: int = 0) -> dict[str, Column]:
    """Epoch seconds, date and padded/unpadded parts of ``ts`` shifted by an offset."""
    s = add_hours(ts, offset_hours) if offset_hours else ts
    d = F.to_date(s)
    return {
        "epoch_seconds": epoch_seconds(s),
        "date": date_text(d),
        "year": year_text(d),
        "month": month_text(d),
        "month_no_pad": F.month(d).cast("string"),
        "day": F.format_string("%02d", F.dayofmonth(d)),
        "day_no_pad": F.dayofmonth(d).cast("string"),
        "hour": F.format_string("%02d", F.hour(s)),
    }


def batch_windows(
    runs: DataFrame,
    run_time: str,
    offset_hours: int = 0,
    lookback_days: int = 0,
    lookahead_days: int = 1,
    start_time: str = "00:00:00",
    end_time: str = "23:59:59",
) -> DataFrame:
    """Batch window of every run in ``runs`` at once.

    With ``D`` the date of run time plus the offset, a window starts
    ``lookback_days`` before ``D`` at ``start_time`` and ends, inclusive,
    ``lookahead_days`` after ``D`` at ``end_time``. A whole backfill range is one
    projection instead of a loop on the driver.
    """
    base = local_date(F.col(run_time), offset_hours)
    start = timestamp_at(date_text(F.date_sub(base, lookback_days)), start_time)
    end = timestamp_at(date_text(F.date_add(base, lookahead_days)), end_time)
    return (
        runs.withColumn("base_date", date_text(base))
        .withColumn("window_start", start)
        .withColumn("window_end", end)
        .withColumn("start_date", date_text(F.to_date(F.col("window_start"))))
        .withColumn("end_date", date_text(F.to_date(F.col("window_end"))))
    )


def day_range(first: str, last: str) -> list[str]:
    """Inclusive list of ``yyyy-MM-dd`` days (run parameters, not data)."""
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def day_shift(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


def local_day_bounds(first: str, last: str, offset_hours: int) -> tuple[dt.datetime, dt.datetime]:
    """Stored-time bounds ``[start, end)`` covering local days ``first``..``last``."""
    start = dt.datetime.fromisoformat(first) - dt.timedelta(hours=offset_hours)
    end = dt.datetime.fromisoformat(last) + dt.timedelta(days=1, hours=-offset_hours)
    return start, end
