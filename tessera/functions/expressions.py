"""Shared column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    """The Unix epoch as a wall-clock timestamp; arithmetic on it needs no zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Local zone of the calendar date parts in the latency report.
LOCAL_ZONE = "Europe/Rome"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a, b) -> Column:
    """SQL integer division ``a div b``, truncating toward zero."""
    return F.call_function("div", _col(a), _col(b) if not isinstance(b, int) else F.lit(b))


def is_live(flag="deleted") -> Column:
    """``NOT coalesce(deleted, false)``: a NULL deletion flag means live."""
    return ~F.coalesce(_col(flag), F.lit(False))


def minute_slot_epoch(ms) -> Column:
    """Epoch second at which the minute holding ``ms`` starts: ``(ms div 60000) * 60``."""
    return div(_col(ms).cast("long"), 60000) * F.lit(60)


def ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds as a UTC timestamp with millisecond precision."""
    return F.timestamp_millis(_col(ms))


def utc_date_of_ms(ms) -> Column:
    """UTC calendar date of an epoch-ms value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86400000)).cast("int"))


def ntz_from_epoch_seconds(secs) -> Column:
    """Seconds since 1970-01-01 00:00:00 as a timestamp without zone."""
    return F.timestamp_add("SECOND", _col(secs).cast("long"), epoch_ntz())


def epoch_seconds_of_ntz(ts) -> Column:
    """A wall-clock timestamp read as UTC, in epoch seconds with fraction."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts)).cast("double") / F.lit(1e6)


def rome_date_parts(ms) -> list[Column]:
    """Year, month and day in Europe/Rome of an epoch-ms instant cut to whole seconds."""
    secs = F.floor(_col(ms) / F.lit(1000))
    local = F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), ntz_from_epoch_seconds(secs))
    return [F.year(local).alias("year"), F.month(local).alias("month"),
            F.dayofmonth(local).alias("day")]


def status_starts(status, digit: str) -> Column:
    """The status written in decimal starts with ``digit`` (``LIKE '2%'`` on an integer)."""
    return _col(status).cast("string").startswith(digit)


def round_percent(part, whole) -> Column:
    """``round(100 * part / whole, 2)`` half-up, as decimal(38,2), exactly.

    Computed as ``(20000 * part + whole) div (2 * whole)`` hundredths, so no
    intermediate rounding of a decimal quotient can move a half-way case.
    """
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    hundredths = div(p * F.lit(20000) + w, w * F.lit(2))
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")


def int_percent(part, whole) -> Column:
    """``(100 * part) div whole``, truncated; NULL when ``whole`` is 0 or NULL."""
    den = F.when(_col(whole) != 0, _col(whole).cast("long"))
    return div(_col(part).cast("long") * F.lit(100), den)
