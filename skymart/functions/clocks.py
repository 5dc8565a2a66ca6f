"""Arithmetic on local times encoded as HHMM integers: 5 is 00:05, and 2400 is midnight."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

WrapMode = Literal["edge_hours", "nearest"]
OnInvalid = Literal["null", "error"]

_MIDNIGHT = 2400
_FIRST_HOUR_END = 100
_LATE_EVENING_START = 2000


def is_valid_clock(hhmm: Column) -> Column:
    """Check whether the value is a valid HHMM time. Returns null for null input."""
    return hhmm.between(0, _MIDNIGHT) & (hhmm % 100 < 60)


def minute_of_day(hhmm: Column) -> Column:
    """Convert an HHMM time to integer minutes since midnight (0 to 1439), or null if it is invalid."""
    return F.when(is_valid_clock(hhmm), _minutes(hhmm % _MIDNIGHT).cast("int"))


def clock_delay(
    actual: Column,
    scheduled: Column,
    wrap: WrapMode = "edge_hours",
    invalid: OnInvalid = "null",
) -> Column:
    """Return the delay in minutes from the scheduled to the actual HHMM time, as a double.

    HHMM times have no date, so ``wrap`` controls when a midnight rollover is assumed:

    * ``edge_hours``: only if one time is in hour 0 and the other in hours 20 to 23. The published mart uses this
      rule, although an actual time of 01:30 against a scheduled 23:50 then counts as 1340 minutes early.
    * ``nearest``: whenever that brings the result into the range -720 to 719.

    Invalid times return null, or fail the job if ``invalid="error"``.
    """
    delay = _wrapped_difference(actual % _MIDNIGHT, scheduled % _MIDNIGHT, wrap)
    validated_delay = F.when(is_valid_clock(actual) & is_valid_clock(scheduled), delay)
    if invalid == "error":
        for hhmm in (actual, scheduled):
            message = F.format_string("Invalid HHMM clock: %d", hhmm)
            validated_delay = validated_delay.when(
                ~is_valid_clock(hhmm), F.raise_error(message)
            )
    elif invalid != "null":
        raise ValueError(f"invalid must be 'null' or 'error', not {invalid!r}.")
    return validated_delay


def local_time(date: Column, hhmm: Column) -> Column:
    """Combine a date and an HHMM time into a ``timestamp_ntz``, treating 2400 as 00:00 on the same date."""
    return F.timestamp_add("MINUTE", minute_of_day(hhmm), date.cast("timestamp_ntz"))


def _wrapped_difference(actual: Column, scheduled: Column, wrap: WrapMode) -> Column:
    raw_diff = _minutes(actual) - _minutes(scheduled)
    if wrap == "nearest":
        half_day = MINUTES_PER_DAY // 2
        is_next_day = raw_diff < -half_day
        is_previous_day = raw_diff >= half_day
    elif wrap == "edge_hours":
        is_next_day = _spans_midnight(scheduled, actual)
        is_previous_day = _spans_midnight(actual, scheduled)
    else:
        raise ValueError(f"wrap must be 'edge_hours' or 'nearest', not {wrap!r}.")
    return raw_diff + F.when(is_next_day, MINUTES_PER_DAY).when(
        is_previous_day, -MINUTES_PER_DAY
    ).otherwise(0)


def _minutes(hhmm: Column) -> Column:
    """Convert HHMM to minutes using doubles, which are exact here and avoid Spark's per-row overflow checks."""
    return F.floor(hhmm / 100) * 60.0 + hhmm % 100


def _spans_midnight(start: Column, end: Column) -> Column:
    return (start >= _LATE_EVENING_START) & (end < _FIRST_HOUR_END)
