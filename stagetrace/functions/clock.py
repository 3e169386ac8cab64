"""Arithmetic on wall-clock (TIMESTAMP_NTZ) timestamps.

Spark's `timestamp_diff` and `date_trunc` convert these timestamps through the session time zone,
which shifts values that fall in a daylight-saving gap. These expressions use interval arithmetic
instead, so their results are independent of the session time zone.
"""

from datetime import date

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MILLISECOND = "INTERVAL '0.001' SECOND"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,3})?\z"

_FIXED_GRAINS = {"second": SECOND_MS, "minute": MINUTE_MS, "hour": HOUR_MS}
_CALENDAR_GRAINS = ("week", "month", "quarter", "year")
GRAINS = (*_FIXED_GRAINS, "day", *_CALENDAR_GRAINS)


def event_time(text: str) -> str:
    """Parse an ISO string as a TIMESTAMP_NTZ truncated to milliseconds, or null if it is invalid.

    Spark's cast also accepts unpadded fields and time zones, so the input is validated with a regex.
    The common format skips that expensive check: a dash at position 5 and a dot at position 20 rule out
    unpadded fields, and the appended zeros make the cast reject anything but digits after the dot.
    """
    truncated = f"substring({text}, 1, 23)"
    return f"""CASE
        WHEN substring({text}, 20, 1) = '.' AND substring({text}, 5, 1) = '-'
             AND {text} >= '0001' AND octet_length({text}) > 20
            THEN try_cast({truncated} || '00000000' AS timestamp_ntz)
        WHEN {truncated} RLIKE r'{_TIMESTAMP_PATTERN}'
            THEN try_cast({truncated} AS timestamp_ntz)
    END"""


def wire_time(timestamp: str) -> str:
    """Format a timestamp as an ISO string with six fractional digits."""
    text = f"replace(CAST({timestamp} AS string), ' ', 'T')"
    return f"overlay('yyyy-MM-ddTHH:mm:ss.000000' PLACING {text} FROM 1)"


def timestamp_literal(value: date) -> str:
    """Return a TIMESTAMP_NTZ literal for a `datetime`, or for midnight at the start of a `date`."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def start_of_day(day: str) -> str:
    return f"CAST({day} AS timestamp_ntz)"


def date_of(timestamp: str) -> str:
    return f"CAST({timestamp} AS date)"


def hour_label(timestamp: str) -> str:
    """Format `timestamp` as an ISO string truncated to the hour, e.g. `2025-03-01T09`."""
    return f"replace(substring_index(string({timestamp}), ':', 1), ' ', 'T')"


def add_millis(timestamp: str, millis: str | int) -> str:
    return f"({timestamp} + {_MILLISECOND} * ({millis}))"


def millis_between(start: str, end: str) -> str:
    return f"(({end} - {start}) div {_MILLISECOND})"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed whole seconds, truncated toward zero."""
    return f"(({end} - {start}) div INTERVAL '1' SECOND)"


def epoch_millis(timestamp: str) -> str:
    return millis_between(_EPOCH, timestamp)


def epoch_micros(timestamp: str) -> str:
    return f"(({timestamp} - {_EPOCH}) div INTERVAL '0.000001' SECOND)"


def from_epoch_millis(millis: str) -> str:
    return add_millis(_EPOCH, millis)


def floor_time(timestamp: str, width_ms: int) -> str:
    """Round `timestamp` down to a multiple of `width_ms` since the epoch."""
    return add_millis(timestamp, f"-pmod({epoch_millis(timestamp)}, {width_ms})")


def truncate_to_grain(timestamp: str, grain: str) -> str:
    """Truncate `timestamp` to `grain`, returning a date for day or coarser grains and a timestamp otherwise."""
    if grain in _FIXED_GRAINS:
        return floor_time(timestamp, _FIXED_GRAINS[grain])
    if grain == "day":
        return date_of(timestamp)
    if grain in _CALENDAR_GRAINS:
        return f"trunc({date_of(timestamp)}, '{grain}')"
    raise ValueError(
        f"Unknown time grain {grain!r}; choose one of {', '.join(GRAINS)}."
    )
