"""Event-time parsing and formatting as column expressions.

Times embedded in messages come in two forms: ``yyyyMMdd HH:mm:ss`` text after a pipe and
epoch milliseconds after ``#&#``. Anything else parses to null rather than to a made-up time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_SEPARATOR = "|"
ALERT_SEPARATOR = "#&#"
LOG_TIME_FORMAT = "yyyyMMdd HH:mm:ss"
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999, the range of a timestamp.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999
# Unit labels for elapsed-time text, largest first: day, hour, minute, second, millisecond.
ELAPSED_UNITS = ("d", "h", "min", "s", "ms")


def before_first(value: Column, sep: str) -> Column:
    """Text before the first ``sep``; the whole value when ``sep`` is absent."""
    pos = F.instr(value, sep)
    return F.when(pos > 0, F.substr(value, F.lit(1), pos - 1)).otherwise(value)


def after_first(value: Column, sep: str) -> Column:
    """Text after the first ``sep``; null when ``sep`` is absent."""
    pos = F.instr(value, sep)
    return F.when(pos > 0, F.substr(value, pos + len(sep), F.length(value)))


def log_time_field(value: Column) -> Column:
    """The second pipe-separated field: after the first '|', up to any next '|'."""
    return F.get(F.split(value, r"\|", -1), 1)


def parse_log_time(field: Column) -> Column:
    """Exactly ``yyyyMMdd HH:mm:ss`` and a real date-time (session zone), else null."""
    shaped = field.rlike(r"^[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(shaped, F.try_to_timestamp(field, F.lit(LOG_TIME_FORMAT)))


def digits_to_millis(field: Column) -> Column:
    """One or more ASCII digits read as a long; null otherwise or on overflow."""
    return F.when(field.rlike(r"^[0-9]+\z"), field.try_cast("bigint"))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null outside the timestamp range."""
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def parse_alert_time(field: Column) -> Column:
    return millis_to_timestamp(digits_to_millis(field))


def embedded_event_time(topic: Column, value: Column) -> Column:
    """Event time carried inside a ``logs`` or ``alerts`` message value; null when bad."""
    return (F.when(topic == "logs", parse_log_time(log_time_field(value)))
            .when(topic == "alerts", parse_alert_time(after_first(value, ALERT_SEPARATOR))))


def text_and_millis(ts: Column) -> tuple[Column, Column]:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text and epoch milliseconds of a timestamp."""
    return F.date_format(ts, TEXT_FORMAT), F.unix_millis(ts)


def elapsed_text(ms: Column, units: tuple[str, ...] = ELAPSED_UNITS) -> Column:
    """Absolute milliseconds as non-zero day/hour/minute/second/millisecond parts, largest first.

    Zero gives the empty string; null gives null.
    """
    a = F.abs(ms)
    parts = [
        (F.floor(a / 86400000), units[0]),
        (F.floor(a / 3600000) % 24, units[1]),
        (F.floor(a / 60000) % 60, units[2]),
        (F.floor(a / 1000) % 60, units[3]),
        (a % 1000, units[4]),
    ]
    pieces = [F.when(v > 0, F.concat(v.cast("string"), F.lit(u))) for v, u in parts]
    return F.when(ms.isNotNull(), F.concat_ws(" ", *pieces))


def parse_compact_time(field: Column) -> Column:
    """``yyyyMMddHHmmss`` digits (session zone), with any further digits as milliseconds, else null."""
    second = F.unix_millis(F.try_to_timestamp(F.substring(field, 1, 14), F.lit("yyyyMMddHHmmss")))
    rest = F.when(F.length(field) == 14, F.lit(0)).otherwise(F.substr(field, F.lit(15)).try_cast("bigint"))
    return F.when(field.rlike(r"^[0-9]{14,}\z"), millis_to_timestamp(F.try_add(second, rest)))
