"""Time expressions: strict parsing of event-time text and epoch-aligned buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Largest epoch-millisecond value whose microseconds still fit a 64-bit integer.
MAX_EPOCH_MILLIS = 9223372036854775


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """``yyyy-MM-dd``, 'T' or one space, ``HH:mm:ss``, an optional fraction of up to six
    digits and nothing else, naming a real calendar time; read in the session time zone
    (UTC for this library). Anything else is null."""
    t = _col(text)
    return F.when(t.rlike(ISO_SECONDS),
                  F.try_to_timestamp(F.regexp_replace(t, "T", " "),
                                     F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))


def millis_to_time(millis: str | Column) -> Column:
    """Epoch milliseconds to a timestamp; null when out of range."""
    m = _col(millis)
    return F.when((m >= 0) & (m <= MAX_EPOCH_MILLIS), F.timestamp_millis(m))


def bucket_start_ms(ts: str | Column, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``ts``, in epoch ms."""
    ms = F.unix_millis(_col(ts))
    return ms - F.pmod(ms, F.lit(width_ms))


def seconds(duration: str) -> int:
    """'10 seconds', '1 hour', '2 minutes', '1 day' → whole seconds."""
    amount, unit = duration.split()
    unit = unit.rstrip("s").lower()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * factor
