"""Outer joins of two event-time streams.

Spark keeps both sides of a stream-stream join in state. For an outer join it can only
emit a row without a partner once no partner can still arrive, which it knows from the
watermarks and a time bound in the join condition: a row at time ``t`` matches partners in
``[t - tolerance, t + tolerance]``, and once the watermark of the other side passes
``t + tolerance`` the row is emitted with nulls and dropped from state. The state therefore
holds about ``tolerance + delay`` of each side, whatever the length of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_bounded(left_time: str, right_time: str, tolerance: str) -> Column:
    """``right_time`` within ``tolerance`` of ``left_time``, both ways."""
    span = F.expr(f"INTERVAL {tolerance}")
    return F.col(right_time).between(F.col(left_time) - span, F.col(left_time) + span)


def outer_stream_join(left: DataFrame, right: DataFrame, on: Column, *, left_time: str,
                      right_time: str, delay: str, tolerance: str,
                      how: str = "full_outer") -> DataFrame:
    """Join two streams on ``on`` and event times within ``tolerance``; ``how`` is
    ``full_outer``, ``left_outer``, ``right_outer`` or ``inner``. Each side is watermarked
    ``delay`` behind its own newest event time. Column names of the sides must differ."""
    watermarked_left = left.withWatermark(left_time, delay)
    watermarked_right = right.withWatermark(right_time, delay)
    condition = on & time_bounded(left_time, right_time, tolerance)
    return watermarked_left.join(watermarked_right, condition, how)
