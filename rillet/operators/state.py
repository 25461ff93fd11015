"""Per-key state machines for device buckets and click sessions.

Each machine is a small pandas step over one key's rows, run through ``applyInPandasWithState``:
Spark hands each key's rows of a micro-batch and its stored state to the step, and stores the new
state. Stored history goes through the same machines in ordered slices
(:mod:`rillet.sources.replay`), so a key's group is never larger than its part of a slice.

Buckets are epoch-aligned 5-minute spans in epoch milliseconds; their reported end is
inclusive, ``start + 299999``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BUCKET_MS = 300_000

BUCKET_SUMS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("sum", T.DoubleType()),
])


def _concat(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = list(chunks)
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


# ---- rollover: one open bucket per device, emitted when a later bucket arrives ----------

ROLLOVER_STATE = T.StructType([
    T.StructField("open_start", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("has_metric", T.BooleanType()),
])


def rollover_step(state: tuple | None, rows: pd.DataFrame) -> tuple[tuple | None, list]:
    """Advance one device over ``rows`` (columns ``bucket``, ``metric``, in arrival order).

    A row in the open bucket adds its metric, a row in a later bucket emits the open bucket
    and opens its own, a row in an earlier bucket is dropped. Returns the new state and the
    emitted ``(start, sum or None)`` pairs.
    """
    open_start, total, has = state if state is not None else (None, 0.0, False)
    emitted = []
    for bucket, metric in zip(rows["bucket"].tolist(), rows["metric"].tolist()):
        if open_start is not None and bucket < open_start:
            continue
        if open_start is not None and bucket > open_start:
            emitted.append((open_start, total if has else None))
        if open_start is None or bucket > open_start:
            open_start, total, has = bucket, 0.0, False
        if metric is not None and not pd.isna(metric):
            total, has = total + float(metric), True
    return (open_start, total, has), emitted


def live_rollover(readings: DataFrame) -> DataFrame:
    """Decoded readings (a stream with ``device_id``, ``reading_id``, ``event_time``,
    ``metric``) to emitted buckets, keeping one open bucket per device across batches.
    Within a batch a device's rows are taken in ``reading_id`` order."""

    def step(key, chunks, state: GroupState):
        rows = _concat(chunks).sort_values("reading_id", kind="stable")
        previous = state.get if state.exists else None
        new_state, emitted = rollover_step(previous, rows)
        state.update(new_state)
        if emitted:
            yield pd.DataFrame({"device_id": [key[0]] * len(emitted),
                                "window_start": [s for s, _ in emitted],
                                "window_end": [s + BUCKET_MS - 1 for s, _ in emitted],
                                "sum": [v for _, v in emitted]})

    ms = F.unix_millis("event_time")
    prepared = readings.select("device_id", "reading_id", (ms - F.pmod(ms, F.lit(BUCKET_MS)))
                               .alias("bucket"), "metric")
    return prepared.groupBy("device_id").applyInPandasWithState(
        step, BUCKET_SUMS, ROLLOVER_STATE, "append", GroupStateTimeout.NoTimeout)


# ---- expiry: a map of open buckets per device, emitted two or more buckets later -------

EXPIRY_STATE = T.StructType([T.StructField("open", T.MapType(T.LongType(), T.DoubleType()))])


def expiry_step(open_buckets: dict, rows: list[tuple[int, float]]) -> list[tuple[int, float]]:
    """Add one batch's ``rows`` (a bucket and a metric or sum of metrics, 0 for none) of
    one device to ``open_buckets``, then emit and remove every open bucket that ends before
    a bucket of this batch begins with a gap of one bucket or more."""
    for bucket, total in rows:
        open_buckets[bucket] = open_buckets.get(bucket, 0.0) + total
    latest = max(bucket for bucket, _ in rows)
    emitted = [(b, open_buckets[b]) for b in sorted(open_buckets) if latest > b + BUCKET_MS]
    for b, _ in emitted:
        del open_buckets[b]
    return emitted


EXPIRY_OUT = T.StructType([*BUCKET_SUMS.fields, T.StructField("batch_hour", T.TimestampType())])


def live_expiry(readings: DataFrame, batch_time: str = "batch_hour") -> DataFrame:
    """Decoded readings (a stream) to emitted buckets, with a per-device map of open bucket sums
    kept across micro-batches. Every row carries its arrival interval in ``batch_time``; a
    micro-batch may hold several whole intervals, which are taken in order."""

    def step(key, chunks, state: GroupState):
        open_buckets = dict(state.get[0]) if state.exists and state.get[0] else {}
        # Most devices report a few readings an hour, so plain lists are faster here than frames.
        intervals: dict = {}
        for rows in chunks:
            for interval, bucket, metric in zip(rows["interval"].tolist(), rows["bucket"].tolist(),
                                                rows["metric"].tolist()):
                intervals.setdefault(interval, []).append((bucket, metric))
        out = [(key[0], start, start + BUCKET_MS - 1, total, interval)
               for interval in sorted(intervals)
               for start, total in expiry_step(open_buckets, intervals[interval])]
        state.update((open_buckets,))
        if out:
            yield pd.DataFrame(out, columns=EXPIRY_OUT.fieldNames(), dtype=object)

    # Intervals pass through Python as numbers: times would have to be moved between time zones.
    ms = F.unix_millis("event_time")
    prepared = (readings.where(F.col(batch_time).isNotNull())
                .select("device_id", (ms - F.pmod(ms, F.lit(BUCKET_MS))).alias("bucket"),
                        F.coalesce(F.nanvl("metric", F.lit(0.0)), F.lit(0.0)).alias("metric"),
                        F.unix_micros(batch_time).alias("interval")))
    emitted = prepared.groupBy("device_id").applyInPandasWithState(
        step, T.StructType([*BUCKET_SUMS.fields, T.StructField("batch_hour", T.LongType())]), EXPIRY_STATE,
        "append", GroupStateTimeout.NoTimeout)
    return emitted.withColumn("batch_hour", F.timestamp_micros("batch_hour"))


# ---- rolling mean of the last n clicks per session -------------------------------------

ROLLING_OUT = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("avg_duration", T.DoubleType()),
])
ROLLING_STATE = T.StructType([T.StructField("recent", T.ArrayType(T.LongType()))])


def rolling_step(recent: list[int], durations: list[int], n: int) -> tuple[list[int], list]:
    """Slide the last ``n - 1`` durations over new ``durations``; returns the kept tail and,
    per new click, the mean of its last ``n`` clicks (None before the ``n``-th click)."""
    means = []
    window = list(recent)
    for d in durations:
        window.append(int(d))
        means.append(sum(window[-n:]) / n if len(window) >= n else None)
        window = window[-(n - 1):] if n > 1 else []
    return window, means


def live_rolling_average(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Decoded clicks (a stream with ``session_id``, ``partition``, ``offset``,
    ``click_duration``) to the mean of each session's last ``n`` clicks, one row per click
    from the ``n``-th on; the last ``n - 1`` durations are kept per session across batches.
    Within a batch clicks are ordered by (partition, offset)."""

    by_place = lambda click: [math.inf if v is None else v for v in click[:2]]  # missing places last

    def step(key, chunks, state: GroupState):
        rows = sorted((tuple(click.values()) for rows in chunks for click in rows["click"]), key=by_place)
        recent = list(state.get[0]) if state.exists else []
        kept, means = rolling_step(recent, [duration for *_, duration in rows], n)
        state.update((kept,))
        out = [(key[0], partition, offset, mean)
               for (partition, offset, _), mean in zip(rows, means) if mean is not None]
        if out:
            # Finding a type for every column would take longer than the rest of the step.
            yield pd.DataFrame(out, columns=ROLLING_OUT.fieldNames(), dtype=object)

    # Most sessions have a few clicks, and each column costs more to hand over than those few rows.
    return (clicks.select("session_id", F.struct("partition", "offset", "click_duration").alias("click"))
            .groupBy("session_id")
            .applyInPandasWithState(step, ROLLING_OUT, ROLLING_STATE, "append",
                                    GroupStateTimeout.NoTimeout))
