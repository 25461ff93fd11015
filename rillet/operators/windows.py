"""Time windows over an event-time (or arrival-time) column.

Windows are epoch-aligned and half-open, ``[start, start + length)``, and a new one starts
every ``slide``. A row belongs to ``length / slide`` windows, so aggregating sliding windows
row by row copies every row that many times (120 times for an hour sliding every 30 s).
:func:`sliding_aggregate` avoids that: it first aggregates rows into *panes* one slide wide,
then copies each pane into the windows that cover it and merges the partial results. The
copying then grows with the number of panes, which is bounded by the time span, instead of
with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import seconds

# How a partial result of each kind is merged across panes.
MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def window_rows(df: DataFrame, time_col: str, length: str, slide: str | None = None,
                columns: Sequence[str] = ()) -> DataFrame:
    """Every row once per window that holds it, with ``window_start`` and ``window_end``."""
    w = F.window(F.col(time_col), length, slide) if slide else F.window(F.col(time_col), length)
    return (df.where(F.col(time_col).isNotNull())
            .select(w.alias("_w"), *columns)
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *columns))


def pane_start(time_col: str | Column, slide_s: int) -> Column:
    """Start of the slide-wide pane holding the time, in epoch microseconds."""
    us = F.unix_micros(F.col(time_col) if isinstance(time_col, str) else time_col)
    return us - F.pmod(us, F.lit(slide_s * 1_000_000))


def sliding_aggregate(df: DataFrame, time_col: str, length: str, slide: str | None,
                      keys: Sequence[str | Column], measures: dict[str, tuple[str, Column]]
                      ) -> DataFrame:
    """Aggregate ``measures`` per window and key.

    ``measures`` maps an output name to ``(kind, column)`` with kind ``sum``, ``count``,
    ``min`` or ``max``; ``count`` counts non-null values of its column (use ``F.lit(1)`` for
    rows). Rows with a null time belong to no window. One row per window and key that holds
    at least one row.
    """
    length_s, slide_s = _lengths(length, slide)
    per_row = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    panes = (df.where(F.col(time_col).isNotNull())
             .groupBy(pane_start(time_col, slide_s).alias("_pane"), *key_cols)
             .agg(*[per_row[kind](c).alias(name) for name, (kind, c) in measures.items()]))
    key_names = [c for c in panes.columns if c not in ("_pane", *measures)]
    return _widen(panes, key_names, {name: kind for name, (kind, _) in measures.items()},
                  length_s, slide_s)


def widen_panes(panes: DataFrame, pane_col: str, length: str, slide: str,
                keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Windows of ``length`` starting every ``slide`` from panes that are already
    aggregated: one row per pane and key, ``pane_col`` the pane's start (a timestamp aligned
    to ``slide``), and partial results in the ``measures`` columns, each merged by its kind
    (``sum``, ``count``, ``min`` or ``max``). Same output as :func:`sliding_aggregate` over
    the rows the panes came from."""
    length_s, slide_s = _lengths(length, slide)
    ready = panes.select(F.unix_micros(F.col(pane_col)).alias("_pane"), *keys, *measures)
    return _widen(ready, list(keys), measures, length_s, slide_s)


def _lengths(length: str, slide: str | None) -> tuple[int, int]:
    length_s = seconds(length)
    slide_s = seconds(slide) if slide else length_s
    if length_s % slide_s:
        raise ValueError("the window length must be a multiple of the slide")
    return length_s, slide_s


def _widen(panes: DataFrame, key_names: list[str], kinds: dict[str, str], length_s: int,
           slide_s: int) -> DataFrame:
    """Copy each pane (``_pane`` in epoch microseconds) into the windows covering it and
    merge the partial results per window and key."""
    copies = length_s // slide_s
    if copies > 1:
        if key_names:
            # Place all panes of a key together first: the copies are then merged inside
            # each partition, so the pane rows are shuffled once instead of once per copy.
            # A key has at most one pane per slide of the time span, so even a hot key
            # is a small group here.
            panes = panes.repartition(*key_names)
        panes = (panes.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                 .withColumn("_pane", F.col("_pane") - F.col("_j").cast("bigint") * F.lit(slide_s * 1_000_000))
                 .groupBy("_pane", *key_names)
                 .agg(*[MERGE[kind](name).alias(name) for name, kind in kinds.items()]))
    return panes.select(
        F.timestamp_micros("_pane").alias("window_start"),
        F.timestamp_micros(F.col("_pane") + F.lit(length_s * 1_000_000)).alias("window_end"),
        *key_names, *kinds)
