"""Event-time watermarks evaluated over arrival batches of a stored feed.

A streaming query moves its watermark after each micro-batch to the largest event time seen
so far minus a delay; a batch is judged against the watermark left by the batches before
it. For a stored feed whose batches are defined by arrival time (every arrival second, every
arrival hour), :func:`batch_watermarks` computes, for every batch at once, the watermark in
force and the one it leaves behind. From those, late rows, closed windows and per-batch
progress follow with ordinary joins and aggregates, and they can be checked exactly,
including the rows a live query drops without a trace.

The running maximum over batches is a two-level scan, so no single task sees every batch:
batches are grouped into coarse blocks (hours or days); a small table of block maxima gives
the maximum of all earlier blocks, and a window inside each block adds the earlier batches
of the same block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(df: DataFrame, partition: list[str], order: str, value: str,
                       block: Column) -> DataFrame:
    """Adds ``max_before``: the largest ``value`` over rows earlier in ``order`` within
    ``partition`` (null when there is none). ``block`` must rise with ``order``."""
    rows = df.withColumn("_block", block)
    blocks = (rows.groupBy(*partition, "_block").agg(F.max(value).alias("_block_max"))
              .withColumn("_earlier_blocks",
                          F.max("_block_max").over(Window.partitionBy(*partition)
                                                   .orderBy("_block").rowsBetween(
                                                       Window.unboundedPreceding, -1)))
              .drop("_block_max"))
    inside = Window.partitionBy(*partition, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("_earlier_rows", F.max(value).over(inside))
            .join(blocks, [*partition, "_block"], "left")
            .withColumn("max_before", F.greatest("_earlier_blocks", "_earlier_rows"))
            .drop("_block", "_earlier_blocks", "_earlier_rows"))


def batch_watermarks(rows: DataFrame, batch: str, event: str, delay_seconds: int,
                     block: str = "day", left_before: int | None = None) -> DataFrame:
    """One row per batch of ``rows`` (a batch holds all rows with one value of ``batch``;
    ``event`` may be null for rows without a usable event time).

    Columns: the batch, ``rows`` (rows with an event time), ``min_event``, ``max_event``,
    ``watermark_in_force`` (largest event time of all earlier batches minus the delay, null
    for none) and ``watermark`` (the same including this batch). ``left_before`` is the watermark,
    in epoch microseconds, that batches before all of these ones have left.
    """
    delay = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    per_batch = rows.groupBy(batch).agg(F.count(event).alias("rows"),
                                        F.min(event).alias("min_event"),
                                        F.max(event).alias("max_event"))
    scanned = running_max_before(per_batch, [], batch, "max_event",
                                 F.date_trunc(block, F.col(batch)))
    left = F.timestamp_micros(F.lit(left_before).cast("bigint"))
    return scanned.select(
        batch, "rows", "min_event", "max_event",
        F.greatest(F.col("max_before") - delay, left).alias("watermark_in_force"),
        F.greatest(F.greatest("max_before", "max_event") - delay, left).alias("watermark"))
