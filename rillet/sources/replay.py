"""Replay a stored table as a stream of arrival slices, oldest first.

A slice holds all rows of a run of arrival hours. It is written to its own folder and the job runs
until it has read it; only then comes the next slice. So a job with state sees history in the order
in which it arrived, and no micro-batch or Python group is larger than a slice, however long the
history is. This is how a backfill feeds the same streaming job that runs live.

Slices stay in the job's folder, and so does the job's checkpoint. A later replay into the same
folder delivers only hours after the last one delivered. A replay that was cut off goes on with the
slice that it was at. An hour is delivered whole: rows added later to an hour that has been delivered
are not replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.sources.folders import finished_folders

ARRIVAL_HOUR = "batch_hour"
#: Arrival hours in a slice, two weeks. Fewer make smaller batches and less state in memory.
SLICE_HOURS = 14 * 24
HOUR = 3600


def arrival_slices(hours: list[int], slice_hours: int) -> list[tuple[int, int]]:
    """First and last hour of each slice: runs of the given hours (in epoch seconds, ascending)
    that span less than ``slice_hours`` each."""
    slices: list[tuple[int, int]] = []
    for hour in hours:
        if slices and hour < slices[-1][0] + slice_hours * HOUR:
            slices[-1] = (slices[-1][0], hour)
        else:
            slices.append((hour, hour))
    return slices


def replay(table: DataFrame, arrival: str, folder: str, run: Callable[[DataFrame], object],
           prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
           slice_hours: int = SLICE_HOURS) -> None:
    """Hand the rows of ``table`` to a streaming job in slices, ordered by the time ``arrival``.

    ``run`` gets the stream of slices under ``folder``, each row with its ``batch_hour``, and runs a
    query with a checkpoint of its own until it has caught up. ``prepare`` changes a slice's rows
    before they are handed over, for example to sum them. Rows without an arrival time come first.
    """
    spark = table.sparkSession
    rows = table.withColumn(ARRIVAL_HOUR, F.coalesce(F.date_trunc("hour", arrival), F.timestamp_seconds(F.lit(0))))
    delivered = max((int(name) for name in finished_folders(spark, folder)), default=None)
    schema = prepare(rows).schema
    stream = lambda: spark.readStream.schema(schema).parquet(f"{folder}/*")
    hours = rows.select(F.unix_seconds(ARRIVAL_HOUR).alias("hour")).distinct()
    if delivered is not None:
        run(stream())
        hours = hours.where(F.col("hour") > delivered)
    for first, last in arrival_slices(sorted(hour for hour, in hours.collect()), slice_hours):
        time = F.col(arrival)
        own = (time >= F.timestamp_seconds(F.lit(first))) & (time < F.timestamp_seconds(F.lit(last + HOUR)))
        part = rows.where(own | time.isNull() if not first else own)
        prepare(part).write.mode("overwrite").parquet(f"{folder}/{last}")
        run(stream())
