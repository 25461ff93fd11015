"""Judge a feed's rows by a watermark in one streamed pass, and keep what a windowed query drops.

A windowed query with a watermark drops late rows without a trace, and judges all rows of a
micro-batch alike. :class:`LatenessGate` stands before it. It judges each arrival interval (an hour, a
second) by the watermark that the intervals before it left, however many of them a micro-batch
holds, and lands four outputs per micro-batch: a summary of the rows that are in time, the late
rows, the rows without a usable event time, and one row of metrics per interval. The summaries are
a stream again, which an ordinary windowed query closes.

A micro-batch that is handed over again replaces its own outputs, and reads the watermark from those
of the micro-batch before it. So a job goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.watermarks import batch_watermarks
from rillet.sources.folders import finished_folders, read_or_empty

KEPT, LATE, UNUSABLE, PROGRESS = "kept", "late", "unusable", "progress"


class LatenessGate:
    """The outputs of one feed under ``folder``.

    The feed's rows have ``event_time``, null where it is unusable, and their arrival ``interval``.
    ``is_late`` says when a row is late, from its columns and ``watermark_in_force`` (null before
    any event). ``summary`` reduces the rows that are in time; it must keep an ``event_time``
    for each window, the largest, since the windowed query takes its watermark from there.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str, delay_seconds: int,
                 is_late: Column, summary: Callable[[DataFrame], DataFrame], block: str = "day"):
        self.spark, self.folder, self.interval, self.block = spark, folder, interval, block
        self.delay_seconds, self.is_late, self.summary = delay_seconds, is_late, summary

    def _watermark_before(self, batch_id: int) -> int | None:
        """The watermark that the last earlier micro-batch left, in epoch microseconds."""
        earlier = [int(name) for name in finished_folders(self.spark, f"{self.folder}/{PROGRESS}")
                   if int(name) < batch_id]
        if not earlier:
            return None
        last = self.spark.read.parquet(f"{self.folder}/{PROGRESS}/{max(earlier)}")
        return last.agg(F.max(F.unix_micros("watermark"))).first()[0]

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Judge one micro-batch; a handler for ``foreachBatch``."""
        place = lambda output: f"{self.folder}/{output}/{int(batch_id)}"
        batch = batch.persist()
        try:
            marks = batch_watermarks(batch, self.interval, "event_time", self.delay_seconds, self.block,
                                     self._watermark_before(batch_id))
            marks.write.mode("overwrite").parquet(place(PROGRESS))
            marks = batch.sparkSession.read.schema(marks.schema).parquet(place(PROGRESS))
            usable = F.col("event_time").isNotNull()
            judged = batch.where(usable).join(marks.select(self.interval, "watermark_in_force"), self.interval)
            late = F.coalesce(self.is_late, F.lit(False))
            for output, rows in ((KEPT, self.summary(judged.where(~late))), (LATE, judged.where(late)),
                                 (UNUSABLE, batch.where(~usable))):
                rows.write.mode("overwrite").parquet(place(output))
        finally:
            batch.unpersist()

    def read(self, output: str, like: DataFrame) -> DataFrame:
        """``LATE``, ``UNUSABLE`` or ``PROGRESS`` rows of all micro-batches; ``like`` is the feed."""
        marks = batch_watermarks(like, self.interval, "event_time", self.delay_seconds, self.block)
        same = {UNUSABLE: like, PROGRESS: marks, KEPT: self.summary(like)}.get(output)
        schema = same.schema if same is not None else T.StructType(
            [*like.schema, marks.schema["watermark_in_force"]])
        return read_or_empty(self.spark, f"{self.folder}/{output}/*", schema)

    def kept_stream(self, like: DataFrame) -> DataFrame:
        """The summaries of rows in time as a stream; ``like`` is the feed. Read it when the feed's
        own query has caught up, since a micro-batch may still be replaced until then."""
        return self.spark.readStream.schema(self.summary(like).schema).parquet(f"{self.folder}/{KEPT}/*")
