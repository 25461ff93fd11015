"""Start streaming queries with one checkpoint each and wait for them where asked.

Operators in this library only build plans. These helpers attach the sink, the output mode,
the trigger and the checkpoint, then start the query. With the default trigger
(``availableNow``) a query processes everything present at start and stops, which is how a
stored feed is replayed and how a scheduled job catches up; pass ``processing_time`` for a
long-running query instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, processing_time: str | None, continuous: str | None = None):
    if continuous:
        return writer.trigger(continuous=continuous)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def start_query(stream: DataFrame, *, checkpoint: str, mode: str = "append",
                sink: str = "parquet", path: str | None = None,
                options: dict[str, str] | None = None, partition_by: list[str] | None = None,
                processing_time: str | None = None, continuous: str | None = None,
                query_name: str | None = None, wait: bool = True) -> StreamingQuery:
    """Start ``stream`` into a built-in sink (``parquet``, ``json``, ``text``, ``kafka``,
    ``console`` ...) with its own checkpoint.

    The file sinks are exactly-once: a restarted query skips committed batches and readers of
    ``path`` see only committed files.
    """
    writer = (stream.writeStream.format(sink).outputMode(mode)
              .option("checkpointLocation", checkpoint))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if path is not None:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = _trigger(writer, processing_time, continuous)
    return _finish(writer.start(), wait)


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], *,
                        checkpoint: str, mode: str = "append",
                        processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Hand each micro-batch and its id to ``handler``, which runs ordinary batch code.

    A batch can be handed over again after a failure, with the same id and the same rows, so
    handlers must be idempotent per id.
    """
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = _trigger(writer, processing_time)
    return _finish(writer.start(), wait)


def start_foreach_writer(stream: DataFrame, writer_object, *, checkpoint: str,
                         mode: str = "append", processing_time: str | None = None,
                         wait: bool = True) -> StreamingQuery:
    """Feed every row to a per-partition writer object with ``open``, ``process`` and
    ``close``; Spark calls them on the executors once per partition and epoch."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreach(writer_object))
    writer = _trigger(writer, processing_time)
    return _finish(writer.start(), wait)
