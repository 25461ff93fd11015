"""Small helpers shared by the jobs: run a stream into a result table and read it back."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rillet.operators.decode import Decoded
from rillet.session import run_folder
from rillet.sources.folders import read_or_empty
from rillet.sources.replay import replay
from rillet.streaming.run import start_foreach_batch, start_query
from rillet.streaming.sinks import KeyedTable, ResultTable


def complete_result(spark: SparkSession, job: str, stream: DataFrame,
                    folder: str | None = None) -> DataFrame:
    """Run a complete-mode aggregate until caught up; each batch replaces the result table."""
    folder = folder or run_folder(spark, job)
    table = ResultTable(spark, f"{folder}/result", stream.schema)
    start_foreach_batch(stream, table.write, checkpoint=f"{folder}/checkpoint", mode="complete")
    return table.read()


def updated_result(spark: SparkSession, job: str, stream: DataFrame, keys: Sequence[str],
                   folder: str | None = None) -> DataFrame:
    """Run an update-mode aggregate until caught up; each batch upserts the keys it changed
    into a keyed table, whose live rows are the result."""
    folder = folder or run_folder(spark, job)
    table = KeyedTable(spark, f"{folder}/result", keys, schema=stream.schema)
    start_foreach_batch(stream, table.upsert, checkpoint=f"{folder}/checkpoint", mode="update")
    return table.read()


def appended_result(spark: SparkSession, job: str, stream: DataFrame,
                    folder: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Run an append-mode stream into an exactly-once Parquet sink and read it back."""
    folder = folder or run_folder(spark, job)
    path = f"{folder}/result"
    start_query(stream, checkpoint=f"{folder}/checkpoint", mode="append", sink="parquet",
                path=path, partition_by=list(partition_by))
    return read_or_empty(spark, path, stream.schema)


def replayed_result(spark: SparkSession, job: str, table: DataFrame, arrival: str,
                    plan: Callable[[DataFrame], DataFrame], schema: T.StructType, run: str | None = None,
                    **slices) -> DataFrame:
    """Replay ``table`` in order of ``arrival`` through the append-mode query ``plan`` and read back
    all that it has emitted. With a fixed folder ``run`` a later call goes on with its state."""
    work = run or run_folder(spark, job)
    replay(table, arrival, f"{work}/slices",
           lambda stream: appended_result(spark, job, plan(stream), f"{work}/landed"), **slices)
    return read_or_empty(spark, f"{work}/landed/result", schema)


def land_decoded(spark: SparkSession, job: str, stream: DataFrame, decoder: Callable[[DataFrame], Decoded],
                 run: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode a stream batch by batch into two tables, ``valid`` and ``quarantine``, and return both.

    Together they hold every row that the decoder was given once: a batch that runs again replaces its
    part of each. With a fixed folder ``run`` a later call decodes only what has come since.
    """
    work = run or run_folder(spark, job)
    sample = decoder(stream)

    def handler(batch: DataFrame, batch_id: int) -> None:
        decoded = decoder(batch)
        decoded.valid.write.mode("overwrite").parquet(f"{work}/valid/batch_id={batch_id}")
        decoded.quarantine.write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={batch_id}")

    start_foreach_batch(stream, handler, checkpoint=f"{work}/checkpoint")
    return (read_or_empty(spark, f"{work}/valid", sample.valid.schema).drop("batch_id"),
            read_or_empty(spark, f"{work}/quarantine", sample.quarantine.schema).drop("batch_id"))


def delivered(spark: SparkSession, path: str, schema: T.StructType, sent: DataFrame) -> DataFrame:
    """The JSON records that executors delivered to ``path``. Nothing there is an error unless
    nothing was ``sent``: it means that the executors wrote where others cannot read."""
    if sent.isEmpty():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)
